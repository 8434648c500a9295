"""Tables written to shared storage, which cut long lineages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from peerrank.session import checkpoint_dir


def shared_folder(df: DataFrame) -> str:
    """A fresh path below the checkpoint folder that all executors share."""
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once and read back, so that later jobs and
    recovery from lost executors start from the files."""
    path = shared_folder(df)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
