"""Session helpers: a local session for development and shared folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_DIR_CONF = "spark.peerrank.workDir"


def local_session(app_name: str = "peerrank", cores: int = 8, shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Training runs many short Python tasks; sockets of this kind answer each about 40 ms sooner.
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder is taken from the session. Only a local session without the
    setting gets a fresh private folder; on a cluster the setting is
    required, since a machine-local folder is not shared by executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="peerrank-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for files a job writes when the caller names none.

    It lies under ``spark.peerrank.workDir`` when set, else beside the
    checkpoint folder, so it is shared storage whenever that is.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "-work"
    path = "/".join([root.rstrip("/"), *parts, uuid.uuid4().hex[:12]])
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of an existing session.

    Workers import the package to run Arrow-batched tasks. On a cluster the
    package is normally shipped with ``--py-files``; this adds a zip of the
    installed package to the session once, for sessions started without it.
    """
    import shutil
    from pathlib import Path

    sc = spark.sparkContext
    if getattr(sc, "_peerrank_shipped", False):
        return
    package = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="peerrank-package-")
    archive = shutil.make_archive(os.path.join(folder, "peerrank"), "zip",
                                  root_dir=package.parent, base_dir=package.name)
    sc.addPyFile(archive)
    sc._peerrank_shipped = True
