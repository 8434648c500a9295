"""Jobs on the file that describes the input columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerrank.functions.calendar import parse_date
from peerrank.functions.numeric import parse_number
from peerrank.session import work_dir
from peerrank.sources.tables import read_table, split_records

FIELDS = ("table_name", "column_name", "description", "is_category", "max_null_share", "added_on")
DESCRIBED_TABLES = ("loan_offers", "app_features")


def _typed(rows: DataFrame) -> DataFrame:
    flag = F.lower("is_category")
    return rows.select(
        "record_no", "table_name", "column_name", "description",
        F.when(flag == "true", True).when(flag == "false", False).alias("is_category"),
        parse_number("max_null_share").alias("max_null_share"), parse_date("added_on").alias("added_on"))


def scan_csv(spark: SparkSession, folder: str, malformed_dir: str | None = None) -> DataFrame:
    """The column descriptions as typed rows.

    Malformed records go to a table of their own, with their number and text, below ``malformed_dir``.
    """
    rows, malformed = split_records(read_table(spark, folder, "feature_descriptions"), FIELDS)
    path = malformed_dir or work_dir(spark, "malformed") + "/records"
    malformed.select("record_no", "record").write.mode("errorifexists").parquet(path)
    return _typed(rows)


def _null_shares(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, null_share) of every column, NaN counting as null."""
    missing = [F.col(f"`{c}`").isNull() | (F.isnan(f"`{c}`") if kind in ("double", "float") else F.lit(False))
               for c, kind in df.dtypes]
    shares = df.agg(*(F.avg(m.cast("int")).alias(f"_{k}") for k, m in enumerate(missing)))
    return shares.select(F.explode(F.array(*(
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"_{k}").alias("null_share"))
        for k, c in enumerate(df.columns)))).alias("c")).select("c.*")


def check_column_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of both inputs and every described name: does it exist, is it described, are more values
    missing than its newest description expects?"""
    rows, _ = split_records(read_table(spark, folder, "feature_descriptions"), FIELDS)
    newest = Window.partitionBy("table_name", "column_name").orderBy(
        F.desc_nulls_last("added_on"), F.desc("record_no"))
    described = (_typed(rows).where("table_name IS NOT NULL AND column_name IS NOT NULL")
                 .withColumn("place", F.row_number().over(newest)).where("place = 1")
                 .select("table_name", "column_name", "description", "max_null_share", F.lit(True).alias("is_described")))
    columns = reduce(DataFrame.unionAll, (_null_shares(read_table(spark, folder, t), t) for t in DESCRIBED_TABLES))
    both = columns.withColumn("in_table", F.lit(True)).join(described, ["table_name", "column_name"], "full")
    return both.select(
        "table_name", "column_name", F.coalesce("in_table", F.lit(False)).alias("in_table"),
        F.coalesce("is_described", F.lit(False)).alias("is_described"), "description", "max_null_share", "null_share",
        (F.col("null_share") > F.col("max_null_share")).alias("too_many_nulls"))
