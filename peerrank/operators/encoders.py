"""Category encoders: fitted dictionaries, supplied ordinal levels, indicators.

A dictionary maps each distinct non-null value of a column to its 0-based
place in code-point order. It is fitted on the training rows only and kept
with the model, so codes never depend on the rows being scored; null and
unseen values encode as null. Values are compared exactly.

A fitted dictionary is stored as a table and applied with one left join per
column, for which Spark picks the join by the table's size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerrank.session import work_dir

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
    T.StructField("code", T.IntegerType(), False),
])


def _unpivot_values(df: DataFrame, columns, keep=()) -> DataFrame:
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    return df.selectExpr(*keep, f"stack({len(columns)}, {stack}) as (column_name, value)")


def distinct_values(df: DataFrame, columns) -> DataFrame:
    """Every distinct value of each column, null included: column_name, value."""
    return _unpivot_values(df, columns).distinct()


@dataclass
class CategoryDictionary:
    """Fitted value-to-code dictionaries of some category columns."""

    table: DataFrame
    columns: tuple

    @classmethod
    def fit(cls, df: DataFrame, columns) -> "CategoryDictionary":
        columns = tuple(columns)
        values = distinct_values(df, columns).where(F.col("value").isNotNull())
        coded = values.withColumn(
            "code",
            (F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1)
            .cast("int"))
        path = work_dir(df.sparkSession, "dictionaries") + "/table"
        coded.write.parquet(path)
        return cls(df.sparkSession.read.schema(DICTIONARY_SCHEMA).parquet(path), columns)

    def save(self, path: str) -> None:
        self.table.write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns) -> "CategoryDictionary":
        """A saved dictionary of ``columns``; one without any value has no rows and encodes as null."""
        return cls(spark.read.schema(DICTIONARY_SCHEMA).parquet(path), tuple(columns))

    def encode(self, df: DataFrame, columns=None) -> DataFrame:
        """Replace each category column by its integer code."""
        for c in columns or self.columns:
            codes = self.table.where(F.col("column_name") == c).select(
                F.col("value").alias("_value"), F.col("code").alias("_code"))
            df = (df.join(codes, F.col(c).cast("string") == F.col("_value"), "left")
                  .withColumn(c, F.col("_code")).drop("_value", "_code"))
        return df


def lookup(col: Column, mapping: dict) -> Column:
    """``mapping[col]`` as an integer; null for null or unlisted values."""
    if not mapping:
        return F.lit(None).cast("int")
    pairs = []
    for value, code in sorted(mapping.items(), key=lambda kv: kv[1]):
        pairs += [F.lit(value), F.lit(int(code))]
    return F.try_element_at(F.create_map(*pairs), col.cast("string")).cast("int")


def supplied_levels(levels: DataFrame, kind: str):
    """{column: {level: position}} of the given kind from a level table."""
    rows = levels.where(F.col("kind") == kind).select("column_name", "level", "position").collect()
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["column_name"], {})[r["level"]] = r["position"]
    return out


def ordinal_codes(df: DataFrame, levels: dict, columns, suffix: str = "_ord") -> DataFrame:
    """Add ``<column><suffix>``: the position of the value among the column's levels."""
    return df.withColumns({f"{c}{suffix}": lookup(F.col(c), levels.get(c, {})) for c in columns})


def one_hot(df: DataFrame, levels: dict, columns) -> DataFrame:
    """Add ``<column>_<level>`` = 1 when the value equals the level exactly, else 0."""
    exprs = {}
    for c in columns:
        for level, _ in sorted(levels.get(c, {}).items(), key=lambda kv: kv[1]):
            exprs[f"{c}_{level}"] = F.coalesce((F.col(c) == F.lit(level)).cast("int"), F.lit(0))
    return df.withColumns(exprs)


def unseen_values(new: DataFrame, known: DataFrame, columns) -> DataFrame:
    """Non-null values of ``new`` that ``known`` never shows: column_name, value, n_rows."""
    seen = distinct_values(known, columns).where(F.col("value").isNotNull())
    counts = (_unpivot_values(new, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.join(seen, ["column_name", "value"], "left_anti")
