"""Scans of the offer, feature, score and model tables.

A table named ``name`` is read from ``<folder>/<name>.parquet``. Required
columns are checked against the schema before any data is read, and all
other columns pass through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerrank import config


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Lazy Parquet scan; filters and projections reach the reader."""
    return spark.read.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema=None, sep: str = ",") -> DataFrame:
    """Comma-separated text with a header.

    Pass a schema for large inputs: inference reads the data twice.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def split_records(records: DataFrame, names, record: str = "record") -> tuple[DataFrame, DataFrame]:
    """Split comma-separated records into text columns; returns (rows, malformed records).

    A field is free of quotes, commas and line breaks, or stands whole in double quotes, where a doubled
    quote means one. A record must have one field for each name; the record made of the names is the
    header and left out. Empty fields are null. Null records are malformed.
    """
    pattern = "^" + ",".join([r'((?:"(?:[^"]++|"")*+")|[^",\r\n]*+)'] * len(names)) + r"\z"
    good = F.coalesce(F.col(record).rlike(pattern), F.lit(False))

    def field(k: int):
        text = F.regexp_extract(record, pattern, k)
        inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(text.startswith('"'), inner).otherwise(text), F.lit(""))

    rows = records.where(good).withColumns({n: field(k + 1) for k, n in enumerate(names)})
    header = F.lit(True)
    for n in names:
        header = header & F.col(n).eqNullSafe(n)
    return rows.where(~header).drop(record), records.where(~good)


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``folder`` in the given format."""
    base = folder.rstrip("/")
    if fmt == "parquet":
        return scan_parquet(spark, f"{base}/{name}.parquet")
    if fmt == "csv":
        return scan_csv(spark, f"{base}/{name}.csv")
    raise ValueError(f"unknown table format {fmt!r}; use 'parquet' or 'csv'")


def check_required(df: DataFrame, required, table: str) -> DataFrame:
    """Fail with the missing names when a required column is absent."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"table {table} lacks required columns: {', '.join(missing)}")
    return df


def check_types(df: DataFrame, expected: dict, table: str) -> DataFrame:
    """Fail when a column has a type outside its allowed set.

    ``expected`` maps a column name to a tuple of allowed short type names.
    """
    types = dict(df.dtypes)
    wrong = [f"{c} is {types[c]}, expected {'/'.join(t)}" for c, t in expected.items()
             if c in types and types[c] not in t]
    if wrong:
        raise TypeError(f"table {table} has columns of the wrong type: {'; '.join(wrong)}")
    return df


_INTEGRAL = ("bigint", "int", "smallint", "tinyint")
_NUMERIC = _INTEGRAL + ("double", "float") + tuple(f"decimal({p},{s})" for p in range(1, 39) for s in range(0, 19))
OFFER_TYPES = {
    "offer_id": _INTEGRAL + ("string",),
    "app_id": _INTEGRAL + ("string",),
    "request_id": _INTEGRAL + ("string",),
    "variant_no": _INTEGRAL,
    "limit": _NUMERIC,
    "req_loan_amount": _NUMERIC,
    "term": _NUMERIC,
    "req_term": _NUMERIC,
    "is_deal": _INTEGRAL,
    "date_part": ("string", "date"),
}


@dataclass
class OfferTables:
    """The three inputs of the pipeline, exposed by name to later steps."""

    loan_offers: DataFrame
    new_offers: DataFrame
    app_features: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"loan_offers": self.loan_offers, "new_offers": self.new_offers,
                "app_features": self.app_features}

    def summary(self) -> DataFrame:
        """One row per table: table_name, n_rows, n_columns.

        Each count is a global aggregate over a scan that reads no column,
        so an empty table still gives its row; the three run as one job.
        """
        parts = [
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows",
                F.lit(len(df.columns)).cast("int").alias("n_columns"))
            for name, df in self.by_name().items()
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_tables(spark: SparkSession, folder: str, training: bool = True) -> OfferTables:
    """Load loan_offers, new_offers and app_features with their columns checked."""
    train = read_table(spark, folder, "loan_offers")
    test = read_table(spark, folder, "new_offers")
    feats = read_table(spark, folder, "app_features")
    check_required(train, config.REQUIRED_OFFER_COLUMNS + ((config.LABEL,) if training else ()),
                   "loan_offers")
    check_required(test, config.REQUIRED_OFFER_COLUMNS, "new_offers")
    check_required(feats, config.REQUIRED_FEATURE_COLUMNS, "app_features")
    check_types(train, OFFER_TYPES, "loan_offers")
    check_types(test, OFFER_TYPES, "new_offers")
    return OfferTables(train, test, feats)
