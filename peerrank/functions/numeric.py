"""Reading numbers written as text.

A text is read after trimming white space at both ends. It must be an
optional sign, digits with at most one decimal point and at least one
digit, then an optional exponent. Everything else (empty text, 'NaN',
infinity, a decimal comma, a percent sign, 'n/a', '-') becomes null, and so
does a number too large to be a finite double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted number syntax after trimming.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing white space: spaces, tabs, line breaks.
EDGE_SPACE = r"^\s+|\s+$"


def trimmed(col: Column) -> Column:
    """Text with white space removed at both ends."""
    return F.regexp_replace(col, EDGE_SPACE, "")


# The whole text, with white space allowed around the number, captured once.
TRIMMED_NUMBER = r"^\s*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _extract(col: Column) -> Column:
    """The number text without surrounding white space, or '' when malformed."""
    return F.regexp_extract(col.cast("string"), TRIMMED_NUMBER, 1)


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_number(col: Column | str) -> Column:
    """Double nearest the decimal written in ``col``, or null."""
    col = F.col(col) if isinstance(col, str) else col
    return _finite(F.nullif(_extract(col), F.lit("")).try_cast("double"))


def as_double(col: Column | str) -> Column:
    """A numeric column as double, with NaN made null.

    Text columns are parsed with :func:`parse_number`.
    """
    return parse_number(col)


def clean_double(col: Column | str) -> Column:
    """A numeric column as double with NaN turned into null."""
    col = F.col(col) if isinstance(col, str) else col
    value = col.cast("double")
    return F.when(~F.isnan(value), value)


def is_unreadable(col: Column | str) -> Column:
    """True for non-empty text that does not parse to a number."""
    col = F.col(col) if isinstance(col, str) else col
    return col.isNotNull() & (trimmed(col.cast("string")) != "") & parse_number(col).isNull()


def cast_numeric(df: DataFrame, columns=("rate", "eva", "eva_perc", "ncl")) -> DataFrame:
    """Replace each text column in ``columns`` by its parsed double.

    The regular expression runs once per value: the extraction, the cast and
    the finiteness check are separate projections that Catalyst keeps apart
    rather than repeating the extraction inside one expression. Columns that
    are already numeric are kept as doubles with NaN made null.
    """
    types = dict(df.dtypes)
    text = [c for c in columns if types[c] == "string"]
    other = [c for c in columns if types[c] != "string"]
    df = df.withColumns({c: _extract(F.col(c)) for c in text})
    df = df.withColumns({c: F.nullif(F.col(c), F.lit("")).try_cast("double") for c in text})
    df = df.withColumns({c: _finite(F.col(c)) for c in text})
    return df.withColumns({c: clean_double(c) for c in other})


def unreadable_counts(df: DataFrame, columns=("rate", "eva", "eva_perc", "ncl")) -> DataFrame:
    """Per column, how many non-empty texts could not be read: column_name, n_unreadable."""
    sums = df.agg(*[F.count_if(is_unreadable(c)).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return sums.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, n_unreadable)")


def unreadable_metrics(columns=("rate", "eva", "eva_perc", "ncl")) -> list[Column]:
    """Aggregates for ``DataFrame.observe``: unreadable text per column."""
    return [F.count_if(is_unreadable(c)).alias(f"unreadable_{c}") for c in columns]
