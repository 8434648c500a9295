"""Amounts and the ratios and gaps built from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerrank.config import EPS
from peerrank.functions.numeric import clean_double

MILLION = 1_000_000.0


def in_millions(col: Column | str) -> Column:
    """Amount divided by one million."""
    return clean_double(col) / F.lit(MILLION)


def log_millions(col: Column | str) -> Column:
    """ln(1 + amount / 1e6); null at -1e6 or below, where it is undefined."""
    return F.log1p(in_millions(col))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or den is exactly zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def eps_ratio(num: Column, den: Column, eps: float = EPS) -> Column:
    """num / (den + eps), null for a zero denominator."""
    return safe_ratio(num, den.cast("double") + F.lit(eps))
