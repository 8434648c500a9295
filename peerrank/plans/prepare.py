"""Preparing offers for the ranker.

Steps, in order: the four numeric texts are parsed; both amounts are
replaced by ln(1 + amount / 1e6); row-level ratios and gaps are added; the
relative features per application are added; category columns are
dictionary-encoded with dictionaries fitted on the training offers; the
load date is parsed and its calendar fields added. The result has one row
per offer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerrank import config
from peerrank.functions.amounts import eps_ratio, log_millions, safe_ratio
from peerrank.functions.calendar import calendar_columns, parse_date
from peerrank.functions.numeric import cast_numeric, clean_double
from peerrank.operators.encoders import CategoryDictionary
from peerrank.operators.peer_features import PEER_COLUMNS, PEER_TAIL_COLUMNS, peer_features

REQUEST_COLUMNS = ("limit_to_req", "term_to_req", "limit_diff", "term_diff",
                   "abs_limit_diff", "abs_term_diff")
CROSS_COLUMNS = ("limit_per_rate", "eva_per_rate", "eva_to_ncl", "limit_to_ncl")
CALENDAR_COLUMNS = ("day", "weekday", "week", "is_month_start", "is_month_end")

# The derived columns of a prepared offer, in order.
DERIVED_COLUMNS = (REQUEST_COLUMNS + PEER_COLUMNS + CROSS_COLUMNS + PEER_TAIL_COLUMNS
                   + CALENDAR_COLUMNS)


def numeric_offers(df: DataFrame) -> DataFrame:
    """Numeric texts parsed and amounts put on the log scale, one row per input row."""
    df = cast_numeric(df, config.NUMERIC_TEXT_COLUMNS)
    return df.withColumns({
        "limit": log_millions("limit"),
        "req_loan_amount": log_millions("req_loan_amount"),
    })


def request_features() -> dict[str, Column]:
    """Offered amount and term against the request (amounts on the log scale)."""
    lim, req = F.col("limit"), F.col("req_loan_amount")
    term, req_term = F.col("term"), F.col("req_term")
    return {
        "limit_to_req": safe_ratio(lim, req + F.lit(1.0)),
        "term_to_req": safe_ratio(term, req_term + F.lit(1)),
        "limit_diff": lim - req,
        "term_diff": (term - req_term).cast("int"),
        "abs_limit_diff": F.abs(lim - req),
        "abs_term_diff": F.abs(term - req_term).cast("int"),
    }


def cross_features(eps: float = config.EPS) -> dict[str, Column]:
    """Amount and expected value per unit of rate and of expected credit loss."""
    lim, rate, eva, ncl = (F.col(c) for c in ("limit", "rate", "eva", "ncl"))
    return {
        "limit_per_rate": eps_ratio(lim, rate, eps),
        "eva_per_rate": eps_ratio(eva, rate, eps),
        "eva_to_ncl": eps_ratio(eva, ncl, eps),
        "limit_to_ncl": eps_ratio(lim, ncl, eps),
    }


def prepare(df: DataFrame, dictionary: CategoryDictionary | None) -> DataFrame:
    """Prepared offers; categories encoded when a dictionary is given."""
    if "pil1mtrx_offer" in df.columns:
        df = df.withColumn("pil1mtrx_offer", clean_double("pil1mtrx_offer"))
    rows = numeric_offers(df)
    original = rows.columns
    with_peers = peer_features(rows)
    out = with_peers.withColumns(request_features()).withColumns(cross_features())
    if dictionary is not None:
        out = dictionary.encode(out)
    out = out.withColumn("date_part", parse_date("date_part"))
    out = out.withColumns(calendar_columns(F.col("date_part")))
    return out.select(*original, *DERIVED_COLUMNS)


def fit_dictionary(train: DataFrame, columns=config.CATEGORY_COLUMNS) -> CategoryDictionary:
    """Category dictionaries fitted on the training offers."""
    return CategoryDictionary.fit(train, columns)


def prepare_offers(train: DataFrame, dictionary: CategoryDictionary | None = None) -> DataFrame:
    """Prepared training offers; the dictionary is fitted on them when not given."""
    return prepare(train, dictionary or fit_dictionary(train))


def prepare_new_offers(new: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """Prepared offers to score, encoded with the training dictionaries."""
    return prepare(new, dictionary)


def model_features(prepared: DataFrame, label: str = config.LABEL,
                   drop=config.DROP_FROM_MODEL) -> list[str]:
    """Feature columns: everything but the identifier and time columns and the label."""
    return [c for c in prepared.columns if c not in set(drop) | {label}]
