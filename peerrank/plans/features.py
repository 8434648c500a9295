"""Jobs over the training and new offers: parsing, features and encodings.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame. Jobs whose output is per offer keep one row per distinct
offer id; group statistics count every input row, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peerrank import config
from peerrank.functions.amounts import in_millions
from peerrank.functions.calendar import calendar_columns
from peerrank.functions.calendar import parse_date as parse_date_column
from peerrank.functions.numeric import cast_numeric as cast_numeric_columns
from peerrank.functions.numeric import unreadable_metrics
from peerrank.operators import encoders
from peerrank.operators.peer_features import (
    DELTA_COLUMNS,
    DENSE_RANKS,
    GAP_COLUMNS,
    LARGE_GROUP,
    PCT_RANKS,
    RATIO_COLUMNS,
    TO_BEST_COLUMNS,
    ZSCORE_COLUMNS,
    application_summary,
    peer_features,
)
from peerrank.operators.screening import mean_gains, request_gains
from peerrank.plans.prepare import (
    cross_features,
    fit_dictionary,
    model_features,
    numeric_offers,
    prepare_offers,
    request_features,
)
from peerrank.sources.tables import check_required, load_tables, read_table

KEY = config.OFFER_KEY


def _offers(spark: SparkSession, folder: str, name: str = "loan_offers") -> DataFrame:
    df = read_table(spark, folder, name)
    required = config.REQUIRED_OFFER_COLUMNS + ((config.LABEL,) if name == "loan_offers" else ())
    return check_required(df, required, name)


def load_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the three checked input tables."""
    return load_tables(spark, folder).summary()


def cast_numeric(spark: SparkSession, folder: str, unreadable: Observation | None = None) -> DataFrame:
    """The four numeric texts as doubles, per offer.

    ``unreadable.get`` tells how many non-empty texts of each column could
    not be read, once the result is computed.
    """
    raw = _offers(spark, folder)
    observed = raw.observe(unreadable or Observation(), *unreadable_metrics())
    return (cast_numeric_columns(observed, config.NUMERIC_TEXT_COLUMNS)
            .dropDuplicates([KEY]).select(KEY, *config.NUMERIC_TEXT_COLUMNS))


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns after the numeric cast, with their 1-based positions."""
    cast = cast_numeric_columns(_offers(spark, folder), config.NUMERIC_TEXT_COLUMNS)
    rows = [(name, i + 1) for i, (name, kind) in enumerate(cast.dtypes) if kind == "string"]
    return spark.createDataFrame(rows, "column_name string, position int")


def scale_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Both amounts in millions."""
    return _offers(spark, folder).dropDuplicates([KEY]).select(
        KEY, in_millions("limit").alias("limit_mln"),
        in_millions("req_loan_amount").alias("req_loan_amount_mln"))


def log_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Both amounts replaced by ln(1 + amount / 1e6)."""
    return numeric_offers(_offers(spark, folder)).dropDuplicates([KEY]).select(
        KEY, "limit", "req_loan_amount")


def request_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Offered amount and term relative to the request."""
    exprs = request_features()
    return numeric_offers(_offers(spark, folder)).dropDuplicates([KEY]).select(
        KEY, exprs["limit_to_req"].alias("limit_to_req"), exprs["term_to_req"].alias("term_to_req"))


def request_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Signed and absolute gaps between offer and request."""
    exprs = request_features()
    names = ("limit_diff", "term_diff", "abs_limit_diff", "abs_term_diff")
    return numeric_offers(_offers(spark, folder)).dropDuplicates([KEY]).select(
        KEY, *[exprs[n].alias(n) for n in names])


def cross_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Amount and expected value per unit of rate and of credit loss."""
    exprs = cross_features()
    return numeric_offers(_offers(spark, folder)).dropDuplicates([KEY]).select(
        KEY, *[e.alias(n) for n, e in exprs.items()])


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """The load date text as a date."""
    return _offers(spark, folder).dropDuplicates([KEY]).select(
        KEY, parse_date_column("date_part").alias("date_part"))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields of the load date."""
    date = parse_date_column("date_part")
    return _offers(spark, folder).dropDuplicates([KEY]).select(
        KEY, *[e.alias(n) for n, e in calendar_columns(date).items()])


def _peer_job(spark: SparkSession, folder: str, wanted) -> DataFrame:
    rows = numeric_offers(_offers(spark, folder))
    return peer_features(rows, wanted).select(KEY, config.APP_KEY, *wanted)


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Offers counted per application."""
    return _peer_job(spark, folder, ("offers_cnt_per_app",))


def group_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ranks of six columns within the application."""
    return _peer_job(spark, folder, tuple(DENSE_RANKS))


def gap_to_best(spark: SparkSession, folder: str) -> DataFrame:
    """Distances from the best values of the application."""
    return _peer_job(spark, folder, GAP_COLUMNS + TO_BEST_COLUMNS)


def ratio_to_best(spark: SparkSession, folder: str) -> DataFrame:
    """Ratios to the best values of the application."""
    return _peer_job(spark, folder, RATIO_COLUMNS)


def delta_vs_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Differences from the application means."""
    return _peer_job(spark, folder, DELTA_COLUMNS)


def group_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Standard scores within the application (sample deviation)."""
    return _peer_job(spark, folder, ZSCORE_COLUMNS)


def group_pct_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile ranks within the application, ties averaged."""
    return _peer_job(spark, folder, tuple(PCT_RANKS))


def first_variant_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Dense variant rank and the flag of the application's lowest variant."""
    return _peer_job(spark, folder, ("variant_rank_in_app", "is_first_variant"))


def app_offer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per application."""
    return application_summary(numeric_offers(_offers(spark, folder)))


def encode_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Category codes of the training offers from dictionaries fitted on them."""
    train = _offers(spark, folder)
    dictionary = fit_dictionary(train)
    return dictionary.encode(train.dropDuplicates([KEY])).select(KEY, *config.CATEGORY_COLUMNS)


def encode_categorical_new_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Category codes of the new offers from the training dictionaries."""
    dictionary = fit_dictionary(_offers(spark, folder))
    new = _offers(spark, folder, "new_offers")
    return dictionary.encode(new.dropDuplicates([KEY])).select(KEY, *config.CATEGORY_COLUMNS)


def _levels(spark: SparkSession, folder: str, kind: str) -> dict:
    return encoders.supplied_levels(read_table(spark, folder, "category_levels"), kind)


def encode_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal codes of the ordered categories from the supplied level order."""
    levels = _levels(spark, folder, "ordinal")
    out = encoders.ordinal_codes(_offers(spark, folder).dropDuplicates([KEY]), levels,
                                 config.ORDINAL_COLUMNS)
    return out.select(KEY, *[f"{c}_ord" for c in config.ORDINAL_COLUMNS])


def encode_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator columns of the listed nominal levels."""
    levels = _levels(spark, folder, "nominal")
    base = _offers(spark, folder).dropDuplicates([KEY])
    out = encoders.one_hot(base, levels, config.NOMINAL_COLUMNS)
    return out.select(KEY, *[c for c in out.columns if c not in base.columns])


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of each category column, null included."""
    return encoders.distinct_values(_offers(spark, folder), config.CATEGORY_COLUMNS)


def unseen_test_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category values of the new offers the training offers never show."""
    return encoders.unseen_values(_offers(spark, folder, "new_offers"), _offers(spark, folder),
                                  config.CATEGORY_COLUMNS)


def prepared_offers(spark: SparkSession, folder: str) -> DataFrame:
    """The training offers as the ranker sees them: parsed, 44 derived columns, encoded."""
    train = _offers(spark, folder)
    return prepare_offers(train, fit_dictionary(train))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared training offers as the ranker reads them: the offer's id and the model's features only."""
    prepared = prepared_offers(spark, folder)
    return prepared.select(config.OFFER_KEY, *model_features(prepared))


def _applications_apart(offers: DataFrame, most: int = 10_000) -> Column:
    """Whether an offer's application is too large for one task or shares a request with another application.

    That holds for all offers if more than ``most`` requests are shared.
    """
    app, request = F.col(config.APP_KEY), F.col(config.REQUEST_KEY)
    known = F.count(app)
    shared = offers.where(request.isNotNull()).groupBy(request).agg(
        ((F.min(app) != F.max(app)) | ((known > 0) & (known < F.count("*")))).alias("shared")).where("shared").limit(most + 1).collect()
    if len(shared) > most:
        return F.lit(True)
    apps = offers.groupBy(app).agg(
        F.count("*").alias("n"), F.max(request.isNull() | request.isin([r[0] for r in shared])).alias("shares"))
    found = apps.where((F.col("n") > LARGE_GROUP) | F.col("shares")).limit(most + 1).collect()
    return F.lit(True) if len(found) > most else app.isNull() | app.isin([r[0] for r in found])


def screen_features(spark: SparkSession, folder: str) -> DataFrame:
    """How well each feature of the ranker alone orders the offers of a request, highest and lowest first.

    Preparation deals the offers out by application, and most requests lie in one, so they are compared there.
    Only the rest is dealt out again by request.
    """
    train = _offers(spark, folder)
    dictionary = fit_dictionary(train)
    apart = _applications_apart(train)
    gains = []
    for rows, dealt_by in ((train.where(~apart), (config.APP_KEY,)), (train.where(apart), ())):
        prepared = prepare_offers(rows, dictionary)
        features = model_features(prepared)
        gains.append(request_gains(prepared, features, dealt_by=dealt_by))
    return mean_gains(gains[0].unionByName(gains[1]), features)
