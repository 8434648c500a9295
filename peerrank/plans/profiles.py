"""Profiling jobs over the training offers and the application features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerrank import config
from peerrank.functions.amounts import in_millions, log_millions
from peerrank.functions.numeric import cast_numeric as cast_numeric_columns
from peerrank.operators import drift, joins, profiling
from peerrank.operators.encoders import distinct_values as category_values
from peerrank.plans.prepare import numeric_offers
from peerrank.sources.tables import read_table


def _train(spark, folder):
    return read_table(spark, folder, "loan_offers")


def _features(spark, folder):
    return read_table(spark, folder, "app_features")


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Type, null count and distinct count of every training-offer column."""
    return profiling.profile_columns(_train(spark, folder))


def profile_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As profile_columns, with sketch-based distinct counts."""
    return profiling.profile_columns(_train(spark, folder), approximate=True)


def profile_app_features(spark: SparkSession, folder: str) -> DataFrame:
    """Type, null count and distinct count of every application-feature column."""
    return profiling.profile_columns(_features(spark, folder))


def profile_by_type(spark: SparkSession, folder: str, kind: str = "double") -> DataFrame:
    """Profile rows of the application-feature columns of one type."""
    feats = _features(spark, folder)
    typed = feats.select(*[c for c, t in feats.dtypes if t == kind])
    return profiling.profile_columns(typed)


def type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Columns per type in the application features."""
    return profiling.type_counts(_features(spark, folder))


def drop_uninformative(spark: SparkSession, folder: str) -> DataFrame:
    """Which application-feature columns to drop, and why."""
    return profiling.drop_decisions(_features(spark, folder), config.LISTED_DROPS,
                                    config.REQUIRED_FEATURE_COLUMNS)


def filter_not_null(spark: SparkSession, folder: str,
                    column: str = "profuct_upsell_flag") -> DataFrame:
    """Application-feature rows whose upsell flag is present."""
    feats = _features(spark, folder)
    return feats.where(F.col(column).isNotNull() & ~F.isnan(column))


def threshold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Offers with limit over 100 million and requests over 200 million."""
    train = _train(spark, folder)
    return train.agg(
        F.count_if(in_millions("limit") > 100).alias("n_limit_over_100m"),
        F.count_if(in_millions("req_loan_amount") > 200).alias("n_req_over_200m"))


def _amounts(train: DataFrame, transform) -> DataFrame:
    return profiling.unpivot_values(train, {
        "limit": transform("limit"), "req_loan_amount": transform("req_loan_amount")})


def histogram(spark: SparkSession, folder: str, n_bins: int = 30) -> DataFrame:
    """Equal-width histogram of the logged amounts."""
    return profiling.histogram(_amounts(_train(spark, folder), log_millions), n_bins)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles, whiskers and outliers of the amounts in millions."""
    return profiling.box_stats(_amounts(_train(spark, folder), in_millions))


def box_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics from sketch quartiles."""
    return profiling.box_stats(_amounts(_train(spark, folder), in_millions), approximate=True)


BIN_COLUMNS = ("limit", "req_loan_amount", "term", "req_term", "rate", "eva", "eva_perc", "ncl")


def feature_quantile_bins(spark: SparkSession, folder: str, n_bins: int = 32) -> DataFrame:
    """Approximate quantile bin edges of the numeric offer columns."""
    rows = numeric_offers(_train(spark, folder))
    values = profiling.unpivot_values(rows, {c: F.col(c).cast("double") for c in BIN_COLUMNS})
    return profiling.quantile_edges(values, n_bins)


def join_features(spark: SparkSession, folder: str) -> DataFrame:
    """Offers with their application features; offers without any are left out."""
    return joins.join_features(_train(spark, folder), _features(spark, folder), "inner")


def left_join_features(spark: SparkSession, folder: str) -> DataFrame:
    """Offers with their application features; every offer is kept."""
    return joins.join_features(_train(spark, folder), _features(spark, folder), "left")


def profile_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration profile of both inputs in one table.

    Rows: table_name, section and the profile columns. Sections are the raw
    column profile of each table, the profile of the training offers after
    the numeric cast (the category candidates are its string rows), the
    amount thresholds, the histogram and box statistics of the amounts, the
    category values and the present upsell flags.
    """
    train, feats = _train(spark, folder), _features(spark, folder)
    cast = cast_numeric_columns(train, config.NUMERIC_TEXT_COLUMNS)

    def prof(df, table, section):
        return profiling.profile_columns(df).select(
            F.lit(table).alias("table_name"), F.lit(section).alias("section"),
            "column_name", "data_type",
            F.col("null_count").cast("double").alias("value_1"),
            F.col("distinct_count").cast("double").alias("value_2"))

    parts = [prof(train, "loan_offers", "columns"), prof(cast, "loan_offers", "columns_after_cast"),
             prof(feats, "app_features", "columns")]
    thr = threshold_counts(spark, folder).select(
        F.lit("loan_offers").alias("table_name"), F.lit("thresholds").alias("section"),
        F.lit("limit;req_loan_amount").alias("column_name"), F.lit("bigint").alias("data_type"),
        F.col("n_limit_over_100m").cast("double").alias("value_1"),
        F.col("n_req_over_200m").cast("double").alias("value_2"))
    hist = histogram(spark, folder).select(
        F.lit("loan_offers").alias("table_name"),
        F.concat(F.lit("histogram_bin_"), F.col("bin").cast("string")).alias("section"),
        "column_name", F.lit("double").alias("data_type"),
        F.col("lower").alias("value_1"), F.col("n_rows").cast("double").alias("value_2"))
    box = box_stats(spark, folder)
    box_long = box.selectExpr(
        "'loan_offers' as table_name", "column_name",
        "stack(4, 'box_quartiles_1', q1, median, 'box_quartiles_3', q3, iqr, "
        "'box_whiskers', lower_whisker, upper_whisker, 'box_outliers', "
        "cast(n_outliers as double), cast(n_values as double)) as (section, value_1, value_2)"
    ).select("table_name", "section", "column_name", F.lit("double").alias("data_type"),
             "value_1", "value_2")
    cats = category_values(train, config.CATEGORY_COLUMNS).select(
        F.lit("loan_offers").alias("table_name"),
        F.concat(F.lit("value:"), F.coalesce(F.col("value"), F.lit("<null>"))).alias("section"),
        "column_name", F.lit("string").alias("data_type"),
        F.lit(None).cast("double").alias("value_1"), F.lit(None).cast("double").alias("value_2"))
    flags = filter_not_null(spark, folder).groupBy("profuct_upsell_flag").count().select(
        F.lit("app_features").alias("table_name"), F.lit("upsell_flag_values").alias("section"),
        F.lit("profuct_upsell_flag").alias("column_name"), F.lit("double").alias("data_type"),
        F.col("profuct_upsell_flag").alias("value_1"), F.col("count").cast("double").alias("value_2"))
    out = parts[0]
    for p in parts[1:] + [thr, hist, box_long, cats, flags]:
        out = out.unionByName(p)
    return out


def offer_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column that the ranker reads from the new offers has moved from the training offers."""
    training, new = (cast_numeric_columns(read_table(spark, folder, name).dropDuplicates([config.OFFER_KEY]),
                                          config.NUMERIC_TEXT_COLUMNS) for name in ("loan_offers", "new_offers"))
    skipped = {*config.DROP_FROM_MODEL, *config.CATEGORY_COLUMNS, config.LABEL}
    return drift.column_drift(training, new, [c for c in training.columns if c not in skipped], config.CATEGORY_COLUMNS)
