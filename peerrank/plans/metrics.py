"""Jobs over stored scores: ordering, NDCG, baselines, splits and blends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerrank import config
from peerrank.functions.numeric import parse_number
from peerrank.operators import ndcg, scores, splits
from peerrank.sources.tables import check_required, read_table

KEY = config.OFFER_KEY
K = config.NDCG_K


def _offers(spark: SparkSession, folder: str, name: str = "loan_offers") -> DataFrame:
    df = read_table(spark, folder, name)
    required = config.REQUIRED_OFFER_COLUMNS + ((config.LABEL,) if name == "loan_offers" else ())
    return check_required(df, required, name).dropDuplicates([KEY])


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return check_required(read_table(spark, folder, "offer_scores"),
                          ("model", "request_id", "variant_no", "score"), "offer_scores")


def _scored_offers(offers: DataFrame, stored: DataFrame, models=None) -> DataFrame:
    """Offers of every request a model scores, with that model's score or null.

    Each (model, request) pair that has a score row brings all offers of the
    request (an equi-join on the request), so unscored offers still take
    their place at the end of the list.
    """
    best = scores.best_scores(stored, models)
    pairs = best.select("model", "request_id").distinct()
    return (offers.join(pairs, "request_id")
            .join(best, ["model", "request_id", "variant_no"], "left"))


def attach_scores(spark: SparkSession, folder: str, model: str = "model_a") -> DataFrame:
    """Each training offer with the model's stored score."""
    return scores.attach_scores(_offers(spark, folder), _scores(spark, folder), model).select(
        KEY, "request_id", "variant_no", config.LABEL, "score")


def order_by_score(spark: SparkSession, folder: str, model: str = "model_a") -> DataFrame:
    """Position of each training offer in its request by the model's score."""
    attached = scores.attach_scores(_offers(spark, folder), _scores(spark, folder), model)
    return scores.positions(attached).select(KEY, "request_id", "score", "position")


def top_k_per_group(spark: SparkSession, folder: str, model: str = "model_a",
                    k: int = K) -> DataFrame:
    """The first k offers of each request by the model's score."""
    attached = scores.attach_scores(_offers(spark, folder), _scores(spark, folder), model)
    return scores.top_k(attached, k).select(KEY, "request_id", "position", "score", config.LABEL)


def _per_request(spark, folder, models, offers=None) -> DataFrame:
    offers = offers if offers is not None else _offers(spark, folder)
    scored = _scored_offers(offers, _scores(spark, folder), models)
    ranked = scores.positions(scored, extra_partition=("model",))
    return ndcg.ndcg_by_request(ranked, K, keys=("model",)).where("has_score")


def ndcg_per_group(spark: SparkSession, folder: str, model: str = "model_a") -> DataFrame:
    """NDCG@5 of each request the model scores."""
    return _per_request(spark, folder, [model]).select(
        "request_id", "n_offers", "n_deals", f"ndcg_at_{K}")


def _model_means(per_request: DataFrame, models_table: DataFrame) -> DataFrame:
    means = ndcg.mean_ndcg(per_request, f"ndcg_at_{K}", keys=("model",))
    return (models_table.join(means, "model", "left").select(
        "model", F.col("mean_ndcg").alias(f"mean_ndcg_at_{K}"),
        F.coalesce(F.col("n_requests"), F.lit(0)).alias("n_requests")))


def mean_ndcg(spark: SparkSession, folder: str, model: str = "model_a") -> DataFrame:
    """Mean NDCG@5 of the model over training requests with a deal."""
    per = _per_request(spark, folder, [model])
    models = spark.createDataFrame([(model,)], "model string")
    return _model_means(per, models)


def compare_models_ndcg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean NDCG@5 of every stored model, side by side."""
    per = _per_request(spark, folder, None)
    return _model_means(per, _scores(spark, folder).select("model").distinct())


def ndcg_at_k_sweep(spark: SparkSession, folder: str, ks=range(1, 11)) -> DataFrame:
    """Mean NDCG at cut-offs 1 to 10 for every stored model."""
    scored = _scored_offers(_offers(spark, folder), _scores(spark, folder))
    ranked = scores.positions(scored, extra_partition=("model",))
    sweep = ndcg.ndcg_sweep(ranked, list(ks), keys=("model",)).where("has_score")
    means = sweep.groupBy("model", F.col("k").cast("int").alias("k")).agg(
        F.avg("ndcg").alias("mean_ndcg"), F.count("ndcg").alias("n_requests"))
    # A model that scores none of the offers has rows too, without a mean.
    every = _scores(spark, folder).select("model").distinct().select(
        "model", F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k"))
    return every.join(means, ["model", "k"], "left").select(
        "model", "k", "mean_ndcg", F.coalesce("n_requests", F.lit(0)).alias("n_requests"))


def _baseline(offers: DataFrame, score) -> DataFrame:
    ranked = scores.positions(offers.withColumn("score", score))
    per = ndcg.ndcg_by_request(ranked, K)
    return ndcg.mean_ndcg(per, f"ndcg_at_{K}").select(
        F.col("mean_ndcg").alias(f"mean_ndcg_at_{K}"), "n_requests")


def lowest_rate_baseline(offers: DataFrame) -> DataFrame:
    """Mean NDCG@5 when the lowest rate ranks first."""
    return _baseline(offers, -parse_number("rate"))


def variant_order_baseline(offers: DataFrame) -> DataFrame:
    """Mean NDCG@5 when offers keep their variant order."""
    return _baseline(offers, F.lit(0.0))


def baseline_ndcg_lowest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Untrained baseline: lowest rate first."""
    return lowest_rate_baseline(_offers(spark, folder))


def baseline_ndcg_variant_order(spark: SparkSession, folder: str) -> DataFrame:
    """Untrained baseline: variant order."""
    return variant_order_baseline(_offers(spark, folder))


def group_split(spark: SparkSession, folder: str) -> DataFrame:
    """Validation flag of every training request."""
    return splits.request_sides(read_table(spark, folder, "loan_offers"))


def split_sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Training-side and validation-side offers, with request_id, variant_no and is_deal."""
    return splits.split_offers(_offers(spark, folder))


def validation_ndcg_of_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean NDCG@5 of every stored model on the validation requests."""
    _, validation = split_sides(spark, folder)
    per = _per_request(spark, folder, None, offers=validation)
    return _model_means(per, _scores(spark, folder).select("model").distinct())


def group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per training request, repeats included."""
    return read_table(spark, folder, "loan_offers").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_offers"))


def group_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Five balanced folds of whole requests."""
    return splits.balanced_folds(read_table(spark, folder, "loan_offers"))


def blend_scores(spark: SparkSession, folder: str, models=("model_a", "model_b"),
                 weights=None) -> DataFrame:
    """Weighted sum of stored raw scores per (request_id, variant_no)."""
    return scores.blend_stored(_scores(spark, folder), models, weights)


def check_one_deal_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Requests without exactly one deal, or with labels other than 0 and 1."""
    label = F.col(config.LABEL)
    per = _offers(spark, folder).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(label == 1).alias("n_deals"),
        F.count_if(label.isNull() | ~label.isin(0, 1)).alias("n_bad_labels"))
    return per.where((F.col("n_deals") != 1) | (F.col("n_bad_labels") > 0))


def repeated_offer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Offer ids on two or more rows, and whether those rows agree in every column.

    Repeated ids are found on the id column alone; only their rows are then
    shuffled whole for the comparison.
    """
    raw = read_table(spark, folder, "loan_offers")
    repeated = (raw.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1))
    rows = raw.join(repeated.select(KEY), KEY, "left_semi")
    agree = rows.groupBy(KEY).agg(
        (F.count_distinct(F.struct(*[F.col(c) for c in raw.columns])) == 1).alias("identical"))
    return repeated.join(agree, KEY).select(KEY, "n_rows", "identical")


def requests_spanning_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose rows name more than one application."""
    raw = read_table(spark, folder, "loan_offers")
    per = raw.groupBy("request_id").agg(
        (F.count_distinct(config.APP_KEY)
         + F.max(F.col(config.APP_KEY).isNull().cast("int"))).alias("n_apps"))
    return per.where(F.col("n_apps") > 1)


def late_partition_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Offers filed under a load date later than the day their request arrived."""
    from peerrank.functions.calendar import parse_date

    offers = _offers(spark, folder).select(
        KEY, "request_id", F.to_date("request_received").alias("received_date"),
        parse_date("date_part").alias("load_date"))
    return offers.where(F.col("load_date") > F.col("received_date")).withColumn(
        "days_late", F.datediff("load_date", "received_date"))
