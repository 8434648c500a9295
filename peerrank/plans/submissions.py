"""Jobs that score offers with saved trees and write submission files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerrank import config
from peerrank.models.attribution import contributions
from peerrank.models.lambdarank import lambda_gradients as lambda_gradients_of
from peerrank.models.trees import TreeEnsemble
from peerrank.operators import ndcg, scores, splits
from peerrank.plans.metrics import split_sides
from peerrank.plans.prepare import fit_dictionary, prepare_new_offers, prepare_offers
from peerrank.session import work_dir
from peerrank.sources.submission import read_submission, write_submission as write_file
from peerrank.sources.tables import OFFER_TYPES, check_required, check_types, read_table

KEY = config.OFFER_KEY


def _checked(spark, folder, name):
    df = read_table(spark, folder, name)
    required = config.REQUIRED_OFFER_COLUMNS + ((config.LABEL,) if name == "loan_offers" else ())
    check_required(df, required, name)
    return check_types(df, OFFER_TYPES, name)


def saved_model(spark: SparkSession, folder: str, name: str = "ranker_v1") -> TreeEnsemble:
    """The named model of the ``ranker_trees`` table."""
    return TreeEnsemble.from_table(read_table(spark, folder, "ranker_trees"), name)


def prepared_new_offers(spark: SparkSession, folder: str) -> DataFrame:
    """New offers prepared with dictionaries fitted on the training offers."""
    dictionary = fit_dictionary(_checked(spark, folder, "loan_offers"))
    return prepare_new_offers(_checked(spark, folder, "new_offers"), dictionary)


def score_with_saved_trees(spark: SparkSession, folder: str, name: str = "ranker_v1") -> DataFrame:
    """Each new offer scored by the saved model."""
    model = saved_model(spark, folder, name)
    return model.score(prepared_new_offers(spark, folder), keep=[KEY, "request_id", "variant_no"])


def explain_scores(spark: SparkSession, folder: str, name: str = "ranker_v1") -> DataFrame:
    """What each feature contributes to each new offer's score, measured against the training offers."""
    trained_on = _checked(spark, folder, "loan_offers")
    dictionary = fit_dictionary(trained_on)
    new = prepare_new_offers(_checked(spark, folder, "new_offers"), dictionary)
    return contributions(saved_model(spark, folder, name), prepare_offers(trained_on, dictionary), new, KEY)


def model_roundtrip(spark: SparkSession, folder: str, name: str = "ranker_v1",
                    path: str | None = None) -> DataFrame:
    """Scores of the model before and after a save and load by path."""
    model = saved_model(spark, folder, name)
    path = path or work_dir(spark, "models", name)
    model.save(spark, path)
    loaded = TreeEnsemble.load(spark, path)
    prepared = prepared_new_offers(spark, folder)
    before = model.score(prepared, keep=[KEY], output="score_before")
    after = loaded.score(prepared, keep=[KEY], output="score_after")
    return before.join(after, KEY)


def per_key_max(scored: DataFrame) -> DataFrame:
    """One row per (request_id, variant_no): the largest score of its offers."""
    return scored.groupBy("request_id", "variant_no").agg(F.max("score").alias("score"))


def score_and_submit(spark: SparkSession, folder: str, name: str = "ranker_v1",
                     out_dir: str | None = None) -> DataFrame:
    """Score the new offers with the saved model and write ``<name>.csv``."""
    submission = per_key_max(score_with_saved_trees(spark, folder, name))
    return read_submission(spark, write_file(submission, out_dir or work_dir(spark, "submissions"), name))


def evaluate_saved_ranker(spark: SparkSession, folder: str, name: str = "ranker_v1") -> DataFrame:
    """Mean NDCG@5 of the saved model on the validation requests."""
    model = saved_model(spark, folder, name)
    prepared = prepare_offers(_checked(spark, folder, "loan_offers"))
    _, validation = splits.split_offers(prepared)
    scored = model.score(validation, keep=[KEY, "request_id", "variant_no", config.LABEL])
    mean = ndcg.rank_and_score(scored, config.NDCG_K)
    return mean.select(F.lit(name).alias("model"),
                       F.col("mean_ndcg").alias(f"mean_ndcg_at_{config.NDCG_K}"), "n_requests")


def _new_keys(spark, folder) -> DataFrame:
    return read_table(spark, folder, "new_offers").select("request_id", "variant_no").distinct()


def write_submission(spark: SparkSession, folder: str, model: str = "model_a",
                     out_dir: str | None = None) -> DataFrame:
    """Write the stored scores of the new offers as one file and read it back."""
    stored = scores.model_scores(read_table(spark, folder, "offer_scores"), model)
    rows = _new_keys(spark, folder).join(stored, ["request_id", "variant_no"], "left")
    path = write_file(rows, out_dir or work_dir(spark, "submissions"), model, single_file=True)
    return read_submission(spark, path)


def blend_and_submit(spark: SparkSession, folder: str, models=("model_a", "model_b"),
                     weights=None, out_dir: str | None = None) -> DataFrame:
    """Blend stored scores on the new offers and write ``ensemble.csv``."""
    stored = read_table(spark, folder, "offer_scores")
    best = scores.best_scores(stored, models)
    wide = _new_keys(spark, folder).join(
        best.groupBy("request_id", "variant_no").agg(*[
            F.max(F.when(F.col("model") == m, F.col("score"))).alias(f"_s{i}")
            for i, m in enumerate(models)]),
        ["request_id", "variant_no"], "left")
    blended = scores.blend(wide, [f"_s{i}" for i in range(len(models))], weights).select(
        "request_id", "variant_no", "score")
    return read_submission(spark, write_file(blended, out_dir or work_dir(spark, "submissions"), "ensemble"))


def tune_blend_weights(spark: SparkSession, folder: str, models=("model_a", "model_b"), step: int = 10,
                       out_dir: str | None = None) -> DataFrame:
    """Mean NDCG@5 on the validation requests of every blend of two models, in steps of ``step`` percent.

    All blends are ranked in one pass. Exactly one is the best: the highest mean to nine decimals, then the
    most even weights, then the smaller first weight. ``ensemble.csv`` of the new offers is written with it.
    """
    _, offers = split_sides(spark, folder)
    best = scores.best_scores(read_table(spark, folder, "offer_scores"), models)
    both = best.groupBy(*scores.SCORE_KEY).agg(*[
        F.max(F.when(F.col("model") == m, F.col("score"))).alias(f"_s{i}") for i, m in enumerate(models)])
    share = F.col("weight_a_pct")
    blended = (offers.join(both, list(scores.SCORE_KEY), "left")
               .withColumn("weight_a_pct", F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step))))
               .withColumn("score", F.round((share * F.col("_s0") + (100 - share) * F.col("_s1")) / 100, 9)))
    ranked = scores.positions(blended, extra_partition=("weight_a_pct",))
    judged = ndcg.ndcg_by_request(ranked, config.NDCG_K, keys=("weight_a_pct",)).where("has_score")
    column = f"mean_ndcg_at_{config.NDCG_K}"
    means = ndcg.mean_ndcg(judged, f"ndcg_at_{config.NDCG_K}", keys=("weight_a_pct",)).withColumnRenamed("mean_ndcg", column)
    # One row per blend, so the result is small whatever the size of the tables.
    order = Window.orderBy(F.round(column, 9).desc_nulls_last(), F.abs(share - 50), share)
    found = (spark.range(0, 101, step).select(F.col("id").cast("int").alias("weight_a_pct")).join(means, "weight_a_pct", "left")
             .select("weight_a_pct", column, F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
                     (F.row_number().over(order) == 1).alias("is_best"))).collect()
    chosen = next(r.weight_a_pct for r in found if r.is_best)
    blend_and_submit(spark, folder, models, (chosen / 100, (100 - chosen) / 100), out_dir)
    return spark.createDataFrame(found, f"weight_a_pct int, {column} double, n_requests long, is_best boolean")


def lambda_gradients(spark: SparkSession, folder: str, model: str = "model_a") -> DataFrame:
    """One round of pairwise NDCG gradients with the stored scores as current scores."""
    offers = read_table(spark, folder, "loan_offers").dropDuplicates([KEY])
    attached = scores.attach_scores(offers, read_table(spark, folder, "offer_scores"), model)
    return lambda_gradients_of(attached)
