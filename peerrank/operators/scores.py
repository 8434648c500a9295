"""Stored model scores: picking one score per offer, ordering and blending.

A model's score of an offer is the largest non-NaN score among that model's
rows for the offer's request and variant; null when there is none. Score
rows naming no offer are ignored when scores are attached to offers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerrank.config import BLEND_WEIGHTS

SCORE_KEY = ("request_id", "variant_no")


def best_scores(scores: DataFrame, models=None) -> DataFrame:
    """One row per (model, request_id, variant_no): the largest non-NaN score.

    A pre-aggregation on the key runs before the shuffle, so repeated score
    rows collapse map-side.
    """
    if models is not None:
        scores = scores.where(F.col("model").isin(list(models)))
    clean = F.when(~F.isnan("score"), F.col("score"))
    return scores.groupBy("model", *SCORE_KEY).agg(F.max(clean).alias("score"))


def model_scores(scores: DataFrame, model: str) -> DataFrame:
    """(request_id, variant_no, score) of one model."""
    return best_scores(scores, [model]).drop("model")


def attach_scores(offers: DataFrame, scores: DataFrame, model: str) -> DataFrame:
    """Offers with ``score`` from ``model``; offers without one keep a null score."""
    return offers.join(model_scores(scores, model), list(SCORE_KEY), "left")


def ranking_order(score: str = "score") -> list[Column]:
    """Score descending with nulls last, then variant_no, then offer_id."""
    return [F.col(score).desc_nulls_last(), F.col("variant_no").asc(), F.col("offer_id").asc()]


def positions(offers: DataFrame, score: str = "score", group: str = "request_id",
              extra_partition=()) -> DataFrame:
    """Add ``position``, from 1, of each offer within its request.

    Requests are short lists (1 to 50 offers), so the window over one
    request stays small.
    """
    w = Window.partitionBy(*extra_partition, group).orderBy(*ranking_order(score))
    return offers.withColumn("position", F.row_number().over(w))


def top_k(offers: DataFrame, k: int, score: str = "score", group: str = "request_id") -> DataFrame:
    """The first ``k`` offers of each request by score."""
    return positions(offers, score, group).where(F.col("position") <= k)


def blend_weights(n_models: int, weights=BLEND_WEIGHTS) -> list[float]:
    """Weights of ``n_models`` models: the given ones, then one minus their sum.

    With two configured weights a third model gets ``1 - w1 - w2``; further
    models beyond that are not allowed.
    """
    weights = list(weights)
    if n_models <= len(weights):
        return weights[:n_models]
    if n_models == len(weights) + 1:
        return weights + [1.0 - sum(weights)]
    raise ValueError(f"{n_models} models need at least {n_models - 1} weights")


def blend(frame: DataFrame, score_columns, weights=None, out: str = "score") -> DataFrame:
    """Weighted sum of raw score columns, null when any of them is null."""
    score_columns = list(score_columns)
    weights = blend_weights(len(score_columns)) if weights is None else list(weights)
    total = None
    for c, w in zip(score_columns, weights):
        term = F.col(c) * F.lit(float(w))
        total = term if total is None else total + term
    return frame.withColumn(out, total)


def blend_stored(scores: DataFrame, models, weights=None) -> DataFrame:
    """Blend of stored model scores per (request_id, variant_no).

    One row per key that any of the models scores; the blend is null when
    one of the models has no score for the key. The per-model pivot is a
    single aggregation on the key.
    """
    models = list(models)
    best = best_scores(scores, models)
    wide = best.groupBy(*SCORE_KEY).agg(*[
        F.max(F.when(F.col("model") == m, F.col("score"))).alias(f"_s{i}")
        for i, m in enumerate(models)])
    return blend(wide, [f"_s{i}" for i in range(len(models))], weights).select(*SCORE_KEY, "score")
