"""How well single features rank the offers of a request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerrank import config
from peerrank.operators.ndcg import discount, ideal_dcg


def _orders(features: list[str]) -> list[tuple[int, str]]:
    return [(i, side) for i in range(len(features)) for side in ("high", "low")]


def screen(offers: DataFrame, features: list[str], k: int = config.NDCG_K, label: str = config.LABEL) -> DataFrame:
    """Mean NDCG@k of ordering each request by one feature alone: the highest first, and the lowest first."""
    return mean_gains(request_gains(offers, features, k, label), features, k)


def request_gains(offers: DataFrame, features: list[str], k: int = config.NDCG_K, label: str = config.LABEL,
                  dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """DCG@k of each request with a positive, by every feature in both orders, and the ideal DCG.

    Only positives add to it, so each of them is compared once with the offers of its request, for all
    features at a time: its position is one more than the number of offers ahead of it. Nulls come last in
    both orders; ties go by variant, then by offer id.

    Each request must have one value in the columns ``dealt_by``. Offers that are already dealt out to tasks
    by these columns are then compared where they are, without sending all features through another shuffle.
    """
    request = [*dealt_by, config.REQUEST_KEY]
    rows = offers.select(
        *request, F.struct(F.col(config.VARIANT_KEY), F.col(config.OFFER_KEY)).alias("tie"),
        (F.col(label) == 1).alias("positive"), F.struct(*[F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)]).alias("own"))
    positives = F.collect_list(F.when(F.col("positive"), F.struct("tie", "own"))).over(Window.partitionBy(*request))
    compared = rows.withColumn("to", positives).select(*request, "tie", "own", F.explode("to").alias("to"))

    def ahead(i: int, high: bool) -> Column:
        own, to = F.col(f"own.f{i}"), F.col(f"to.own.f{i}")
        better = own > to if high else own < to
        return F.when(own.eqNullSafe(to), F.col("tie") < F.col("to.tie")).otherwise(own.isNotNull() & (to.isNull() | better))

    orders = _orders(features)
    placed = compared.groupBy(*request, F.col("to.tie").alias("tie")).agg(
        *[(F.count_if(ahead(i, side == "high")) + 1).alias(f"{side}{i}") for i, side in orders])
    return placed.groupBy(*request).agg(
        F.count("*").alias("n"), *[F.sum(F.when(F.col(f"{side}{i}") <= k, discount(F.col(f"{side}{i}"))).otherwise(0.0)).alias(f"{side}{i}")
                                   for i, side in orders]).withColumn("ideal", ideal_dcg(F.col("n"), k)).drop(*request)


def mean_gains(gains: DataFrame, features: list[str], k: int = config.NDCG_K) -> DataFrame:
    """The means over requests, one row per feature."""
    orders = _orders(features)
    means = gains.agg(F.count("*").alias("n_requests"), *[F.avg(F.col(f"{side}{i}") / F.col("ideal")).alias(f"{side}{i}") for i, side in orders])
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"high{i}").alias(f"high_first_ndcg_at_{k}"),
                                        F.col(f"low{i}").alias(f"low_first_ndcg_at_{k}")) for i, f in enumerate(features)]))
    return means.select(each.alias("found"), "n_requests").select("found.*", "n_requests")
