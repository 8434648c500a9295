"""NDCG@k of ranked request lists with binary labels.

DCG sums 1/log2(p + 1) over positions p <= k holding a positive; the ideal
DCG sums the same over positions 1..min(P, k), P being the request's
positives. NDCG is their ratio and is null for a request without a
positive, which the mean then skips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerrank.config import NDCG_K
from peerrank.operators.scores import positions


def discount(position: Column) -> Column:
    return F.lit(1.0) / F.log2(position.cast("double") + F.lit(1.0))


def ideal_dcg(n_pos: Column, k: int) -> Column:
    """Sum of 1/log2(p + 1) for p = 1..min(n_pos, k); null when n_pos is 0."""
    top = F.least(n_pos, F.lit(k)).cast("int")
    return F.when(n_pos > 0, F.aggregate(
        F.sequence(F.lit(1), top), F.lit(0.0), lambda acc, p: acc + discount(p)))


def ndcg_by_request(ranked: DataFrame, k: int = NDCG_K, label: str = "is_deal",
                    group: str = "request_id", score: str = "score",
                    keys=()) -> DataFrame:
    """Per request: n_offers, n_deals, has_score, dcg and ndcg_at_<k>.

    ``ranked`` carries ``position``. ``keys`` are extra grouping columns,
    such as the model.
    """
    is_pos = F.col(label) == 1
    per = ranked.groupBy(*keys, group).agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(is_pos).alias("n_deals"),
        (F.count(score) > 0).alias("has_score"),
        F.sum(F.when(is_pos & (F.col("position") <= k), discount(F.col("position")))).alias("_dcg"),
    )
    return per.withColumn(
        f"ndcg_at_{k}",
        F.try_divide(F.coalesce(F.col("_dcg"), F.lit(0.0)), ideal_dcg(F.col("n_deals"), k)),
    ).drop("_dcg")


def ndcg_sweep(ranked: DataFrame, ks, label: str = "is_deal", group: str = "request_id",
               score: str = "score", keys=()) -> DataFrame:
    """Per request and cut-off k: ndcg. One pass; the cut-offs are unpivoted after."""
    ks = list(ks)
    is_pos = F.col(label) == 1
    per = ranked.groupBy(*keys, group).agg(
        F.count_if(is_pos).alias("n_deals"),
        (F.count(score) > 0).alias("has_score"),
        *[F.sum(F.when(is_pos & (F.col("position") <= k), discount(F.col("position"))))
          .alias(f"_dcg{k}") for k in ks],
    )
    per = per.withColumns({
        f"_ndcg{k}": F.try_divide(F.coalesce(F.col(f"_dcg{k}"), F.lit(0.0)),
                                  ideal_dcg(F.col("n_deals"), k)) for k in ks})
    stack = ", ".join(f"{k}, `_ndcg{k}`" for k in ks)
    return per.selectExpr(*keys, group, "has_score", f"stack({len(ks)}, {stack}) as (k, ndcg)")


def mean_ndcg(per_request: DataFrame, column: str, keys=()) -> DataFrame:
    """Unweighted mean over requests with a non-null NDCG, and their count."""
    agg = [F.avg(column).alias("mean_ndcg"), F.count(column).alias("n_requests")]
    if keys:
        return per_request.groupBy(*keys).agg(*agg)
    return per_request.agg(*agg)


def rank_and_score(offers: DataFrame, k: int = NDCG_K, score: str = "score",
                   label: str = "is_deal", require_score: bool = True) -> DataFrame:
    """Mean NDCG@k of ``offers`` ordered by ``score``: mean_ndcg, n_requests."""
    per = ndcg_by_request(positions(offers, score), k, label, score=score)
    if require_score:
        per = per.where("has_score")
    return mean_ndcg(per, f"ndcg_at_{k}")
