"""Features that compare each offer with the other offers of its group.

A group is every row with one value of the group key (``app_id``); repeated
rows count as separate members, and a row with a null key belongs to no
group, so its relative features are null. Group statistics skip nulls.

Plan shape:

* Groups of up to ``LARGE_GROUP`` rows are dealt out whole, in one shuffle
  of the rows; windows over a group give its statistics and ranks.

Larger groups are spread, so that one hot group cannot land in a single task:

* Counts, extremes, means and deviations are ``groupBy`` aggregates with a
  map-side partial aggregation, joined back on the group key (adaptive
  execution broadcasts the statistics or splits a skewed join partition).
* Ranks are computed from a value-count table: one row per group, order and
  distinct value. That table is range-partitioned on (order, group, value),
  so a large group spreads over many partitions; ranks within a partition
  come from a window over a bounded slice, and the counts of the earlier
  slices of the same group are added from a small per-slice table. The
  range-partitioned table is checkpointed so that slice numbers stay fixed
  across the two uses.
* Rank lookups run on a narrow unpivoted projection and are pivoted back
  per offer, co-partitioned with the de-duplicated offers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerrank.config import EPS
from peerrank.functions.amounts import eps_ratio
from peerrank.session import checkpoint_dir


@dataclass(frozen=True)
class RankOrder:
    """One ordering of a column inside the group."""

    name: str
    column: str
    ascending: bool


#: Rows of a group that one task may hold.
LARGE_GROUP = 100_000

# The orderings the offer features rank by.
RATE_UP = RankOrder("rate", "rate", True)
LIMIT_DOWN = RankOrder("limit", "limit", False)
TERM_DOWN = RankOrder("term", "term", False)
EVA_DOWN = RankOrder("eva", "eva", False)
NCL_UP = RankOrder("ncl", "ncl", True)
VARIANT_UP = RankOrder("variant", "variant_no", True)

# Dense-rank outputs and the ordering each uses.
DENSE_RANKS = {
    "rate_rank_in_app": RATE_UP,
    "limit_rank_in_app": LIMIT_DOWN,
    "term_rank_in_app": TERM_DOWN,
    "eva_rank_in_app": EVA_DOWN,
    "ncl_rank_in_app": NCL_UP,
    "variant_rank_in_app": VARIANT_UP,
}
# Percentile-rank outputs (ties averaged) and their orderings.
PCT_RANKS = {
    "rate_pct_in_app": RATE_UP,
    "limit_pct_in_app": LIMIT_DOWN,
    "eva_pct_in_app": EVA_DOWN,
}

# Output column groups, in the order the prepared offers carry them.
COUNT_COLUMNS = ("offers_cnt_per_app",)
GAP_COLUMNS = ("rate_diff_from_best", "limit_diff_from_best", "eva_diff_from_best",
               "ncl_diff_from_best")
RATIO_COLUMNS = ("limit_ratio_to_max", "rate_ratio_to_min", "eva_ratio_to_max")
DELTA_COLUMNS = ("delta_rate_vs_app_mean", "delta_limit_vs_app_mean", "delta_term_vs_app_mean",
                 "delta_eva_vs_app_mean", "delta_ncl_vs_app_mean")
ZSCORE_COLUMNS = ("rate_zscore_in_app", "limit_zscore_in_app", "eva_zscore_in_app")
TO_BEST_COLUMNS = ("delta_rate_to_best", "delta_limit_to_best", "delta_eva_to_best")
FIRST_VARIANT_COLUMNS = ("is_first_variant",)

# Every relative feature, in the order of the prepared offers.
PEER_COLUMNS = (
    COUNT_COLUMNS
    + tuple(list(DENSE_RANKS)[:5])
    + GAP_COLUMNS
    + RATIO_COLUMNS
    + DELTA_COLUMNS
    + ZSCORE_COLUMNS
    + TO_BEST_COLUMNS
    + tuple(PCT_RANKS)
)
PEER_TAIL_COLUMNS = ("variant_rank_in_app", "is_first_variant")


def _stat_aggregates(row_key: str) -> dict[str, Column]:
    """Every per-group statistic the features compare against."""
    return {
        "_cnt_key": F.count(row_key),
        "_min_rate": F.min("rate"),
        "_max_limit": F.max("limit"),
        "_max_eva": F.max("eva"),
        "_min_ncl": F.min("ncl"),
        "_mean_rate": F.avg("rate"),
        "_mean_limit": F.avg("limit"),
        "_mean_term": F.avg("term"),
        "_mean_eva": F.avg("eva"),
        "_mean_ncl": F.avg("ncl"),
        "_std_rate": F.stddev_samp("rate"),
        "_std_limit": F.stddev_samp("limit"),
        "_std_eva": F.stddev_samp("eva"),
        "_n_rate": F.count("rate"),
        "_n_limit": F.count("limit"),
        "_n_eva": F.count("eva"),
    }


def group_statistics(rows: DataFrame, group: str = "app_id", row_key: str = "offer_id",
                     needed: set[str] | None = None) -> DataFrame:
    """One row per non-null group with the statistics in ``needed``."""
    aggs = _stat_aggregates(row_key)
    if needed is not None:
        aggs = {k: v for k, v in aggs.items() if k in needed}
    return rows.where(F.col(group).isNotNull()).groupBy(group).agg(
        *[expr.alias(name) for name, expr in aggs.items()])


def _sort_key(order: RankOrder) -> Column:
    value = F.col(order.column).cast("double")
    return value if order.ascending else -value


def ranked_values(rows: DataFrame, orders: list[RankOrder], group: str = "app_id",
                  n_slices: int | None = None) -> DataFrame:
    """Rank table: (_order, group, _key, _c, _n_below, _d_below).

    ``_key`` is the value in ascending sort direction, ``_c`` how many rows
    of the group hold it, ``_n_below`` how many rows hold a smaller key and
    ``_d_below`` how many distinct smaller keys there are.
    """
    spark = rows.sparkSession
    stack = ", ".join(f"{i}, `_k{i}`" for i in range(len(orders)))
    keyed = rows.where(F.col(group).isNotNull()).select(
        group, *[_sort_key(o).alias(f"_k{i}") for i, o in enumerate(orders)])
    counts = (
        keyed.selectExpr(group, f"stack({len(orders)}, {stack}) as (_order, _key)")
        .where(F.col("_key").isNotNull())
        .groupBy("_order", group, "_key")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    if n_slices is None:
        n_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    sliced = counts.repartitionByRange(n_slices, "_order", group, "_key").checkpoint(eager=True)
    sliced = sliced.withColumn("_slice", F.spark_partition_id())
    part = ["_slice", "_order", group]
    local_w = Window.partitionBy(*part).orderBy("_key")
    local = sliced.withColumns({
        "_n_local": F.coalesce(
            F.sum("_c").over(local_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_d_local": F.row_number().over(local_w) - 1,
    })
    totals = sliced.groupBy(*part).agg(F.sum("_c").alias("_n_slice"),
                                       F.count(F.lit(1)).alias("_d_slice"))
    before_w = Window.partitionBy("_order", group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        F.coalesce(F.sum("_n_slice").over(before_w), F.lit(0)).alias("_n_off"),
        F.coalesce(F.sum("_d_slice").over(before_w), F.lit(0)).alias("_d_off"),
    )
    return local.join(offsets, part).select(
        "_order", group, "_key", "_c",
        (F.col("_n_local") + F.col("_n_off")).alias("_n_below"),
        (F.col("_d_local") + F.col("_d_off")).alias("_d_below"),
    )


def rank_lookup(offers: DataFrame, ranks: DataFrame, orders: list[RankOrder],
                group: str = "app_id", row_key: str = "offer_id") -> DataFrame:
    """Per offer: _dense{i} and _avg{i} (mean 1-based rank of ties) per order."""
    stack = ", ".join(f"{i}, `_k{i}`" for i in range(len(orders)))
    narrow = (
        offers.where(F.col(group).isNotNull())
        .select(row_key, group, *[_sort_key(o).alias(f"_k{i}") for i, o in enumerate(orders)])
        .selectExpr(row_key, group, f"stack({len(orders)}, {stack}) as (_order, _key)")
        .where(F.col("_key").isNotNull())
    )
    joined = narrow.join(ranks, ["_order", group, "_key"])
    pivots = []
    for i in range(len(orders)):
        mine = F.col("_order") == i
        pivots.append(F.max(F.when(mine, F.col("_d_below") + 1)).cast("int").alias(f"_dense{i}"))
        pivots.append(F.max(F.when(mine, F.col("_n_below") + (F.col("_c") + 1) / 2.0))
                      .alias(f"_avg{i}"))
    return joined.groupBy(row_key).agg(*pivots)


def compared_whole(rows: DataFrame, orders: list[RankOrder], group: str = "app_id",
                   row_key: str = "offer_id") -> DataFrame:
    """De-duplicated offers with the statistics of their group, _dense{i} and _avg{i}, from whole groups.

    No row may have a null group, and rows of one ``row_key`` belong to one group.
    """
    members = Window.partitionBy(group)
    found = {name: expr.over(members) for name, expr in _stat_aggregates(row_key).items()}
    for i, order in enumerate(orders):
        key = _sort_key(order)
        # Up to a value, its ties included, there are as many rows as the last of the ties has for a number.
        upwards = members.orderBy(key.asc_nulls_last())
        found[f"_dense{i}"] = F.when(key.isNotNull(), F.dense_rank().over(upwards))
        found[f"_avg{i}"] = F.when(key.isNotNull(), (F.rank().over(upwards) + F.count(key).over(upwards)) / 2.0)
    copies = Window.partitionBy(group, row_key).orderBy(row_key)
    return rows.withColumns({**found, "_copy": F.row_number().over(copies)}).where("_copy = 1").drop("_copy")


def compared_spread(rows: DataFrame, orders: list[RankOrder], group: str = "app_id",
                    row_key: str = "offer_id") -> DataFrame:
    """The same as :func:`compared_whole` for groups of any size; a row with a null group gets nulls."""
    offers = rows.dropDuplicates([row_key])
    if orders:
        lookups = rank_lookup(offers, ranked_values(rows, orders, group), orders, group, row_key)
        offers = offers.join(lookups, row_key, "left")
    return offers.join(group_statistics(rows, group, row_key), group, "left")


def _outputs_needed(wanted):
    wanted = tuple(wanted)
    orders: list[RankOrder] = []
    for name in wanted:
        order = DENSE_RANKS.get(name) or PCT_RANKS.get(name)
        if name == "is_first_variant":
            order = VARIANT_UP
        if order is not None and order not in orders:
            orders.append(order)
    return orders


def peer_features(rows: DataFrame, wanted=PEER_COLUMNS + PEER_TAIL_COLUMNS,
                  group: str = "app_id", row_key: str = "offer_id",
                  eps: float = EPS, large_group: int = LARGE_GROUP) -> DataFrame:
    """De-duplicated offers with the relative features in ``wanted`` added.

    ``rows`` holds one row per offer row, repeats included, with numeric
    ``rate``, ``limit`` (already on the log scale), ``term``, ``eva``, ``ncl``
    and ``variant_no``. Statistics count every row; the result keeps one
    row per ``row_key``, whose rows are copies. Groups of more than
    ``large_group`` rows are spread over tasks.
    """
    wanted = tuple(wanted)
    orders = _outputs_needed(wanted)
    sizes = rows.groupBy(group).count().agg(
        F.sum("count").alias("n_rows"), F.count_if(F.col(group).isNull()).alias("n_null"),
        F.collect_list(F.when(F.col("count") > large_group, F.col(group))).alias("large")).first()
    is_large = F.col(group).isNull() | F.col(group).isin(sizes.large)
    spread = bool(sizes.large or sizes.n_null)
    whole = rows.where(~is_large) if spread else rows
    # The windows hold the rows of a task in memory, so tasks must not grow with the table.
    n_tasks = (sizes.n_rows or 0) // LARGE_GROUP
    if n_tasks > rows.sparkSession.sparkContext.defaultParallelism:
        whole = whole.repartition(n_tasks, group)
    out = compared_whole(whole, orders, group, row_key)
    if spread:
        out = out.unionByName(compared_spread(rows.where(is_large), orders, group, row_key))

    rate, limit, term, eva, ncl = (F.col(c).cast("double") for c in
                                   ("rate", "limit", "term", "eva", "ncl"))
    order_index = {o: i for i, o in enumerate(orders)}

    def dense(order):
        return F.col(f"_dense{order_index[order]}")

    def pct(order, n_col):
        return F.try_divide(F.col(f"_avg{order_index[order]}"), F.col(n_col).cast("double"))

    def z(x, mean, std):
        return F.try_divide(x - F.col(mean), F.col(std) + F.lit(eps))

    exprs: dict[str, Column] = {
        "offers_cnt_per_app": F.col("_cnt_key"),
        "rate_diff_from_best": rate - F.col("_min_rate"),
        "limit_diff_from_best": F.col("_max_limit") - limit,
        "eva_diff_from_best": F.col("_max_eva") - eva,
        "ncl_diff_from_best": ncl - F.col("_min_ncl"),
        "limit_ratio_to_max": eps_ratio(limit, F.col("_max_limit"), eps),
        "rate_ratio_to_min": eps_ratio(rate, F.col("_min_rate"), eps),
        "eva_ratio_to_max": eps_ratio(eva, F.col("_max_eva"), eps),
        "delta_rate_vs_app_mean": rate - F.col("_mean_rate"),
        "delta_limit_vs_app_mean": limit - F.col("_mean_limit"),
        "delta_term_vs_app_mean": term - F.col("_mean_term"),
        "delta_eva_vs_app_mean": eva - F.col("_mean_eva"),
        "delta_ncl_vs_app_mean": ncl - F.col("_mean_ncl"),
        "rate_zscore_in_app": z(rate, "_mean_rate", "_std_rate"),
        "limit_zscore_in_app": z(limit, "_mean_limit", "_std_limit"),
        "eva_zscore_in_app": z(eva, "_mean_eva", "_std_eva"),
        "delta_rate_to_best": rate - F.col("_min_rate"),
        "delta_limit_to_best": F.col("_max_limit") - limit,
        "delta_eva_to_best": F.col("_max_eva") - eva,
    }
    for name, order in DENSE_RANKS.items():
        if order in order_index:
            exprs[name] = dense(order)
    pct_counts = {"rate_pct_in_app": "_n_rate", "limit_pct_in_app": "_n_limit",
                  "eva_pct_in_app": "_n_eva"}
    for name, order in PCT_RANKS.items():
        if order in order_index:
            exprs[name] = pct(order, pct_counts[name])
    if VARIANT_UP in order_index:
        exprs["is_first_variant"] = F.when(dense(VARIANT_UP) == 1, 1).otherwise(0)
    out = out.withColumns({name: exprs[name] for name in wanted})
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def application_summary(rows: DataFrame, group: str = "app_id",
                        request_key: str = "request_id", label: str = "is_deal") -> DataFrame:
    """One row per group: sizes, deals and the statistics the features use."""
    return rows.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(request_key).alias("n_requests"),
        F.sum(label).cast("bigint").alias("n_deals"),
        F.min("rate").alias("min_rate"),
        F.avg("rate").alias("mean_rate"),
        F.stddev_samp("rate").alias("std_rate"),
        F.max("limit").alias("max_limit"),
        F.max("eva").alias("max_eva"),
        F.min("ncl").alias("min_ncl"),
    )
