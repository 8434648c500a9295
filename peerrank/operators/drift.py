"""How far the columns of one table have moved from those of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.operators.peer_features import RankOrder, ranked_values
from peerrank.operators.profiling import unpivot_values

# Smallest share of a bin, so that bins missing on one side keep the logarithm finite.
LEAST_SHARE = 0.0001


def decile_edges(values: DataFrame) -> DataFrame:
    """Per column of (column_name, v): for j = 1 to 9 the smallest v with at least j/10 of the values at or below it."""
    counts = values.groupBy("column_name").agg(F.count("*").alias("n"))
    ranks = ranked_values(values, [RankOrder("v", "v", True)], group="column_name").join(counts, "column_name")
    reached = ranks.withColumns({"first": F.expr("10 * _n_below div n + 1"),
                                 "last": F.expr("least(10 * (_n_below + _c) div n, 9)")}).where("first <= last")
    return (reached.select("column_name", "_key", F.explode(F.sequence("first", "last")))
            .groupBy("column_name").agg(F.collect_list("_key").alias("edges")))


def column_drift(training: DataFrame, new: DataFrame, numbers, categories) -> DataFrame:
    """Population stability of each column: column_name, drift, training_null_share, new_null_share.

    Numbers fall into the exact deciles of the training table, categories into one bin per value, and
    null and NaN into a bin of their own. Drift sums (q - p) ln(q / p) over the bins, p and q being their
    shares of all training and all new rows. An empty table makes drift and its own share null.
    """
    exprs = {c: F.col(c).cast("double") for c in numbers}
    edges = decile_edges(unpivot_values(training, exprs))

    def counts(rows: DataFrame, name: str) -> DataFrame:
        stacked = ", ".join(f"'{c}', double(`{c}`), string(null)" for c in numbers)
        stacked += "".join(f", '{c}', double(null), string(`{c}`)" for c in categories)
        # Equal values are counted before the edges are joined, one short row per column.
        found = (rows.selectExpr(f"stack({len(numbers) + len(categories)}, {stacked}) AS (column_name, v, value)")
                 .groupBy("column_name", F.when(~F.isnan("v"), F.col("v")).alias("v"), "value").agg(F.count("*").alias("n")))
        below = F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda e: e < F.col("v")))
        return (found.join(edges, "column_name", "left")
                .groupBy("column_name", F.when(F.col("v").isNotNull(), below.cast("string")).otherwise(F.col("value"))
                         .alias("bin")).agg(F.sum("n").alias(name)))

    both = counts(training, "p").withColumn("q", F.lit(0)).unionByName(counts(new, "q").withColumn("p", F.lit(0)))
    bins = both.groupBy("column_name", "bin").agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    totals = training.agg(F.count("*").alias("all_p")).join(new.agg(F.count("*").alias("all_q")), F.lit(True))
    names = training.sparkSession.createDataFrame([(c,) for c in (*numbers, *categories)], "column_name string")
    shares = names.join(totals, F.lit(True)).join(bins, "column_name", "left").withColumns(
        {s: F.try_divide(F.coalesce(s, F.lit(0)), f"all_{s}") for s in "pq"})
    p, q = (F.greatest(F.when(F.col(f"all_{s}") > 0, F.col(s)), F.lit(LEAST_SHARE)) for s in "pq")
    filled = F.min(F.least("all_p", "all_q")) > 0

    def null_share(s: str):
        return F.when(F.max(f"all_{s}") > 0, F.coalesce(F.max(F.when(F.col("bin").isNull(), F.col(s))), F.lit(0.0)))

    return shares.groupBy("column_name").agg(
        F.when(filled, F.sum((q - p) * F.ln(q / p))).alias("drift"),
        null_share("p").alias("training_null_share"), null_share("q").alias("new_null_share"))
