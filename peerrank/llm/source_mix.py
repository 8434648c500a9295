"""Mixing sources to target weights by fitting word budgets exactly.

Every source has a budget of words. Whole passes over the source come first; what remains is filled
with part of its documents. They are counted by exact length, each length gives its share, and a
bounded-knapsack search over the lengths left fills the last words. Documents of one length are
interchangeable, so which of them are taken is decided by a seeded hash.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerrank.llm.storage import saved

#: Weights of the sources in order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is passed over at most so many times.
MOST_PASSES = 3
#: Words that the knapsack search fills at most.
EXACT_WORDS = 1 << 16
#: Documents of one source and length that are ordered in one piece.
SLOT = 10_000


def word_count(text: Column | str) -> Column:
    """Words of a text, being runs of anything but ASCII white space; null has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: int = MOST_PASSES) -> dict[str | None, float]:
    """Words that each source should give, together as many as all sources hold.

    Sources weigh by their order, null last. No target exceeds ``most`` times its source's size; what
    is cut off goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    found: dict[str | None, float] = {}
    rest, open_sources = float(sum(sizes.values())), order
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if rest * weight[s] / total > most * sizes[s]]
        if not full:
            return found | {s: rest * weight[s] / total for s in open_sources}
        found |= {s: float(most * sizes[s]) for s in full}
        rest -= sum(found[s] for s in full)
        open_sources = [s for s in open_sources if s not in found]
    return found


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their words come to the budget, or just below.

    Each length first gives the budget's share of its documents. Then the longest that fit fill up,
    until at most EXACT_WORDS are missing; the best sum for those is found exactly.
    """
    total = sum(size * n for size, n in counts.items())
    taken = {size: n * budget // total if total else 0 for size, n in counts.items()}
    rest = budget - sum(size * n for size, n in taken.items())
    for size in sorted(counts, reverse=True):
        if rest <= EXACT_WORDS:
            break
        more = min(counts[size] - taken[size], -(-(rest - EXACT_WORDS) // size), rest // size) if size else 0
        taken[size] += more
        rest -= more * size
    # Bit s of ``reached`` says that s words can be filled; ``by`` remembers what reached it first.
    reached, by, mask = 1, {}, (1 << min(rest, EXACT_WORDS) + 1) - 1
    for size in sorted(counts, reverse=True):
        left, pack = min(counts[size] - taken[size], rest // size if size else 0), 1
        while left > 0 and not reached >> rest & 1:
            pack = min(pack, left)
            new = (reached << size * pack) & mask & ~reached
            reached |= new
            while new:
                low = new & -new
                by[low.bit_length() - 1] = (size, pack)
                new ^= low
            left -= pack
            pack *= 2
    at = reached.bit_length() - 1
    while at:
        size, pack = by[at]
        taken[size] += pack
        at -= size * pack
    return taken


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
        weights: tuple[float, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """(id, source, size, source_size, target, copies) per row of ``docs``.

    ``copies`` is how often the mixture takes the document. One number per source reaches the driver.
    Rows that repeat an id are documents of their own, empty ones are taken as whole passes only, and
    sources without words have a target of 0. The same table and seed give the same mixture.
    """
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")))
    sizes = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    goals = targets(sizes, weights)
    # Whole passes and the words beyond them come from one rounded budget, or a pass could get lost between them.
    budgets = {s: divmod(round(goals[s]), sizes[s]) if sizes[s] else (0, 0) for s in sizes}
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], goals[s], budgets[s][0]) for s in sizes],
        "source string, source_size long, target double, passes long")

    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("n"))

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        _, rest = budgets[None if pd.isna(pdf["source"].iloc[0]) else pdf["source"].iloc[0]]
        taken = fit_budget(dict(zip(pdf["size"].tolist(), pdf["n"].tolist())), rest)
        return pdf.assign(take=pdf["size"].map(taken))

    quota = saved(lengths.groupBy("source").applyInPandas(fill, "source string, size long, n long, take long")
                  .withColumn("slots", F.ceil(F.col("n") / SLOT)))

    # A seeded order of the documents of one length, in slots so that a common length is no single group.
    same = lambda a, b: a["source"].eqNullSafe(b["source"]) & (a["size"] == b["size"])
    place = F.xxhash64("id", F.lit(seed))
    drawn = (sized.join(quota, same(sized, quota)).select(sized["*"], "take", "slots", place.alias("place"))
             .withColumn("slot", F.pmod("place", "slots")))
    filled = drawn.groupBy("source", "size", "slot").agg(F.count("*").alias("in_slot"))
    before = filled.withColumn("before", F.sum("in_slot").over(
        Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)))
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("place", "id"))
    ranked = drawn.withColumn("rank", rank)
    ranked = (ranked.join(before, same(ranked, before) & (ranked["slot"] == before["slot"]))
              .select(ranked["*"], F.coalesce("before", F.lit(0)).alias("before")))
    extra = (F.col("before") + F.col("rank") <= F.col("take")).cast("long")
    return (ranked.join(F.broadcast(plan), ranked["source"].eqNullSafe(plan["source"]))
            .select("id", ranked["source"], "size", "source_size", "target", (F.col("passes") + extra).alias("copies")))
