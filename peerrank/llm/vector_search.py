"""Nearest neighbours by largest inner product, with an adaptive scan of the dimensions.

Vectors are spread over lists around fitted centres, and a query looks into the nearest lists. There,
vectors are rotated at random and read in blocks of columns. After each block a hypothesis test asks
whether a candidate, judged by its partial distance, can still be among the nearest; most candidates
are abandoned before all columns are read. One more coordinate that evens out the norms turns the
largest inner product into the smallest distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerrank.llm.storage import saved

#: Numbers in the sample that the centres are fitted on.
SAMPLE_NUMBERS = 1_500_000
#: Vectors in a list, on average, and lists at most.
LIST_ROWS = 4_096
MOST_LISTS = 4_096
#: Rows and queries that one task compares at a time.
CELL_ROWS = 8_192
PACK = 8_192
#: Share of the nearest rows that the lists a query looks into must hold, and queries that it is measured on.
HELD = 0.96
MEASURED = 256
#: Columns read before each test, and how many deviations a partial distance may mislead by.
COLUMNS = 16
DOUBT = 2.1


def is_searchable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def fit_centres(rows: np.ndarray, count: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Centres of ``count`` lists by k-means."""
    rng = np.random.default_rng(seed)
    rows = np.unique(rows, axis=0)
    centres = rows[rng.permutation(len(rows))[:count]]
    for _ in range(rounds):
        own = nearest_centres(rows, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        sizes = np.bincount(own, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_centres(rows: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    far = (centres**2).sum(axis=1) - 2 * rows @ centres.T
    return np.argsort(far, axis=1, kind="stable")[:, :count] if count > 1 else far.argmin(axis=1)[:, None]


def lists_needed(queries: np.ndarray, rows: np.ndarray, same: np.ndarray, centres: np.ndarray, most: float,
                 k: int, held: float) -> int:
    """How many of its nearest lists a query must look into so that they hold the share ``held`` of the
    ``k`` best rows, by comparing all queries with all rows. Pairs marked in ``same`` don't count.

    The best of a sample lie farther off than those of the whole table, so a sample asks for more lists, not fewer.
    """
    if len(centres) == 1 or not len(queries):
        return 1
    own = nearest_centres(evened(rows, most), centres, 1)[:, 0]
    place = np.argsort(nearest_centres(np.hstack([queries, np.zeros((len(queries), 1))]), centres, len(centres)), axis=1)
    scores = np.where(same, -np.inf, queries @ rows.T)
    best = np.argpartition(-scores, min(k, len(rows)) - 1, axis=1)[:, :k]
    places = np.sort(np.take_along_axis(place, own[best], axis=1), axis=None)
    return int(places[math.ceil(held * len(places)) - 1]) + 1


def evened(rows: np.ndarray, most: float) -> np.ndarray:
    """Vectors with one more coordinate, so that all have the norm ``most``."""
    return np.hstack([rows, np.sqrt(np.maximum(0, most**2 - (rows**2).sum(axis=1)))[:, None]])


def adaptive_scan(queries: np.ndarray, rows: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) pairs that survive the tests, each query's nearest ``keep`` rows among them.

    Both matrices are rotated already. After each block of columns, the rows that are nearest so far are
    measured in full; the farthest of them is the query's limit. A block is computed for all rows while
    many of them are still in the race, and pair by pair once few are left.
    """
    size = rows.shape[1]
    keep = min(keep, len(rows))
    part = np.zeros((len(queries), len(rows)), np.float32)
    limit = np.full(len(queries), np.inf, np.float32)
    read = 0
    while read < size:
        after = min(size, read + COLUMNS)
        q, x = queries[:, read:after], rows[:, read:after]
        # Two more columns turn the products into squared distances.
        left = np.column_stack([-2 * q, (q**2).sum(axis=1), np.ones(len(q), q.dtype)])
        part += left @ np.column_stack([x, np.ones(len(x), x.dtype), (x**2).sum(axis=1)]).T
        read = after
        near = np.argpartition(part, keep - 1, axis=1)[:, :keep]
        full = ((queries[:, None, :] - rows[near])**2).sum(axis=2).max(axis=1)
        limit = np.minimum(limit, full * (1 + 1e-5) + 1e-6)
        open_rows = part <= _bound(limit, read, size)[:, None]
        if np.count_nonzero(open_rows) < 0.05 * part.size:
            break
    at_q, at_x = np.nonzero(open_rows)
    far = part[at_q, at_x]
    while read < size:
        after = min(size, read + COLUMNS)
        far = far + ((queries[at_q, read:after] - rows[at_x, read:after])**2).sum(axis=1)
        read = after
        stays = far <= _bound(limit, read, size)[at_q]
        at_q, at_x, far = at_q[stays], at_x[stays], far[stays]
    return at_q, at_x


def _bound(limit: np.ndarray, read: int, size: int) -> np.ndarray:
    """The partial distance beyond which a row is taken to be farther than the limit in all columns."""
    return limit if read == size else limit * (read / size * (1 + DOUBT / math.sqrt(read))**2)


def search(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *,
           k: int = 20, held: float = HELD) -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` rows of ``vectors`` with the largest inner product.

    Scores are exact, in double precision on the original vectors; ties go to the smaller id. Fewer
    candidates give fewer rows. A query never finds its own id. Vectors that are null, zero, not finite or
    not of the commonest length take no part, nor do null ids; rows that repeat an id count once per query.
    All vectors are indexed; only the centres and the number of lists to look into, which hold the share
    ``held`` of the nearest rows, come from a sample. Large lists and many queries are cut into
    blocks, so a frequent vector is no burden to any one task.
    """
    raw = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id IS NOT NULL")
    common = raw.where("size(v) > 0").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common["n"] if common else 1
    valid = is_searchable(F.col("v"), size)
    rows = raw.where(valid)
    asked = (queries.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
             .where(valid & F.col("id").isNotNull()).dropDuplicates(["id"]))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    total, most = rows.agg(F.count("*"), F.max(norm)).first()
    most = most or 1.0
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(max(1, SAMPLE_NUMBERS // size)).select("id", "v").toPandas()
    n_lists = min(MOST_LISTS, max(1, round(total / LIST_ROWS)))
    known = np.stack(sample["v"]) if len(sample) else np.ones((1, size))
    centres = fit_centres(evened(known, most), n_lists)
    shared = vectors.sparkSession.sparkContext.broadcast(centres)
    looks = 1
    if len(centres) > 1:
        tried = asked.orderBy(F.xxhash64("id"), "id").limit(MEASURED).toPandas()
        same = tried["id"].to_numpy()[:, None] == sample["id"].to_numpy()
        looks = lists_needed(np.stack(tried["v"]) if len(tried) else np.ones((0, size)), known, same, centres, most, k, held)

    @F.pandas_udf("int")
    def own_list(v: pd.Series) -> pd.Series:
        return pd.Series(nearest_centres(evened(np.stack(v), most), shared.value, 1)[:, 0])

    @F.pandas_udf("array<int>")
    def near_lists(v: pd.Series) -> pd.Series:
        flat = np.hstack([np.stack(v), np.zeros((len(v), 1))])
        return pd.Series(list(nearest_centres(flat, shared.value, looks).reshape(len(v), -1)), dtype=object)

    listed = saved(rows.select("id", "v", own_list("v").alias("list")))
    blocks = {r["list"]: -(-r["count"] // CELL_ROWS) for r in listed.groupBy("list").count().collect()}
    cells = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair)) if blocks else F.create_map().cast("map<int,int>")
    packs = max(1, -(-asked.count() // PACK))
    placed = listed.select("id", "v", "list", F.pmod(F.xxhash64("id"), cells[F.col("list")]).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(packs - 1))).alias("pack"))
    sent = (asked.select("id", "v", F.explode(near_lists("v")).alias("list"), F.pmod(F.xxhash64("id"), F.lit(packs)).cast("int").alias("pack"))
            .where(cells[F.col("list")].isNotNull())
            .select("id", "v", "list", F.explode(F.sequence(F.lit(0), cells[F.col("list")] - 1)).alias("block"), "pack"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "id": [], "score": []})
        if left.empty or right.empty:
            return empty
        # Equal vectors are compared once; of their ids the smallest are enough.
        left = left.sort_values("id")
        vectors, same = np.unique(np.stack(left["v"]), axis=0, return_inverse=True)
        order = np.argsort(same.reshape(-1), kind="stable")
        ids, same = left["id"].to_numpy()[order], same.reshape(-1)[order]
        starts = np.searchsorted(same, np.arange(len(vectors)))
        counts = np.minimum(np.diff(np.append(starts, len(same))), k + 1)
        turn = rotation(size + 1)
        turned = (evened(vectors, most) @ turn).astype(np.float32)
        found = [empty]
        for at in range(0, len(right), 64):
            own = np.stack(right["v"].iloc[at:at + 64])
            own_ids = right["id"].to_numpy()[at:at + 64]
            q, x = adaptive_scan((np.hstack([own, np.zeros((len(own), 1))]) @ turn).astype(np.float32), turned, k + 1)
            score = (own[q] * vectors[x]).sum(axis=1)
            n = counts[x]
            place = np.repeat(starts[x], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            rows = pd.DataFrame({"query_id": own_ids[np.repeat(q, n)], "id": ids[place], "score": np.repeat(score, n)})
            rows = rows[rows["query_id"] != rows["id"]].sort_values(["query_id", "score", "id"], ascending=[True, False, True])
            found.append(rows.groupby("query_id").head(k))
        return pd.concat(found[1:])

    keys = ["list", "block", "pack"]
    near = (placed.groupBy(*keys).cogroup(sent.groupBy(*keys))
            .applyInPandas(compare, "query_id long, id long, score double"))
    best = near.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
