"""Near copies by Jaccard similarity of word shingles: an exact set join that skips along set relations.

All shingles have one global order. Two sets as similar as asked for share a shingle early in that order,
so only the first few of each set are indexed. The lists of the index are read in blocks: from the sizes
of two sets and the places of their shared shingle follows how much they can overlap, and blocks that
can't hold a partner are skipped whole. What one set was answered serves the sets like it: first, every
set is compared with one promising set of each list. Sets found similar form classes, whose members need
no more answers about each other, so only pairs of different classes are left to check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.llm.components import connected_components
from peerrank.llm.storage import saved

#: Words in a shingle, and hundredths of the union that linked sets share at least.
SHINGLE, PERCENT = 5, 80
#: Shingles indexed for more than one in so many sets come last in the order.
COMMON = 10_000
#: The order is by hash, so of many shingles only the first are indexed: as many as make the chance that two
#: linked sets share none of them less than 1 in 2 to this power, which is that of two shingles with equal hashes.
CERTAINTY = 64
#: Rows of a list that are compared in one piece; longer lists are split into blocks.
BLOCK = 20_000
#: Rows that are skipped together.
SKIP = 256
#: Rows up to which the rows of a list are all compared at once.
SHORT = 32
#: Bits that tell most pairs of sets below the limit apart before they are verified, a power of two.
SKETCH_BITS = 1024
#: Sets of a long list that are offered to all others at first.
OFFERED = 16
#: Least hashes of two long sets that are compared first. Were the sets linked, fewer than LEAST_EQUAL of them
#: would be equal with a chance below that of two shingles with equal hashes.
SAMPLE, LEAST_EQUAL = 64, 10
#: Places of a table that tells which ids to read.
ID_SLOTS = 1 << 22

_BASE = np.uint64(0x9E3779B97F4A7C17)
_UNDO = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_IN_WORD = bytes(c not in (9, 10, 11, 12, 13, 32) for c in range(256))
_FAR = 1 << 30


class Powers:
    """Powers of the base of word hashes and of its inverse, as far as texts needed them yet."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            self.up, self.down = (np.cumprod(np.concatenate(([np.uint64(1)], np.full(2 * size, x)))) for x in (_BASE, _UNDO))


def shingle_set(text: str | None, powers: Powers, shingle: int = SHINGLE) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased and words are runs of anything but ASCII white space. A text of fewer words is one
    shingle; one without words, or null, has none.
    """
    letters = (text or "").encode("utf-8", "replace").lower()
    in_word = np.frombuffer(b"\0" + letters.translate(_IN_WORD) + b"\0", np.uint8)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers.reach(len(letters))
    # A word's hash is a polynomial of its bytes: a difference of two running sums, moved to the same place.
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(np.frombuffer(letters, np.uint8) * powers.up[:len(letters)], out=sums[1:])
    of_words = (sums[ends] - sums[starts]) * powers.down[starts]
    of_words = (of_words ^ (of_words >> np.uint64(31))) * _MIX
    width = min(shingle, len(starts))
    value = np.full(len(starts) - width + 1, np.uint64(width))
    for k in range(width):
        value = (value ^ of_words[k:len(starts) - width + 1 + k]) * _BASE
        value ^= value >> np.uint64(29)
    value = np.sort(value)
    return value[np.concatenate(([True], value[1:] != value[:-1]))]


def least_shared(total: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Shingles that two sets of together ``total`` must share to be linked."""
    return -(-percent * total // (100 + percent))


def parity_sketch(values: np.ndarray) -> np.ndarray:
    """SKETCH_BITS bits, each the parity of the shingles that fall on it: sets differ in as many shingles as bits, or more."""
    bits = np.bincount((values & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)


def indexed_places(rare: int, common: int, percent: int = PERCENT) -> np.ndarray:
    """Places in the order, rare shingles before common ones, at which a set is indexed.

    A linked set lacks so few shingles that the first ones can't all be missing. Within the rare or the common ones,
    the order is random, so fewer will do where linked sets must share most of them.
    """
    n = rare + common
    first, missing = n + -percent * n // 100 + 1, n * (100 - percent) / percent

    def enough(of: int) -> int:
        return int(np.ceil(CERTAINTY / np.log2(of / missing))) if of > missing else of

    early = np.arange(min(rare, first, enough(rare)))
    return np.concatenate([early, np.arange(rare, rare + min(common, max(first - rare, 0), enough(common)))])


def describe_sets(docs: DataFrame, common: np.ndarray, shingle: int, percent: int) -> DataFrame:
    """(id, n, digest, indexed, sketch) of ``docs(id, text)``; the ``common`` shingles come last in the order."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def describe(batches):
        powers, last = Powers(), shared.value
        for pdf in batches:
            rows = []
            for text in pdf["text"]:
                values = shingle_set(text, powers, shingle)
                late = last[np.minimum(np.searchsorted(last, values), len(last) - 1)] == values if len(last) else np.zeros(len(values), bool)
                places = indexed_places(int((~late).sum()), int(late.sum()), percent) if len(values) else np.zeros(0, int)
                first = np.concatenate([values[~late], values[late]])[places].view(np.int64)
                rows.append((len(values), xxhash.xxh3_128_digest(values.tobytes()), first, places.astype(np.int32), parity_sketch(values)))
            if rows:
                yield pd.DataFrame({"id": pdf["id"], **dict(zip(("n", "digest", "first", "places", "sketch"), map(list, zip(*rows))))})

    return docs.mapInPandas(describe, "id long, n long, digest binary, first array<long>, places array<int>, sketch array<long>")


def whole_runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of sorted batches, regrouped so that rows with equal keys are in one frame."""
    held: list[pd.DataFrame] = []
    for pdf in batches:
        if not len(pdf):
            continue
        same = (pdf[keys] == pdf[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(same) - int(same.sum())
        if held and (cut or (held[-1][keys].iloc[-1] != pdf[keys].iloc[0]).any()):
            yield pd.concat([*held, pdf.iloc[:cut]])
            held = []
        elif cut:
            yield pdf.iloc[:cut]
        held.append(pdf.iloc[cut:])
    if held:
        yield pd.concat(held)


class IndexLists:
    """Lists of an index, one after the other, each sorted by set size."""

    def __init__(self, run: np.ndarray, size: np.ndarray, place: np.ndarray, sketch: np.ndarray, group: np.ndarray, percent: int):
        self.size, self.left, self.sketch, self.group, self.percent = size, size - place, sketch.view(np.uint64), group, percent
        starts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
        lengths = np.diff(np.append(starts, len(run)))
        self.long = [(a, a + n) for a, n in zip(starts[lengths > SHORT], lengths[lengths > SHORT])]
        self.run, self.short = run, np.repeat(lengths <= SHORT, lengths)

    def apart(self, a, b) -> np.ndarray:
        """Bits that the sketches of rows a and b differ in, or _FAR if they can't be linked by them, by size and by place,
        the shingle of the list being the first that both sets hold."""
        total = self.size[a] + self.size[b]
        need = least_shared(total, self.percent)
        bits = np.bitwise_count(self.sketch[a] ^ self.sketch[b]).sum(axis=-1).astype(np.int64)
        fits = (np.minimum(self.left[a], self.left[b]) >= need) & (bits <= total - 2 * need) & (self.group[a] != self.group[b])
        return np.where(fits, bits, _FAR)

    def short_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(a, b, bits apart) of all pairs in short lists that may be linked."""
        for lag in range(1, SHORT):
            at = np.flatnonzero((self.run[lag:] == self.run[:-lag]) & self.short[lag:])
            if not len(at):
                break
            bits = self.apart(at, at + lag)
            near = bits < _FAR
            yield at[near], at[near] + lag, bits[near]

    def long_lists(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, least size and most shingles left of each block) of the long lists with several classes."""
        for start, end in self.long:
            if (self.group[start:end] != self.group[start]).any():
                at = np.arange(start, end, SKIP)
                yield start, end, self.size[at], np.maximum.reduceat(self.left[start:end], at - start)

    def from_row(self, row: int, rows: np.ndarray, start: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Bits that each of the rows lies apart from ``row``; blocks that can't hold a partner are skipped."""
        fits = np.minimum(self.left[row], most) >= least_shared(self.size[row] + least, self.percent)
        bits, read = np.full(len(rows), _FAR), np.flatnonzero(fits[(rows - start) // SKIP])
        bits[read] = self.apart(row, rows[read])
        return bits

    def one_each(self) -> tuple[np.ndarray, np.ndarray]:
        """Each row with the nearest row of another class; in long lists, the nearest of some that are offered."""
        best, partner = np.full(len(self.size), _FAR), np.full(len(self.size), -1)
        for a, b, bits in self.short_pairs():
            for x, y in ((a, b), (b, a)):
                nearer = bits < best[x]
                best[x[nearer]], partner[x[nearer]] = bits[nearer], y[nearer]
        for start, end, least, most in self.long_lists():
            rows = np.arange(start, end)
            by_class = np.argsort(self.group[rows], kind="stable")
            first = np.flatnonzero(np.diff(self.group[rows][by_class], prepend=-1 << 62))
            sizes = np.diff(np.append(first, len(rows)))
            for k in np.argsort(-sizes, kind="stable")[:OFFERED]:
                row = start + by_class[first[k]]
                bits = self.from_row(row, rows, start, least, most)
                nearer = bits < best[rows]
                best[rows[nearer]], partner[rows[nearer]] = bits[nearer], row
        rows = np.flatnonzero(partner >= 0)
        return partner[rows], rows

    def all_left(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of rows of different classes that may be linked."""
        a, b = [np.zeros(0, int)], [np.zeros(0, int)]
        for x, y, _ in self.short_pairs():
            a.append(x)
            b.append(y)
        for start, end, least, most in self.long_lists():
            _, of, sizes = np.unique(self.group[start:end], return_inverse=True, return_counts=True)
            largest, place = np.argmax(sizes), np.arange(end - start)
            # Rows of the largest class ask nothing: the others find them.
            for k in np.flatnonzero(of != largest):
                rows = start + np.flatnonzero((of == largest) | (place > k))
                rows = rows[self.from_row(start + k, rows, start, least, most) < _FAR]
                a.append(np.full(len(rows), start + k))
                b.append(rows)
        return np.concatenate(a), np.concatenate(b)


def candidates(lists: DataFrame, percent: int, answered: bool) -> DataFrame:
    """Distinct pairs (a, b) of ids to verify from ``lists(token, block, id, n, place, sketch, class)``.

    At first, each set with one partner; once classes are known (``answered``), all pairs between them.
    """

    def compare(batches):
        for pdf in whole_runs(batches, ["token", "block"]):
            token, block = pdf["token"].to_numpy(), pdf["block"].to_numpy()
            run = np.cumsum(np.concatenate(([0], (token[1:] != token[:-1]) | (block[1:] != block[:-1]))))
            index = IndexLists(run, pdf["n"].to_numpy(), pdf["place"].to_numpy(), np.stack(pdf["sketch"].to_numpy()),
                               pdf["class"].to_numpy(), percent)
            a, b = index.all_left() if answered else index.one_each()
            ids = pdf["id"].to_numpy()
            yield pd.DataFrame({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])}).drop_duplicates()

    return (lists.repartition("token", "block").sortWithinPartitions("token", "block", "n", "id")
            .mapInPandas(compare, "a long, b long").where("a < b").distinct())


def sets_of(texts: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """(id, values): the shingle sets of ``texts(id, text)`` for ``ids(id)``, and of few others.

    A table of fixed size says which ids are asked for, so the texts stay where they are.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS)).cast("int").alias("slot")
    asked = np.zeros(ID_SLOTS, bool)
    asked[ids.select(slot).distinct().toPandas()["slot"].to_numpy(int)] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(asked))

    def shingles(batches):
        powers, table = Powers(), np.unpackbits(shared.value).astype(bool)
        for pdf in batches:
            pdf = pdf[table[pdf["slot"].to_numpy()]]
            if len(pdf):
                yield pd.DataFrame({"id": pdf["id"], "values": [shingle_set(t, powers, shingle).view(np.int64) for t in pdf["text"]]})

    return texts.where("id IS NOT NULL").select("id", "text", slot).mapInPandas(shingles, "id long, values array<long>")


def verified(pairs: DataFrame, values: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets in ``values(id, values)`` are similar enough."""
    least = values.select("id", F.slice("values", 1, SAMPLE).alias("values"))

    def with_both(pairs: DataFrame, of: DataFrame) -> DataFrame:
        a, b = (of.select(F.col("id").alias(x), F.col("values").alias(f"of_{x}")) for x in "ab")
        return pairs.select("a", "b").join(a, "a").join(b, "b").withColumn("equal", F.size(F.array_intersect("of_a", "of_b")))

    # Whole sets travel only for pairs that a small sample does not tell apart.
    near = saved(with_both(pairs, least).where((F.col("equal") >= LEAST_EQUAL) | (F.least(F.size("of_a"), F.size("of_b")) < SAMPLE))
                 .select("a", "b").distinct())
    return (with_both(near, values)
            .where((100 + percent) * F.col("equal") >= percent * (F.size("of_a") + F.size("of_b"))).select("a", "b"))


def similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = SHINGLE,
                 percent: int = PERCENT) -> DataFrame:
    """(id, n, component) per row of ``docs``: distinct shingles, and the least id reachable over links.

    Two documents are linked if their sets share at least ``percent`` hundredths of their union. A text without
    words, or null, has an empty set and no links. Equal sets are one set in the search. Rows with a null id have
    no component; rows that repeat an id return once each, and connect whatever their texts link to.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # At most this many shingles are common, however large the table: each set has so many places in the index.
    tokens = describe_sets(texts, np.zeros(0, np.uint64), shingle, percent).select(F.explode("first").alias("token"))
    often = max(SHORT, docs.count() // COMMON)
    common = tokens.groupBy("token").count().where(F.col("count") > often).select("token").toPandas()["token"]
    sets = saved(describe_sets(texts, np.sort(common.to_numpy(np.int64).view(np.uint64)), shingle, percent))

    filled = sets.where("n > 0 AND id IS NOT NULL")
    distinct = saved(filled.groupBy("digest").agg(F.min("id").alias("id"), *(F.any_value(c).alias(c) for c in ("n", "first", "places", "sketch"))))
    entries = distinct.select("id", "n", F.explode(F.arrays_zip("first", "places")).alias("at")).select(
        F.col("at.first").alias("token"), "id", "n", F.col("at.places").alias("place"))
    shared = (entries.groupBy("token").count().where("count > 1")
              .select("token", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    lists = saved(entries.join(shared, "token").select("token", F.explode(pair).alias("block"), "id", "n", "place")
                  .join(distinct.select("id", "n", "sketch"), ["id", "n"]))

    def linked(lists: DataFrame, answered: bool) -> DataFrame:
        pairs = saved(candidates(lists, percent, answered))
        values = saved(sets_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")), shingle))
        return saved(verified(pairs, values, percent))

    links = linked(lists.withColumn("class", F.col("id")), answered=False)
    classes = connected_components(links).withColumnRenamed("component", "class")
    links = links.unionAll(linked(lists.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id")), answered=True))

    several = filled.groupBy("id").agg(F.count_distinct("digest").alias("texts")).where("texts > 1").select("id")
    same_id = (filled.select("id", "digest").join(several, "id").join(distinct.select("digest", F.col("id").alias("b")), "digest")
               .select(F.col("id").alias("a"), "b"))
    found = connected_components(links.unionAll(same_id))
    groups = distinct.select("digest", "id").join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return (sets.select("id", "n", "digest").join(groups, "digest", "left")
            .select("id", "n", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")))
