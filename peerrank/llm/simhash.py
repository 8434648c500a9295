"""SimHash near-duplicate detection with multi-index hashing.

A document's fingerprint holds the majority vote of its word shingles' 64-bit hashes. Two
fingerprints link when they differ in few bits. To find the links, fingerprints are cut into
segments: were two fingerprints to differ by more than a segment's radius in every segment, they
would differ in more bits than allowed, so looking up a small Hamming ball around each segment
value finds every link. Complete distances are then verified.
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

#: Documents link when their fingerprints differ in at most this many bits.
DISTANCE = 4
#: Words in a shingle.
SHINGLE = 4
#: Segments that a 64-bit fingerprint is cut into.
SEGMENTS = 3
#: Rows of one table entry that are compared in one piece; larger entries are split in blocks.
BLOCK = 20_000

_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = SHINGLE, seed: int = 42) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A-Z are lower-cased, words are runs of anything but ASCII white space, shingles count as often
    as they occur. A text of fewer words is one shingle; one without words (or null) gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    stops = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts[:last].tolist(), stops.tolist())),
                         np.uint64, last)
    # Eight bit positions are counted at once, one in each byte, over runs too short to overflow it.
    runs = np.zeros(-(-last // 255) * 255, np.uint64)
    runs[:last] = hashes
    runs = runs.reshape(-1, 255)
    votes = np.zeros(64, np.int64)
    for bit in range(8):
        sums = ((runs >> np.uint64(bit)) & _LANES).sum(axis=1, dtype=np.uint64)
        votes[bit::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > last, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE) -> DataFrame:
    """(id, fp) of every document."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col)).alias("fp"))


def segment_radii(distance: int, segments: int) -> list[int]:
    """Radius of each segment's ball, 0 or 1, such that no link can escape all of them."""
    near = distance + 1 - segments
    if near > segments:
        raise ValueError(f"{segments} segments are too few for a distance of {distance}")
    return [int(k < near) for k in range(segments)]


def _table_keys(fp: np.ndarray, distance: int, segments: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, key) pairs under which fingerprints are looked up.

    Of two segment values that differ in one bit, the one with the bit clear visits the entry of
    the other; the other way round would only find the same pair again.
    """
    bounds = [64 * k // segments for k in range(segments + 1)]
    rows = np.arange(len(fp))
    for k, radius in enumerate(segment_radii(distance, segments)):
        width = bounds[k + 1] - bounds[k]
        value = (fp >> np.uint64(bounds[k])) & np.uint64((1 << width) - 1)
        tagged = value * np.uint64(segments) + np.uint64(k)
        yield rows, tagged
        for bit in range(width) if radius else ():
            flip = np.uint64(1 << bit)
            clear = (value & flip) == 0
            yield rows[clear], (value[clear] | flip) * np.uint64(segments) + np.uint64(k)


def linked_rows(key: np.ndarray, fp: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect, within each run of equal keys, all fingerprints that are linked there.

    Small runs are compared at growing lags, all runs at once. In a large run a search spreads from
    row to row over the rows not reached yet, so a group of near copies costs and returns about as
    many pairs as it has rows, not their square.
    """
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(key)))
    small = np.repeat(sizes <= 32, sizes)
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    for lag in range(1, min(32, sizes.max(initial=0))):
        at = np.flatnonzero((key[lag:] == key[:-lag]) & small[lag:])
        if not len(at):
            break
        at = at[np.bitwise_count(fp[at] ^ fp[at + lag]) <= distance]
        left.append(at)
        right.append(at + lag)
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        open_rows = np.arange(start, start + size)
        while len(open_rows):
            queue, open_rows = [open_rows[0]], open_rows[1:]
            while queue and len(open_rows):
                row = queue.pop()
                near = np.bitwise_count(fp[open_rows] ^ fp[row]) <= distance
                found = open_rows[near]
                if len(found):
                    left.append(np.full(len(found), row))
                    right.append(found)
                    queue.extend(found.tolist())
                    open_rows = open_rows[~near]
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (a, b) of ids that connect all linked fingerprints of ``prints(id, fp)``.

    ``fp`` is expected to be distinct. Table entries of more than BLOCK rows are cut into blocks, and
    each pair of blocks is compared by itself, so memory stays bounded and no link is lost.
    """

    def look_up(batches):
        for pdf in batches:
            fp = pdf["fp"].to_numpy(np.int64).view(np.uint64)
            for rows, key in _table_keys(fp, distance, segments):
                yield pd.DataFrame({"key": key.view(np.int64), "id": pdf["id"].to_numpy()[rows],
                                    "fp": fp[rows].view(np.int64)})

    entries = prints.select("id", "fp").mapInPandas(look_up, "key long, id long, fp long")
    large = (entries.groupBy("key").count().where(F.col("count") > BLOCK)
             .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    pair = F.transform(F.sequence(F.lit(0), blocks - 1),
                       lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    spread = entries.join(large, "key", "left").select("key", F.explode(pair).alias("block"), "id", "fp")

    def compare(batches):
        def pairs(parts):
            key, block, ids, fp = (np.concatenate(x) for x in zip(*parts))
            run = np.cumsum(np.concatenate(([0], (key[1:] != key[:-1]) | (block[1:] != block[:-1]))))
            a, b = linked_rows(run, fp.view(np.uint64), distance)
            return pd.DataFrame({"a": ids[a], "b": ids[b]})

        kept: list = []
        for pdf in batches:
            if not len(pdf):
                continue
            part = [pdf[c].to_numpy() for c in ("key", "block", "id", "fp")]
            # The last entry of a batch may go on in the next one.
            same = (part[0] == part[0][-1]) & (part[1] == part[1][-1])
            cut = len(same) - int(same.sum())
            if cut or kept and (kept[-1][0][-1], kept[-1][1][-1]) != (part[0][0], part[1][0]):
                yield pairs([*kept, [x[:cut] for x in part]])
                kept = []
            kept.append([x[cut:] for x in part])
        if kept:
            yield pairs(kept)

    return (spread.repartition("key", "block").sortWithinPartitions("key", "block")
            .mapInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = SHINGLE,
                    distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """(id, fp, component) per row of ``docs``; component is the least id reachable over links.

    Equal fingerprints are collapsed to one row before the search, so exact copies cost nothing.
    Rows with a null id take no part in components (theirs is null); rows that repeat an id return
    once each, and connect whatever their texts link to. An empty table gives no rows.
    """
    prints = saved(with_fingerprints(docs, id_col, text_col, shingle))
    least = saved(prints.groupBy("fp").agg(F.min("id").alias("id")).where("id IS NOT NULL"))
    same_id = (prints.where("id IS NOT NULL").join(least.select("fp", F.col("id").alias("b")), "fp")
               .where("id <> b").select(F.col("id").alias("a"), "b"))
    repeated = prints.groupBy("id").agg(F.count_distinct("fp").alias("n")).where("n > 1").select(F.col("id").alias("a"))
    links = fingerprint_links(least, distance, segments).unionAll(same_id.join(repeated, "a", "left_semi"))
    found = connected_components(links)
    groups = (least.join(found, "id", "left")
              .select("fp", F.coalesce("component", "id").alias("component")))
    return (prints.join(groups, "fp", "left")
            .select("id", "fp", F.when(F.col("id").isNotNull(), F.col("component")).alias("component")))
