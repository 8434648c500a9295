"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A long text is cut into chunks that overlap. Every chunk is pre-tokenised by itself, from wherever
it happens to start. In the overlap of two neighbours, the first pre-token start that both agree on
is where their token streams resynchronise: from there on, both see the same pre-tokens. The text
is cut at these points, the pieces are encoded in parallel and their ids are joined in order.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rank file read by default from the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Characters of a chunk, without the overlap.
CHUNK = 32_768
#: Characters by which a chunk reaches into the next one.
OVERLAP = 512
#: A contraction such as 'll is matched or not by up to so many characters after its start.
LOOKAHEAD = 3


def read_ranks(path: str | None = None) -> bytes:
    """The contents of a rank file, under a megabyte; by default that of TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file, without special tokens, built once in a process."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


@functools.lru_cache(maxsize=1)
def _pattern() -> regex.Pattern:
    return regex.compile(SPLIT)


def safe_starts(text: str, at_end: bool) -> list[int]:
    """Offsets where a pre-token starts right after a character that isn't white space.

    A text cut there has the same pre-tokens on both sides as when whole. Without ``at_end`` the text
    goes on behind its last character, so pre-tokens that what follows could change don't count.
    """
    limit = len(text) if at_end else len(text) - LOOKAHEAD
    found = [m.start() for m in _pattern().finditer(text)]
    return [p for p in found if 0 < p <= limit and not text[p - 1].isspace()]


def token_ids(text: str | None, own: tiktoken.Encoding) -> np.ndarray:
    """The ids of one text."""
    try:
        return own.encode_to_numpy(text or "").astype(np.int32)
    except ValueError:
        # The splitter gives up on very long runs of white space; the pattern's other engine doesn't.
        pieces = [own._encode_single_piece(m[0]) for m in _pattern().finditer(text)]
        return np.fromiter((k for piece in pieces for k in piece), np.int32)


def _encode(ranks) -> Column:
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        own = encoding(ranks.value)
        return pd.Series([token_ids(t, own) for t in texts], dtype=object)

    return encode


def _pieces(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(key, piece, text): each long text cut where the chunks' pre-tokens resynchronise."""

    def chunks(batches):
        for pdf in batches:
            for key, text in zip(pdf["key"], pdf["text"]):
                for first in range(0, len(text), chunk * 64):
                    at = range(first, min(len(text), first + chunk * 64), chunk)
                    yield pd.DataFrame({"key": key, "chunk": [k // chunk for k in at],
                                        "text": [text[k:k + chunk + overlap] for k in at],
                                        "at_end": [k + chunk + overlap >= len(text) for k in at]})

    def starts(batches):
        for pdf in batches:
            found = [safe_starts(t, end) for t, end in zip(pdf["text"], pdf["at_end"])]
            yield pdf.assign(head=[[p for p in f if p < overlap] for f in found],
                             tail=[[p - chunk for p in f if p >= chunk] for f in found])

    cut = long.mapInPandas(chunks, "key string, chunk long, text string, at_end boolean")
    seen = cut.repartition("key", "chunk").mapInPandas(
        starts, "key string, chunk long, text string, at_end boolean, head array<int>, tail array<int>")
    order = Window.partitionBy("key").orderBy("chunk")
    synced = seen.select(
        "key", "chunk", "text",
        F.when(F.col("chunk") == 0, 0).otherwise(
            F.array_min(F.array_intersect(F.lag("tail").over(order), "head"))).alias("start"))
    # Behind a chunk that never resynchronises no later start is proven, so the rest stays in one piece.
    joined = synced.withColumn("lost", F.max(F.col("start").isNull()).over(order))
    piece = F.max(F.when(~F.col("lost"), F.col("chunk"))).over(order)
    next_start = F.when(~F.lead("lost").over(order), F.lead("start").over(order))
    first = F.when(F.col("lost"), 0).otherwise(F.col("start"))
    part = F.substring("text", first + 1, F.coalesce(next_start, F.lit(0)) + chunk - first)
    return (joined.select("key", piece.alias("piece"), "chunk", part.alias("part"))
            .groupBy("key", "piece")
            .agg(F.array_sort(F.collect_list(F.struct("chunk", "part"))).alias("parts"))
            .select("key", "piece", F.array_join("parts.part", "").alias("text")))


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, ranks: bytes | None = None,
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(id, ids) per row of ``docs``: the token ids of its whole text, as if encoded in one go.

    A null text counts as empty and has no ids; rows that repeat an id return once each.
    """
    spark: SparkSession = docs.sparkSession
    udf = _encode(spark.sparkContext.broadcast(ranks or read_ranks()))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    short = texts.where(~is_long).select("id", udf("text").alias("ids"))
    # Repeated ids are told apart by the text and a row number.
    long = texts.where(is_long).withColumn(
        "key", F.concat_ws(":", F.to_json(F.struct("id")), F.xxhash64("text"), F.monotonically_increasing_id()))
    whole = (_pieces(long.select("key", "text"), chunk, overlap)
             .repartition("key", "piece")
             .select("key", "piece", udf("text").alias("ids"))
             .groupBy("key")
             .agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
             .select(F.from_json(F.regexp_extract("key", r"^(.*):-?\d+:\d+$", 1), texts.select("id").schema)["id"]
                     .alias("id"),
                     F.flatten("pieces.ids").alias("ids")))
    return short.unionAll(whole)


def decode(ids: Column | str, ranks: bytes | None, spark: SparkSession) -> Column:
    """The bytes of a column of token ids, joined without regard to where characters begin."""
    shared = spark.sparkContext.broadcast(ranks or read_ranks())

    @F.pandas_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        own = encoding(shared.value)
        return pd.Series([None if r is None else own.decode_bytes(r.tolist()) for r in rows], dtype=object)

    return decoded(ids)
