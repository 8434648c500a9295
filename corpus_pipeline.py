"""From raw documents to token ids: filter by quality, drop near copies, mask secrets, mix, encode.

Every stage takes (spark, docs, folder), works on all documents that the one before kept, and is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerrank.llm import byte_bpe, quality, secret_scan, simhash, source_mix
from peerrank.llm.queries import held_out, table
from peerrank.llm.storage import saved


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(docs, table(spark, folder, "labels").where(~held_out("doc_id")))
    return docs.where(quality.quality_score("text", model) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once; rows without an id stay."""
    found = (simhash.near_duplicates(docs).where("id IS NOT NULL")
             .groupBy(F.col("id").alias("doc_id")).agg(F.min("component").alias("first"), F.count("*").alias("rows")))
    marked = saved(found.where("first < doc_id OR rows > 1"))
    once = docs.join(marked.where("first = doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(marked, "doc_id", "left_anti").select(docs.columns).unionAll(once.select(docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    masked = docs.withColumn("text", secret_scan.mask_secrets("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their weights; those without an id take part too."""
    # Two hashes of all columns name a row, as an id may be missing or repeated. Equal rows are joined as one.
    values = [v for c in docs.columns for v in (F.col(c).isNull(), F.col(c))]
    named = docs.withColumn("_row", F.struct(*(F.xxhash64(F.lit(k), *values).alias(f"h{k}") for k in range(2))))
    copies = saved(source_mix.mix(named, "_row").groupBy(F.col("id").alias("_row"))
                   .agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).where("_copies > 0"))
    single = named.join(copies.where("_rows = 1"), "_row")
    equal = named.join(copies.where("_rows > 1"), "_row").dropDuplicates(["_row"])
    repeated = single.unionAll(equal).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.encode(docs).select(F.col("id").alias("doc_id"), "ids")


STAGES = [("keep_good", keep_good), ("drop_near_copies", drop_near_copies), ("mask_secrets", mask_secrets), ("mix", mix),
          ("encode", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
