"""One query per corpus operator: each applies it to the whole of its table in a folder of tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerrank.llm import (byte_bpe, divergence, html_text, outliers, quality, secret_scan, set_join, simhash, source_mix,
                          url_rules, vector_search, warc)


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what a query returns, over tables named as views."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


#: Bytes of texts that a Python worker gets at once, where the application sets nothing else.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. The session's Arrow batches are kept small, for tables with very long texts."""
    if spark.sparkContext.getConf().get(BATCH_SETTING) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training, to measure a classifier on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every 20th one."""
    vectors = table(spark, folder, "embeddings")
    found = vector_search.search(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of the sources at weights 5, 2, 1 takes."""
    mixed = source_mix.mix(table(spark, folder, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and report the records read back from them."""
    pages = table(spark, folder, "pages")
    path = warc.new_archive(pages)
    records = warc.read_archive(warc.write_archive(pages, path), path, payloads=False)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def judge_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of every document and whether they are normal for its language and source."""
    judged = outliers.judge(table(spark, folder, "documents"))
    return judged.withColumnRenamed("id", "doc_id")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode(table(spark, folder, "documents"), ranks=ranks)
    return encoded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", ranks, spark), 256).alias("decoded_sha256"))


def labelled_urls(spark: SparkSession, folder: str) -> DataFrame:
    """(url, bad) of the pages whose document is labelled; a page's path ends in the id of its document."""
    pages = table(spark, folder, "pages").select(
        "url", F.expr(r"try_cast(regexp_extract(url, '://[^/]+(?:/[^/?#]*)*?/(\\d+)(?:[./?#]|$)', 1) AS long)").alias("doc_id"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return pages.join(table(spark, folder, "labels").select("doc_id", bad.alias("bad")), "doc_id").select("url", "bad")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    judged = url_rules.judge_urls(table(spark, folder, "pages"), labelled_urls(spark, folder))
    return judged.withColumnRenamed("id", "page_id")


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    text = table(spark, folder, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of two thirds of them."""
    docs = table(spark, folder, "documents")
    model = quality.train(docs, table(spark, folder, "labels").where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, counted and located."""
    found = secret_scan.scan(table(spark, folder, "documents"))

    def joined(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = [r.kind for r in secret_scan.BASE_RULES]
    return found.select(F.col("id").alias("doc_id"), *map(of, base),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their terms, and the terms that each source overuses."""
    return divergence.audit_sources(table(spark, folder, "documents"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group that every document belongs to by shared 5-word shingles."""
    found = set_join.similar_sets(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
