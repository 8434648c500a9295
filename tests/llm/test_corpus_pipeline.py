"""The stages of the corpus pipeline, one after the other."""

import corpus_pipeline
from pyspark.sql import functions as F

from peerrank.llm.storage import saved


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, docs, folder))
        assert after.schema == docs.schema
        kept[name], docs = after, after
    good = labels.where("quality = 1").join(kept["keep_good"], "doc_id", "left_semi").count()
    assert good >= 0.99 * labels.where("quality = 1").count()
    single = kept["drop_near_copies"]
    assert single.count() == single.select("text").distinct().count() < kept["keep_good"].count()
    assert kept["mask_secrets"].count() == single.count()
    words = F.sum(F.size(F.split("text", r"\s+")))
    assert abs(kept["mix"].agg(words).first()[0] / kept["mask_secrets"].agg(words).first()[0] - 1) < 0.02
    assert corpus_pipeline.encode(spark, docs, folder).count() == docs.count()


def test_stages_on_odd_rows(spark, odd_docs, data_root):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, f"{data_root}/odd"))
    none = odd_docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, f"{data_root}/odd").count() == 0


def test_near_copies_leave_one_row_of_a_repeated_document(spark, odd_docs, data_root):
    left = corpus_pipeline.drop_near_copies(spark, odd_docs, data_root)
    assert left.where("doc_id IS NULL").count() == 1
    assert left.groupBy("doc_id").count().where("count > 1").count() == 0


def test_mix_keeps_documents_without_an_id_and_repeated_ones(spark, data_root):
    rows = [(None, "no id here", "s"), (None, "none here either", "s"), (None, None, "s"), (1, "one", "s"), (1, "another one", "s"),
            (2, "same row", "s"), (2, "same row", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(str, map(tuple, corpus_pipeline.mix(spark, docs, data_root).collect()))) == sorted(map(str, rows))
