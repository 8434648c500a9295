"""How the vocabulary of each source differs from the others of its language, with late string materialization.

Counting terms moves fixed-width digests between tasks, not strings. The strings stay where they were
counted, in a stored table, until it is known which digests are kept. For those, the least and the
greatest string show whether terms share a digest; such terms are counted again one by one. The
strings of the report are joined back last.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerrank.llm.storage import saved

#: Documents of a language that a kept term occurs in, at least.
LEAST_DOCS = 10
#: Terms reported per source.
MOST_TERMS = 10
#: Shares are whole numbers of billionths.
UNIT = 1_000_000_000
#: Terms whose shares are compared in one piece.
BLOCK_TERMS = 4096
#: Terms of sources that a task counts before it passes them on.
COUNTED_TERMS = 1_500_000

#: UTF-8 bytes of terms: A-Z in lower case, a-z and everything beyond ASCII as they are, all else blank.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The terms of binary texts and, for each, the place of its text."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    blanked = pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))
    words = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), offsets, blanked, offset=texts.offset))
    real = pc.greater(pc.binary_length(words.flatten()), 0)
    return words.flatten().filter(real), pc.list_parent_indices(words).filter(real)


def merged(tables: list[pa.Table]) -> pa.Table:
    """Counts of several tables added up."""
    found = pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return found.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select(["lang", "source", "term", "n", "docs"])


def batch_counts(batch: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, n, docs) of a batch of documents, and an empty term for each lang and source."""
    words, doc = words_of(batch.column("text"))
    words = words.dictionary_encode()
    within = pa.table({"doc": doc, "code": words.indices}).group_by(["doc", "code"], use_threads=False).aggregate([([], "count_all")])
    groups = pa.table({"lang": batch.column("lang"), "source": batch.column("source")})
    places = groups.take(within["doc"])
    none = pa.array(np.zeros(len(groups), np.int64))
    return merged([
        places.append_column("term", pc.take(words.dictionary, within["code"])).append_column("n", within["count_all"])
        .append_column("docs", pa.array(np.ones(len(places), np.int64))),
        groups.append_column("term", pa.array([""] * len(groups), pa.string())).append_column("n", none).append_column("docs", none)])


def count_terms(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """(lang, term, docs, sources, n) as each task counted them: the documents of the language that hold a term, and
    how often each source uses it. An empty term names the sources alone."""

    def by_term(tables):
        found = merged(tables).group_by(["lang", "term"], use_threads=False).aggregate([("docs", "sum"), ("source", "list"), ("n", "list")])
        names = {"docs_sum": "docs", "source_list": "sources", "n_list": "n"}
        return found.rename_columns(names).select(["lang", "term", "docs", "sources", "n"]).to_batches()

    def count(batches):
        held: list[pa.Table] = []
        for batch in batches:
            held.append(batch_counts(batch))
            if sum(map(len, held)) > COUNTED_TERMS:
                held = [merged(held)]
                if len(held[0]) > COUNTED_TERMS // 2:
                    yield from by_term([held.pop()])
        if held:
            yield from by_term(held)

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, "lang string, term string, docs long, sources array<string>, n array<long>")


def uses(terms: DataFrame, *keys: str) -> DataFrame:
    """(keys, source, n): how often each source uses each term."""
    each = terms.select(*keys, F.explode(F.arrays_zip("sources", "n")).alias("use"))
    return each.groupBy(*keys, F.col("use.sources").alias("source")).agg(F.sum("use.n").alias("n"))


def share(n: Column | str, total: Column | str, kept: Column | str) -> Column:
    """One plus the smoothed share of a term with count ``n``, in billionths, rounded down."""
    wide = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")
    parts = F.struct((wide(n) + 2).alias("n"), (wide(total) + 2 * wide(kept)).alias("of"))
    return F.call_function("div", parts["n"] * F.lit(UNIT), parts["of"]) + 1


def distance(p, q):
    """Squared difference of two shares over their sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


def pair_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the distances of two sources summed over all kept terms of their language.

    ``shares(lang, source, key, p)`` holds the terms that occur in a source; ``groups`` the share ``p0`` of the others.
    The terms of a language are compared in blocks.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("kept") / BLOCK_TERMS)).cast("int")
    sides = groups.select("lang", "source", "p0", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    placed = (shares.join(groups.select("lang", blocks.alias("blocks")).distinct(), "lang")
              .select("lang", F.pmod("key", "blocks").cast("int").alias("block"), "source", "key", "part", "p"))

    def compare(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        names = sources["source"].sort_values().tolist()
        place = dict(zip(names, range(len(names))))
        column = terms.groupby(["key", "part"], sort=False).ngroup().to_numpy()
        table = np.repeat(sources.set_index("source")["p0"].loc[names].to_numpy(np.int64)[:, None], column.max(initial=-1) + 1, axis=1)
        table[terms["source"].map(place).to_numpy(np.int64), column] = terms["p"].to_numpy(np.int64)
        value = np.array([distance(table, own).sum(axis=1) for own in table])
        a, b = np.indices(value.shape).reshape(2, -1)
        return pd.DataFrame({"lang": sources["lang"].iloc[0], "source": [names[k] for k in a], "item": [names[k] for k in b], "value": value[a, b]})

    return (placed.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block"))
            .applyInPandas(compare, "lang string, source string, item string, value long").where("source <> item")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", *,
                  least_docs: int = LEAST_DOCS, most_terms: int = MOST_TERMS,
                  digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """(lang, source, part, item, value, rank) of every source of every language.

    Part ``pair`` ranks the other sources of the language by how far their use of terms lies from this one's;
    part ``term`` the terms that the source uses more than its language does, at most ``most_terms`` of them. A null
    language, source or text counts as empty. Texts without terms still make their source appear; every row is a
    document, repeated or not; no documents give no rows.
    """
    counted = saved(count_terms(docs, text_col, lang_col, source_col).withColumn("key", digest(F.col("term"))))
    terms = counted.where("term <> ''")
    # Stored, the kept digests have a known size: Spark sends them to the counts where that is small.
    frequent = saved(terms.groupBy("lang", "key").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).select("lang", "key"))
    terms = terms.join(frequent, ["lang", "key"])
    names = saved(terms.groupBy("lang", "key").agg(F.min("term").alias("least"), F.max("term").alias("greatest")))
    shared = saved(names.where("least <> greatest").select("lang", "key"))
    # The part tells terms of one digest apart; it is empty for all others.
    apart = terms.join(shared, ["lang", "key"], "left_semi").withColumn("part", F.col("term"))
    enough = apart.groupBy("lang", "key", "part").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs")
    used = saved(uses(terms.join(shared, ["lang", "key"], "left_anti"), "lang", "key").withColumn("part", F.lit(""))
                 .unionByName(uses(apart, "lang", "key", "part").join(enough, ["lang", "key", "part"])))
    of_lang = used.groupBy("lang", "key", "part").agg(F.sum("n").alias("lang_n"))

    langs = of_lang.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("kept"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = saved(counted.where("term = ''").select("lang", F.explode("sources").alias("source")).distinct()
                   .join(langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
                   .withColumn("p0", F.when(F.col("kept") > 0, share(F.lit(0), "total", "kept")).otherwise(1)))
    shares = saved(used.join(of_lang, ["lang", "key", "part"]).join(groups, ["lang", "source"]).select(
        "lang", "source", "key", "part", share("n", "total", "kept").alias("p"), share("lang_n", "lang_total", "kept").alias("q")))

    pairs = pair_distances(shares, groups)
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    # Terms that tie with the last place get their strings too, as these decide between them.
    most = (shares.where("p > q").withColumn("value", value)
            .withColumn("place", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"))))
            .where(F.col("place") <= most_terms))
    own = (most.join(names, ["lang", "key"])
           .select("lang", "source", F.when(F.col("part") == "", F.col("least")).otherwise(F.col("part")).alias("item"), "value")
           .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= most_terms))
    return (pairs.withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit("pair"))
            .unionByName(own.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
