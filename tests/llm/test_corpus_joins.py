"""Spelling variants, source vocabularies and similar documents against plain versions."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from oracle import compare
from pyspark.sql import functions as F

from peerrank.llm import divergence, queries, set_join, spelling, url_rules

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def plain_variants(texts):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 5 * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


@pytest.mark.parametrize("index_words", [20, spelling.INDEX_WORDS])
def test_spelling_variants(spark, odd_docs, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    rng = random.Random(3)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(6, 8))) for _ in range(120)]
    # Made up for the test: each word with some misspelt forms, in counts that form chains.
    texts = [None, "", "Ünï 12 ×"]
    for w in words:
        k = rng.randrange(len(w))
        for form, n in ((w, 150), (w[:k] + w[k + 1:], 30), (w[:k] + "z" + w[k + 1:], 6), (w[:k] + "bz" + w[k + 1:], 5)):
            texts += [f"{form.upper() if form.isascii() else form}-x "] * (n if n < 9 else 1) + [f"{form} " * (n - 1)] * (n >= 9)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n long")
    got = {tuple(r) for r in spelling.group_variants(docs).collect()}
    assert got == plain_variants(texts)
    assert len({r[2] for r in got}) < len(got)
    assert {tuple(r) for r in spelling.group_variants(odd_docs).collect()} == plain_variants([r.text for r in odd_docs.collect()])
    assert spelling.group_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_source_divergence_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert not compare(queries.compare_sources(spark, folder), queries.reference_sql("source_divergence"), folder)


def test_terms_that_share_a_digest_are_told_apart(spark, odd_docs, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    few = lambda term: F.pmod(F.xxhash64(term), F.lit(20))
    for table in (docs, odd_docs, docs.limit(0)):
        assert sorted(divergence.audit_sources(table, digest=few).collect()) == sorted(divergence.audit_sources(table).collect())


def plain_groups(rows):
    sets = []
    for key, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append((key, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    group = {key: key for key, _ in sets}
    for (a, x), (b, y) in combinations(sets, 2):
        if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return sorted((key, len(x), group[key]) for key, x in sets)


@pytest.mark.parametrize("short, block", [(set_join.SHORT, set_join.BLOCK), (4, 25)])
def test_similar_sets(spark, monkeypatch, short, block):
    monkeypatch.setattr(set_join, "SHORT", short)
    monkeypatch.setattr(set_join, "BLOCK", block)
    rng = random.Random(7)
    base = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (150, 60, 12)]
    shared = [f"shared{k}" for k in range(60)]
    texts = [None, "", " \t", "one", "One", "a b c d", "A b  c\nd", "a b c d e"]
    for k in range(150):
        # Copies with a few other words, about as similar as the limit; all hold one passage or none.
        words = list(base[k % 3])
        for _ in range(rng.randrange(1 + len(words) // 25)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
        texts.append(" ".join(shared + [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(5, 90))]))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, token string").repartition(5)
    got = sorted(tuple(r) for r in set_join.similar_sets(docs).collect())
    assert got == plain_groups(rows)


def test_similar_sets_of_odd_rows(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    got = set_join.similar_sets(odd_docs).collect()
    assert len(got) == len(rows)
    assert [r.component for r in got if r.id is None] == [None]
    want = {k: g for k, _, g in plain_groups(sorted({(r.doc_id, r.text) for r in rows if r.doc_id is not None}, key=lambda r: r[0]))}
    assert {r.id: r.component for r in got if r.id is not None} == want
    assert set_join.similar_sets(odd_docs.limit(0)).count() == 0


def test_rules_of_long_urls(spark):
    # Made up for the test: one bad site with 30 words in each URL, and two words that are bad only together.
    words = "/".join(f"word{chr(97 + k)}" for k in range(20))
    rows = [(f"http://www.bad-site.co.uk/{words}/{k}", True) for k in range(6)]
    rows += [(f"http://x{k}.org/casino/win/{k}", True) for k in range(6)]
    rows += [(f"http://y{k}.org/{w}/{words[:k * 9]}", False) for k in range(9) for w in ("casino", "win")]
    labelled = spark.createDataFrame(rows + [(None, True), (rows[0][0], None)], "url string, bad boolean")
    rules = {tuple(r.tokens): (r.confidence, r.urls) for r in url_rules.mine_rules(labelled).collect()}
    assert len(rules) == 2
    for tokens, found in rules.items():
        held = labelled.where("bad IS NOT NULL").where(F.size(F.array_except(F.array(*map(F.lit, tokens)), url_rules.url_tokens(F.col("url")))) == 0)
        bad, every = held.where("bad").count(), held.count()
        assert found == (bad / every, bad)
    pages = spark.createDataFrame([(1, f"http://www.bad-site.co.uk/{words}/99", 0), (2, "http://y1.org/win/", 0), (3, None, 0)],
                                  "page_id long, url string, tokens int")
    judged = {r.id: r.verdict for r in url_rules.judge_urls(pages, labelled).collect()}
    assert judged == {1: "block", 2: "allow", 3: "allow"}
    assert url_rules.judge_urls(pages.limit(0), labelled.limit(0)).count() == 0


def test_rules_are_compared_once_with_urls_of_the_same_tokens(spark):
    urls = spark.createDataFrame([("a", ["x", "y"], True), ("b", ["y", "x"], False), ("c", ["x"], True)],
                                 "url string, own array<string>, bad boolean")
    alike = url_rules.alike_urls(urls)
    assert sorted(tuple(r) for r in alike.collect()) == [(["x"], 1, 1), (["x", "y"], 1, 2)]
    rules = url_rules.shortened(spark.createDataFrame([(["x", "y"],)], "tokens array<string>"), alike, 0.6, 2)
    assert [(r.tokens, r.urls) for r in rules.collect()] == [(["x"], 2)]
