"""Operators that compare or arrange rows, against brute force and round trips."""

import base64
import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from peerrank.llm import components, simhash, source_mix, url_rules, vector_search, warc


def plain_fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    parts = [words[k:k + shingle] for k in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=4):
    """The least id reachable from each id, by comparing all fingerprints."""
    ids, fp = np.array([i for i, _ in prints]), np.array([f for _, f in prints], np.uint64)
    least = ids.copy()
    near = [np.flatnonzero(np.bitwise_count(fp ^ f) <= distance) for f in fp]
    while True:
        new = np.array([least[n].min() for n in near])
        if (new == least).all():
            return dict(zip(ids.tolist(), least.tolist()))
        least = new


def test_near_duplicates_equal_brute_force(documents, odd_docs):
    for docs in (documents, odd_docs.where("doc_id IS NOT NULL")):
        got = {r.id: (r.fp % 2**64, r.component) for r in simhash.near_duplicates(docs).collect()}
        prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
        assert {k: v[0] for k, v in got.items()} == prints
        assert {k: v[1] for k, v in got.items()} == plain_components(list(prints.items()))


def test_links_in_dense_groups_and_split_entries(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 100)
    rng = np.random.default_rng(2)
    centres = rng.integers(1 << 62, size=4)
    prints = {int(c) ^ int(sum(1 << b for b in rng.choice(60, rng.integers(0, 5), replace=False))) for c in centres for _ in range(150)}
    prints |= {int(x) for x in rng.integers(1 << 62, size=100)}
    rows = list(enumerate(sorted(prints)))
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "id long, fp long"))
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert {i: found.get(i, i) for i, _ in rows} == plain_components(rows)


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(k, k + 1) for k in range(40)] + [(1000, k) for k in range(1001, 1100)] + [(7, 7), (2, 1)]
    got = {r.id: r.component for r in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 1000 for k in range(1000, 1100)}


def test_near_duplicates_of_null_ids_repeated_rows_and_no_rows(odd_docs):
    assert simhash.near_duplicates(odd_docs).count() == odd_docs.count()
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("counts, budget", [({3: 5, 7: 2}, 20), ({1: 10, 5_000: 40, 70_000: 9}, 500_123), ({0: 4, 9: 3}, 13), ({2: 3}, 0),
                                            ({100_000: 3, 90_001: 2}, 250_000)])
def test_budget_is_fitted(counts, budget):
    taken = source_mix.fit_budget(counts, budget)
    assert all(0 <= taken[s] <= n for s, n in counts.items())
    total = sum(s * n for s, n in taken.items())
    assert budget - max(counts) < total <= budget


def test_small_budgets_are_fitted_exactly():
    counts = {5: 3, 8: 2, 13: 1}
    sums = {5 * a + 8 * b + 13 * c for a in range(4) for b in range(3) for c in range(2)}
    for budget in range(45):
        total = sum(s * n for s, n in source_mix.fit_budget(counts, budget).items())
        assert total <= budget and total >= max(s for s in sums if s <= budget) - 5


def test_mix_meets_its_targets(documents, odd_docs):
    for docs in (documents, odd_docs):
        rows = source_mix.mix(docs).collect()
        assert sorted(map(str, (r.id for r in rows))) == sorted(str(r.doc_id) for r in docs.collect())
        assert sorted(map(str, source_mix.mix(docs.repartition(5)).collect())) == sorted(map(str, rows))
        taken, longest = Counter(), defaultdict(int)
        for r in rows:
            taken[r.source] += r.copies * r["size"]
            longest[r.source] = max(longest[r.source], r["size"])
            assert 0 <= r.copies <= 3
        assert all(r.target - longest[r.source] - 1 <= taken[r.source] <= r.target + 1 for r in rows)
        assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert source_mix.mix(documents.limit(0)).count() == 0


def test_targets_stop_at_three_passes():
    got = source_mix.targets({"a": 10, "b": 1000, None: 90})
    assert got == pytest.approx({"a": 30, "b": 800, None: 270})


def test_common_lengths_are_ordered_in_slots(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SLOT", 7)
    docs = spark.createDataFrame([(k, "a b", "ab"[k > 20]) for k in range(200)], "doc_id long, text string, source string")
    rows = source_mix.mix(docs).collect()
    assert Counter(r.source for r in rows for _ in range(r.copies)) == {"a": 63, "b": 137}


def test_archive_round_trip(spark, scratch_dir, monkeypatch):
    long = "long page " * 50_000
    pages = [(5, "http://a/", "same"), (2, "http://b/\r\nx", "same"), (9, None, "same"), (1, "u", None), (3, "u", ""), (4, "u", "é"),
             (7, "u", "v1"), (7, "u", "v2"), (8, "u", "v2"), (8, "u", "v2"), (6, "u", long)]
    df = spark.createDataFrame([(*p, -1, "x") for p in pages], "page_id long, url string, html string, id int, payload string").repartition(3)
    manifest = warc.write_archive(df, f"file://{scratch_dir}/one", roll_bytes=500)
    got = warc.read_archive(manifest, f"file://{scratch_dir}/one").collect()
    first = {}
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", i)
    want = []
    for i, _, html in pages:
        data, to = (html or "").encode(), first[html or ""]
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), to if to != i else None))
    assert sorted(map(str, ((r.id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got))) == sorted(map(str, want))
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)
    again = warc.write_archive(df.repartition(5), f"file://{scratch_dir}/two", roll_bytes=500)
    assert sorted(r.file for r in again.collect()) == sorted(r.file for r in manifest.collect())
    assert manifest.count() > 4
    none = warc.write_archive(df.limit(0), f"file://{scratch_dir}/none")
    assert warc.read_archive(none, f"file://{scratch_dir}/none").count() == 0


def test_pages_without_an_id_are_archived(spark, scratch_dir):
    big = 2**60 + 1
    pages = [(None, "http://a/", "alone"), (None, "http://b/", "alone"), (None, None, None), (None, "http://c/", "shared"),
             (big, "http://d/", "shared"), (big + 1, "http://e/", "shared")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    manifest = warc.write_archive(df, f"file://{scratch_dir}/one")
    got = warc.read_archive(manifest, f"file://{scratch_dir}/one").collect()
    want = [(None, "http://a/", b"alone", None), (None, "http://b/", b"alone", None), (None, "about:blank", b"", None),
            (None, "http://c/", b"", big), (big, "http://d/", b"shared", None), (big + 1, "http://e/", b"", big)]
    assert sorted(map(str, ((r.id, r.url, bytes(r.payload), r.refers_to) for r in got))) == sorted(map(str, want))


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    m = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1])
    return re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]


URLS = [None, "", "nothing", "http://WWW.Example.com/en/x?y#z", "https://a.example.com/en/", "http://com/", "http://com", "x://b.net/fr/1",
        "http://b.net/de/?a=http://c/", "http://notexample.com/en/", "a?b://c/d", "http://É.net/es/é\n2#f", "://h/p"]


def test_url_rules(spark):
    df = spark.createDataFrame([(k, u, "h") for k, u in enumerate(URLS)], "page_id long, url string, host string")
    labelled = spark.createDataFrame([], "url string, bad boolean")
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("net", "/fr/", "block")]
    for r in url_rules.judge_urls(df, labelled).collect():
        host, path = plain_parts(URLS[r.id])
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_association_rules_block_what_labels_show(spark):
    urls = [(f"http://{h}.example.org/{w}/{k}", h == "win" and w == "play") for k in range(40) for h in ("win", "news") for w in ("play", "read")]
    labelled = spark.createDataFrame([*urls, (None, True), ("http://x/", None)], "url string, bad boolean")
    rules = url_rules.mine_rules(labelled)
    assert all("path:play" in r.tokens and len(r.tokens) == 2 and r.confidence == 1 for r in rules.collect()) and rules.count()
    new = spark.createDataFrame([("http://win.example.org/play/99",), ("http://news.example.org/play/99",), (None,)], "url string")
    assert [r.url for r in url_rules.matching_urls(new, rules).collect()] == ["http://win.example.org/play/99"]


@pytest.mark.parametrize("list_rows", [vector_search.LIST_ROWS, 500, 200])
def test_nearest_vectors_recall(spark, data_root, monkeypatch, list_rows):
    monkeypatch.setattr(vector_search, "LIST_ROWS", list_rows)
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    data = rows.toPandas()
    ids, x = data["vec_id"].to_numpy(), np.stack(data["embedding"]).astype(float)
    got = defaultdict(dict)
    for r in vector_search.search(rows, rows.where("vec_id % 20 = 0")).collect():
        got[r.query_id][r.id] = r.score
    hits = 0
    for q in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[q]
        assert all(s == pytest.approx(scores[ids == i][0], abs=1e-12) for i, s in got[ids[q]].items())
        scores[q] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:20]]
        hits += len(set(best.tolist()) & set(got[ids[q]]))
    assert hits / (20 * len(got)) > 0.9


def test_vectors_that_repeat_tie_or_are_invalid(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 50)
    monkeypatch.setattr(vector_search, "PACK", 3)
    rows = [(k, [1.0, 0.0]) for k in range(200)] + [(500, [3.0, 1.0]), (501, [-1.0, 0.0]), (502, None), (503, []), (504, [0.0, 0.0]),
                                                  (505, [float("nan"), 1.0]), (506, [None, 1.0]), (507, [float("inf"), 1.0]), (500, [3.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit("x"))
    got = defaultdict(list)
    for r in vector_search.search(df, df.where("vec_id % 100 = 0 OR vec_id > 499"), k=4).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.id)
    assert got == {0: [500, 1, 2, 3], 100: [500, 0, 1, 2], 500: [0, 1, 2, 3], 501: [0, 1, 2, 3]}
    assert vector_search.search(df.limit(0), df.limit(0)).count() == 0


def test_every_source_comes_near_its_target(spark):
    rng = np.random.default_rng(2)
    sizes = [(f"s{s}", int(n)) for s in range(40) for n in rng.integers(1, 9, rng.integers(1, 4))]
    docs = spark.createDataFrame([(k, "w " * n, s) for k, (s, n) in enumerate(sizes)], "doc_id long, text string, source string")
    mixed = source_mix.mix(docs).toPandas().assign(taken=lambda d: d["size"] * d["copies"])
    assert (mixed.taken <= 3 * mixed["size"]).all()
    for _, own in mixed.groupby("source"):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= own["size"].max()
