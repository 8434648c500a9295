"""Operators on single texts against plain versions of what they compute."""

import hashlib
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerrank.llm import byte_bpe, html_text, outliers, quality, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("chunk, overlap", [(byte_bpe.CHUNK, byte_bpe.OVERLAP), (300, 40)])
def test_encoding_equals_one_go(documents, odd_docs, chunk, overlap):
    own = byte_bpe.encoding(byte_bpe.read_ranks())
    for docs in (documents, odd_docs):
        want = sorted((str(r.doc_id), byte_bpe.token_ids(r.text, own).tolist()) for r in docs.collect())
        got = byte_bpe.encode(docs, chunk=chunk, overlap=overlap)
        assert sorted((str(r.id), r.ids) for r in got.collect()) == want


def test_decoding_returns_the_bytes(spark, odd_docs):
    encoded = byte_bpe.encode(odd_docs, chunk=1000, overlap=50)
    got = encoded.select("id", byte_bpe.decode("ids", None, spark).alias("b")).collect()
    want = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    assert sorted((str(i), bytes(b)) for i, b in got) == sorted((str(i), b) for i, b in want)


def test_long_white_space_is_encoded():
    own = byte_bpe.encoding(byte_bpe.read_ranks())
    text = "a" + " " * 2_000_000 + "b"
    assert own.decode_bytes(byte_bpe.token_ids(text, own).tolist()) == text.encode()


def plain_secrets(text):
    found = []
    for k, r in enumerate(secret_scan.RULES):
        for m in re.finditer(r.pattern, text or "", re.ASCII | (re.IGNORECASE if r.any_case else 0)):
            if len(m[r.group]) >= r.least:
                found.append((m.start(), k, m.end()))
    return [(secret_scan.RULES[k].kind, a, b) for a, k, b in sorted(found)]


# Credentials made up for the test.
FAKE = ["PassWord: 'hunter2hunter2'", "api_key=abcdefgh APIKEY = short1", "AKIA" + "Q" * 12, "AKIA" + "Q" * 11, "ab" * 16, "ab" * 15 + "g",
        "ghp_" + "a1" * 12, "tokens are cheap", "ſecret=abcdefghi", "xoxb-0123456789-x", "ftp://me:pw@host/", "token=" + "secret=" * 3 + "12345678",
        "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----", "é" * 9 + " rk_live_" + "Z" * 16]


def test_secrets_equal_a_full_scan(documents):
    texts = [*FAKE, None, "", " ".join(FAKE), *(r.text for r in documents.collect())]
    assert secret_scan.find_secrets(texts) == [plain_secrets(t) for t in texts]


# Keys made up for the test: with escaped line breaks, encrypted, and after a first line without a key.
@pytest.mark.parametrize("before, key", [
    ('{"key": "', r"-----BEGIN PRIVATE KEY-----\nMIIabc+/\nAAAA==\n-----END PRIVATE KEY-----"),
    ("", "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\nAAAA\n-----END RSA PRIVATE KEY-----"),
    ("Keys begin with -----BEGIN PRIVATE KEY----- as here: ", "-----BEGIN EC PRIVATE KEY-----\r\nAAAA\r\n-----END EC PRIVATE KEY-----")])
def test_private_keys_in_all_forms(before, key):
    text = f'{before}{key}" and more'
    spans = secret_scan.find_secrets([text])[0]
    assert ("private_key", len(before), len(before) + len(key)) in spans
    assert secret_scan.masked(text, spans) == f'{before}[private_key]" and more'


def test_rules_need_their_trigrams():
    assert secret_scan.trigram_query(r"[0-9a-f]{32,}") == ("all", [])
    assert secret_scan.trigram_query(r"AKIA[A-Z]+") == ("all", [("any", [("all", ["aki", "kia"])])])


def test_masking_replaces_every_secret(odd_docs):
    text = FAKE[0] + " and " + FAKE[4]
    masked = secret_scan.masked(text, secret_scan.find_secrets([text])[0])
    assert masked == "[assign]' and [hex]"
    kept = odd_docs.select("text", secret_scan.mask_secrets("text").alias("m")).where("NOT text <=> m")
    assert kept.count() == 0


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = defaultdict(list)
    for k in range(len(words) - 7):
        windows[tuple(words[k:k + 8])].append(k)
    covered = {w for at in windows.values() if len(at) > 1 for k in at for w in range(k, k + 8)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)


def test_text_counts(documents, odd_docs):
    for docs in (documents, odd_docs):
        for r in docs.collect():
            assert outliers.count_text(r.text) == plain_counts(r.text)


def test_outliers_are_rejected_and_normal_texts_kept(spark):
    rng = np.random.default_rng(0)
    rows = [(k, " ".join("abcdefgh"[:n] + str(i) for i, n in enumerate(rng.integers(2, 8, 60))), "en", "s") for k in range(200)]
    rows += [(1000, " ".join(f"w{i}###" for i in range(60)), "en", "s"), (1001, "few words", "en", "s"),
             (1002, " ".join(f"{i}" + "long" * 12 for i in range(60)), "en", "s"), (1003, rows[0][1], None, None)]
    got = {r.id: r for r in outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == len(rows)
    assert [k for k, r in got.items() if not r.kept and k < 1000] == []
    assert [got[k].kept for k in (1000, 1001, 1002, 1003)] == [False, False, False, True]
    assert [got[k].base_failed for k in (1000, 1001, 1002)] == [False, True, False]


def test_table_junk_is_rejected(spark):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefgh"), n)) for n in rng.integers(2, 9, 3000)]
    rows = [(k, " ".join(rng.choice(words, 80)) + ".", "en", "s") for k in range(200)]
    # Made-up rows of a price table and of a menu, cut from their pages.
    rows += [(1000, "\n".join(f"item{i} | {i * 7} euro" for i in range(30)), "en", "s"),
             (1001, " | ".join(f"Menu{i} pages" for i in range(30)), "en", "s")]
    got = {r.id: r for r in outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [k for k, r in got.items() if not r.kept] == [1000, 1001]


def test_outliers_of_odd_and_no_rows(odd_docs):
    assert outliers.judge(odd_docs).count() == odd_docs.count()
    assert outliers.judge(odd_docs.limit(0)).count() == 0


PAGE = """<html><head><title>T</title></head><body class="home"><header>Site name</header><nav><ul><li><a href=/>Home</a></ul></nav>
<div id="cookie-notice">We use cookies</div><main><article><header><h1>Caf&eacute; &amp; more</h1></header>
<p>First   paragraph<br>goes <a href="/x">on</a> here.<p><b>Unclosed bold text in a second one.<p>Third.</p>
<div class="ad-box">Buy now</div><table><tr><td>1<td>2</table><script>var a = "</p>";</script></article></main>
<aside>More</aside><div class="comments"><p>Great article!</p></div><form>Mail <input></form><footer>&copy; us</footer></body></html>"""


def test_main_text():
    assert html_text.main_text(PAGE) == ("Café & more\nFirst paragraph goes on here.\nUnclosed bold text in a second one.\n"
                                         "Third.\n1\n2")


@pytest.mark.parametrize("around", ["article", "main", "div"])
@pytest.mark.parametrize("section", ["section", "div"])
def test_article_of_several_sections(around, section):
    parts = [["Title"], *([f"Part {k}", *(f"{k}.{i} " + "some words of text " * 8 for i in range(n))] for k, n in enumerate((5, 5, 1, 3)))]
    inner = "".join(f"<{section}><h2>{p[0]}</h2>{''.join(f'<p>{t}</p>' for t in p[1:])}</{section}>" for p in parts[1:])
    links = "<ul>" + "<li><a href=/x>Another page</a>" * 9 + "</ul>"
    page = f"<body><div>{links}</div><{around}><h1>Title</h1>{inner}</{around}><div>All rights reserved</div></body>"
    assert html_text.main_text(page) == "\n".join(t.strip() for p in parts for t in p)


@pytest.mark.parametrize("wrapper", ['class="content-sidebar-wrap"', 'class="has-sidebar"', 'id="search-page"'])
@pytest.mark.parametrize("tag", ["main", "article", "div"])
def test_marked_wrappers_keep_their_article(wrapper, tag):
    text = "some words of text " * 20
    page = (f'<body><div {wrapper}><{tag}><h1>Title</h1><p>{text}<p>{text}</{tag}><div class="sidebar">Other pages</div></div>'
            '<div class="social">Share</div>')
    assert html_text.main_text(page) == "\n".join(["Title", text.strip(), text.strip()])


def test_marked_text_of_an_article_stays():
    text = ("some words of text " * 20).strip()
    page = (f'<article><h1>Title</h1><p>{text}<h2 id="search">Search methods</h2><p class="share">Share of votes rose'
            f'<p>A <span class="widget">key term</span><section id="notice-and-consent"><p>{text}</p></section>'
            '<p><math><mi>x</mi><mo>=</mo><mn>1</mn></math><div class="share">Send</div><div id="comments">I agree</div></article>')
    assert html_text.main_text(page).split("\n") == ["Title", text, "Search methods", "Share of votes rose", "A key term", text, "x=1"]


def test_long_comments_are_left_out():
    comments = '<article class="comment-body"><p>' + "I agree with this. " * 30 + "</article>"
    page = f'<div class="post"><p>{"some words of text " * 20}</div><div id="comments">{comments * 2}</div>'
    assert html_text.main_text(page) == ("some words of text " * 20).strip()


@pytest.mark.parametrize("html, text", [(None, ""), ("", ""), ("plain", "plain"), ("<p>", ""), ("</div></p>a<b", "a<b"), ("<script>x", ""),
                                        ("<div>" * 3000 + "deep", "deep"), ("<p>a</p>" * 2, "a\na"), ("<nav>menu</nav>", "")])
def test_odd_pages(html, text):
    assert html_text.main_text(html) == text


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.train(docs, labels.where(~held), sample=1500)
    scored = (docs.join(labels.where(held), "doc_id").select("quality", quality.quality_score("text", model).alias("score")).toPandas())
    good, bad = (scored[scored.quality == q].score.to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.98
    assert (good >= 0.5).mean() > 0.99


def test_training_reads_whole_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda bags, labels: sorted(map(len, bags)))
    docs = spark.createDataFrame([(1, "word " * 250_000), (2, "word " * 300), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "doc_id long, quality int")
    assert quality.train(docs, labels) == [1, 3, 2500]
    monkeypatch.setattr(quality, "SAMPLE_PASSAGES", 2501)
    assert quality.train(docs, labels) in ([1, 3], [1, 2500], [3], [2500])


def test_quality_gradients_match_differences():
    rng = np.random.default_rng(1)
    w = {k: rng.normal(0, 0.3, s) for k, s in {"E": (6, 4), "e": (4,), "V": (4, 3), "U": (4, 3), "a": (3,), "c": (4,), "b": (1,)}.items()}
    x, starts, sizes, y = rng.normal(size=(7, 6)), np.array([0, 3, 4]), np.array([3, 1, 3]), np.array([1.0, 0, 1])

    def loss():
        p = quality._forward(w, x, starts, sizes)[-1]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, slope in quality._gradients(w, x, starts, sizes, y).items():
        for at in np.ndindex(w[name].shape):
            kept = w[name][at]
            w[name][at] = kept + 1e-5
            above = loss()
            w[name][at] = kept - 1e-5
            assert slope[at] == pytest.approx((above - loss()) / 2e-5, abs=1e-6)
            w[name][at] = kept


def test_quality_of_odd_texts_and_without_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train(odd_docs, labels)
    scores = [r[0] for r in odd_docs.select(quality.quality_score("text", model)).collect()]
    assert scores == [0.5] * odd_docs.count()


def test_digests_of_ids_and_text(spark, data_root):
    from peerrank.llm import queries

    own = byte_bpe.encoding(byte_bpe.read_ranks())
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, f"{data_root}/odd", "documents").collect()}
    for r in queries.encode_documents(spark, f"{data_root}/odd").collect():
        ids = byte_bpe.token_ids(texts[r.doc_id], own).tolist()
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_long_runs_are_read_once():
    # The login is made up for the test.
    text = "z" * 1_000_000 + " ftp+x://user:pass@host " + "b.c" * 300_000
    began = time.perf_counter()
    assert secret_scan.find_secrets([text]) == [[("url_login", 1_000_001, 1_000_019)]]
    assert time.perf_counter() - began < 5
