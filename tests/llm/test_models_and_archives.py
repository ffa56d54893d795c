"""Learned filters, vector search and WARC archives on small tables built here.

Texts, marks and pages are invented for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from huella.llm import resampling, rules, search, tables, toxicity, warc

WORDS = ["tavo", "miren", "solu", "kade", "prin", "ost", "elva", "und"]


@pytest.fixture(scope="module")
def marked(spark):
    """3,000 texts: every fourth is bad (shouting), every fifth toxic (two made-up
    insults among ordinary words)."""
    rng = random.Random(11)
    docs, labels = [], []
    for i in range(3000):
        words = ["".join(rng.choices(WORDS, k=2)) for _ in range(rng.randint(12, 80))]
        if i % 5 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(["blorgface", "snizzwit"]))
        if i % 4 == 0:
            words = [f"{w.upper()}!!" for w in words]
        docs.append((i, " ".join(words), "x", 1.0))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0), "y"))
    docs += [(9000, None, "x", 1.0), (9001, "", "x", 1.0), (None, "a", "x", 1.0), docs[7]]
    labels += [(9000, None, None, "y"), (None, 1, 1, "y"), labels[7]]
    return (spark.createDataFrame(docs, "doc_id long, text string, score string, kept double"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string"))


def test_toxicity_on_held_out_documents(marked):
    rows = {r["doc_id"]: r for r in toxicity.toxicity_scores(*marked).collect()}
    assert len(rows) == 3002
    held = [r for k, r in rows.items() if r["held_out"] and k < 9000]
    assert len(held) > 400
    assert sum(r["predicted"] == (r["doc_id"] % 5 == 0) for r in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows.values()) and rows[9001]["predicted"] == 0


@pytest.mark.parametrize(("first", "last", "gap"), [
    ("a", "z", " "), ("а", "я", " "), ("一", "帀", " "), ("一", "帀", "")])
def test_toxicity_in_every_script(spark, first, last, gap):
    """Made-up texts of 20,000 words; toxic ones have a few of 20 made-up insults."""
    rng = random.Random(1)
    sizes = (4, 9) if first < "一" else (2, 4)

    def word() -> str:
        return "".join(chr(rng.randint(ord(first), ord(last))) for _ in range(rng.randint(*sizes)))

    ordinary, insults, rows = [word() for _ in range(20_000)], [word() for _ in range(20)], []
    for i in range(5000):
        words = rng.choices(ordinary, k=rng.randint(20, 120))
        if toxic := int(rng.random() < 0.2):
            for _ in range(rng.randint(2, 5)):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, gap.join(words), toxic))
    marked = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = toxicity.toxicity_scores(marked.drop("toxic"), marked.drop("text")).filter("held_out").join(
        marked, "doc_id").select("toxic", "predicted").collect()
    for toxic, allowed in ((1, 0.05), (0, 0.02)):
        own = [r["predicted"] != toxic for r in held if r["toxic"] == toxic]
        assert sum(own) <= allowed * len(own)


@pytest.mark.parametrize("frequent", [0.0, 0.01, 2.0])
def test_toxic_evidence_equals_plain_counts(spark, monkeypatch, frequent):
    """Whether words are looked up in the task or joined, the ratios are those of a dictionary."""
    monkeypatch.setattr(toxicity, "FREQUENT", frequent)
    rng = random.Random(5)
    texts = {i: " ".join(rng.choices("abcdefghij", weights=range(1, 11), k=rng.randint(0, 9)))
             for i in range(60)}
    classes = {i: (None, 0, 1)[i % 3] for i in texts}
    having = {mark: {w: sum(w in texts[i].split() for i in texts if mark in ("all", classes[i]))
                     for w in "abcdefghij"} for mark in ("all", 0, 1)}
    sums = {mark: sum(of.values()) for mark, of in having.items()}
    taken = {mark: sum(min(n, toxicity.DISCOUNT) for n in having[mark].values()) for mark in (0, 1)}

    def ratio(w: str) -> float:
        chance = [(max(having[mark][w] - toxicity.DISCOUNT, 0)
                   + taken[mark] * having["all"][w] / sums["all"]) / sums[mark] for mark in (0, 1)]
        return math.log(chance[1] / chance[0])

    numbers = {w: int(toxicity._numbers({w: 1})[0]) for w in "abcdefghij"}
    counted = spark.createDataFrame([(numbers[w], having["all"][w], having[1][w], having[0][w])
                                     for w in numbers], "word long, documents long, toxic long, ordinary long")
    totals = {"documents": sums["all"], "toxic": sums[1], "ordinary": sums[0],
              "toxic_rest": taken[1], "ordinary_rest": taken[0]}
    docs = spark.createDataFrame([(i, t.encode()) for i, t in texts.items()], "doc_id long, text binary")
    rows = toxicity._evidence(docs, counted, totals).collect()
    assert len(rows) == len(texts)
    for row in rows:
        each = [ratio(w) for w in texts[row["doc_id"]].split()]
        if each:
            assert row["overall"] == pytest.approx(sum(each) / len(each), abs=1e-5)
            assert row["strong"] == pytest.approx(sum(max(r, 0) ** 2 for r in each) / len(each), abs=1e-5)
            assert row["strongest"] == pytest.approx(max(each), abs=1e-5)
        else:
            assert row["overall"] is row["strongest"] is None


def test_importance_sample_keeps_good_text(marked):
    rows = {r["doc_id"]: r for r in resampling.importance_sample(*marked).collect()}
    right = sum(rows[i]["kept"] == (i % 4 != 0) for i in range(3000))
    assert right >= 0.99 * 3000 and len(rows) == 3002
    again = resampling.importance_sample(*marked).filter("kept").select("doc_id").collect()
    assert {r[0] for r in again} == {k for k, r in rows.items() if r["kept"]}


def test_clean_text_of_a_mostly_bad_language_is_kept(spark):
    """Made-up texts of two languages: a tenth of one is bad and three quarters of the other."""
    rng = random.Random(3)
    languages = (WORDS, ["ghyz", "wexu", "fajo", "qib", "cuvv", "yhg", "zzof", "jexa"])
    docs, labels = [], []
    for i in range(3000):
        bad = rng.random() < (0.75 if i % 3 == 0 else 0.1)
        words = ["".join(rng.choices(languages[i % 3 == 0], k=2)) for _ in range(rng.choice([15, 60, 600]))]
        docs.append((i, " ".join(f"{w}$$$" if bad else w for w in words)))
        labels.append((i, int(not bad)))
    rows = resampling.importance_sample(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(labels, "doc_id long, quality int"))
    kept = {r["doc_id"] for r in rows.filter("kept").collect()}
    for language in (True, False):
        own = [(i, good) for i, good in labels if (i % 3 == 0) == language]
        assert sum((i in kept) == good for i, good in own) >= 0.99 * len(own)


def test_kth_largest(spark):
    values = [random.Random(k).gauss(0, 10.0 ** (k % 7)) for k in range(500)] + [3.0] * 50
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 250, 549, 550):
        assert resampling.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_rules(marked):
    rows = rules.quality_rules(*marked).collect()
    assert len(rows) == 3004  # rows are judged one by one
    for r in rows:
        if r["doc_id"] is not None and r["doc_id"] < 9000 and not r["base_failed"]:
            assert r["kept"] == (r["doc_id"] % 4 != 0)
    assert all(r["base_failed"] and not r["kept"] for r in rows if r["n_words"] < 10)


def test_statistics():
    text = "a b c d e\na b c d e\n\n x# é|\na b c d e"
    counts = dict(zip(rules.COUNTS, rules.statistics(text), strict=True))
    assert counts | {"n_upper": 0, "n_marks": 0, "n_same_words": 0} == counts
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"]) == (17, 19, 2)
    assert (counts["n_dup_lines"], counts["n_repeat_words"]) == (2, 15)
    assert rules.statistics(None) == (0,) * len(rules.COUNTS)


def test_empty_tables(spark, marked):
    docs, labels = (df.limit(0) for df in marked)
    for operator in (toxicity.toxicity_scores, resampling.importance_sample, rules.quality_rules):
        assert operator(docs, labels).count() == 0
        assert operator(marked[0], labels).count() >= 3002


def test_search_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=16).tolist() for i in range(400)}
    vectors |= {i: vectors[i % 7] for i in range(400, 460)}  # ties
    vectors |= {500: None, 501: [], 550: [math.nan] * 16, 600: [1.0, 2.0], 601: [math.inf] * 16}
    rows = [(k, v, "x") for k, v in vectors.items()]
    df = spark.createDataFrame([*rows, rows[50], (None, rows[0][1], "x")],
                               "vec_id long, embedding array<double>, score string")
    whole = {k: np.floor(256 * np.array(v)) for k, v in vectors.items()
             if v and np.isfinite(v).all()}
    want = set()
    for q in (k for k in whole if k % 50 == 0):
        found = sorted((-int(whole[q] @ v), k) for k, v in whole.items()
                       if k != q and len(v) == len(whole[q]))[:5]
        want |= {(q, rank, k, -s) for rank, (s, k) in enumerate(found, 1)}
    got = search.top_products(df, df.filter("vec_id % 50 = 0"), 5).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert search.top_products(df.limit(0), df, 5).count() == 0


def test_search_compares_bounded_parts_and_sends_none_to_every_task(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<double>")
    for name, value in {"BLOCK": 40, "QUERIES": 7, "PART": 800}.items():
        monkeypatch.setattr(search, name, value)
    got = search.top_products(df, df.filter("vec_id % 10 = 0"), 3)
    assert "Broadcast" not in got._jdf.queryExecution().toString()
    whole = np.floor(256 * vectors).astype(int)
    want = {(q, rank, k, -s) for q in range(0, 900, 10) for rank, (s, k) in enumerate(sorted(
        (-int(whole[q] @ whole[k]), k) for k in range(900) if k != q)[:3], 1)}
    rows = got.collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_archive_is_read_in_parallel(spark, tmp_path):
    pages = spark.range(300).selectExpr("id as page_id", "'u' as url", "cast(id as string) as html")
    folder = str(tmp_path / "archive")
    manifest = warc.write_archive(pages, folder, file_bytes=1)
    assert manifest.count() == 300
    records = warc.read_archive(manifest, folder)
    assert records.select(F.spark_partition_id()).distinct().count() >= spark.sparkContext.defaultParallelism
    assert records.count() == 300


@pytest.mark.parametrize("file_bytes", [1, 1 << 20])
def test_archive_round_trip(spark, file_bytes):
    pages = {i: (f"http://a.example/{i} b", f"<p>{i % 9}é</p>\r\n\r\n" * (i % 9)) for i in range(90)}
    pages |= {100: (None, None), 101: ("http://b.example", "x" * 300_000)}
    rows = [(k, u, h, "z") for k, (u, h) in pages.items()]
    df = spark.createDataFrame([*rows, rows[3], (None, "u", "h", "z")],
                               "page_id long, url string, html string, record_type string")
    folder = tables.scratch_path(spark, "test-archive")
    manifest = warc.write_archive(df, folder, file_bytes=file_bytes)
    last: dict[str, int] = {}
    for k, (_, html) in pages.items():
        last[html or ""] = max(k, last.get(html or "", k))
    records = warc.read_archive(manifest, folder).collect()
    got = {r["page_id"]: r for r in records}
    assert got.keys() == {*pages, None} and len(records) == len(pages) + 2
    for k, (_, html) in pages.items():
        data, response = (html or "").encode(), last[html or ""]
        assert got[k]["payload_bytes"] == len(data)
        assert got[k]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[k]["record_type"] == ("response" if response == k else "revisit")
        assert got[k]["refers_to"] == (None if response == k else response)
        assert got[k]["payload"] == (data if response == k else b"")
    assert manifest.count() == (94 if file_bytes == 1 else manifest.count())


@pytest.mark.parametrize("file_bytes", [1, 1 << 20])
def test_archive_has_every_row(spark, file_bytes):
    rows = [(1, "u", "first"), (1, "u", "second"), (1, "v", "first"), (1, "u", "first"), (2, "w", "second"),
            (3, None, None), (3, None, None), (None, "u", "lost"), (None, "u", "found"), (None, None, "first")]
    folder = tables.scratch_path(spark, "test-archive")
    manifest = warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"),
                                  folder, file_bytes=file_bytes)
    got = warc.read_archive(manifest, folder).collect()
    responses = {(r["page_id"], r["number"]): r for r in got if r["record_type"] == "response"}
    assert len({(r["page_id"], r["number"]) for r in got}) == len(got) == len(rows)
    assert len(responses) == len({html for _, _, html in rows})

    def html(r):
        source = r if r["record_type"] == "response" else responses[r["refers_to"], r["refers_to_number"]]
        assert source["payload_digest"] == r["payload_digest"]
        return source["payload"].decode()

    assert sorted((r["page_id"] or 0, r["url"], html(r)) for r in got) == sorted(
        (page or 0, url or "about:blank", text or "") for page, url, text in rows)
