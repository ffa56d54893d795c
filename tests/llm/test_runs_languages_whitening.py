"""Periodic runs against a brute-force search, languages on held-out texts and whitening
against a dense eigensolver.

All texts and vectors are invented for the tests.
"""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest

from huella.llm.languages import languages_of
from huella.llm.runs import periodic_runs, run_digests
from huella.llm.whitening import principal_axes, whitened

TEXT_SCHEMA = "doc_id long, text string, runs string, start int"
VECTOR_SCHEMA = "vec_id long, embedding array<double>, n string, component double"


def slow_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by trying every period at every place."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            inside = words[start:end + period]
            if end > start and length >= max(least, 2 * period) and not any(
                    inside[p:] == inside[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.fixture(scope="module")
def repetitive() -> dict[int, str | None]:
    rng = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "a", 4: "a " * 11, 5: "a " * 12,
                                    6: "a b " * 6, 7: "    " * 9, 8: "x y z " * 700}
    for i in range(10, 310):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 60]))}" for _ in range(rng.randint(1, 90))]
        if i % 2:
            first = rng.randrange(len(words))
            period = 1 + (len(words) - first) // (2 + i % 9)
            words = [words[k if k < first else first + (k - first) % period] for k in range(len(words))]
        texts[i] = rng.choice([" ", "\n", "\r\n "]).join(words)
    return texts


def words_of(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def test_runs_are_those_of_a_brute_force_search(spark, repetitive):
    rows = [(k, v, "x", 1) for k, v in repetitive.items()]
    rows += [rows[5], (None, "b " * 20, "x", 1)]
    found = periodic_runs(spark.createDataFrame(rows, TEXT_SCHEMA)).collect()
    assert len(found) == len(rows)
    planted = 0
    for row in found:
        words = words_of("b " * 20 if row["doc_id"] is None else repetitive[row["doc_id"]])
        runs = [(r["start"], r["length"], r["period"]) for r in row["runs"]]
        assert runs == slow_runs(words) and row["n_words"] == len(words)
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in repeated)
        planted += len(runs)
    assert planted > 100


def test_longest_run(spark):
    texts = {1: "a " * 12 + "b " * 12, 2: "a b " * 20 + "c", 3: "a b c", 4: None}
    found = {r["doc_id"]: r for r in run_digests(spark.createDataFrame(
        [(k, v, "x", 1) for k, v in texts.items()], TEXT_SCHEMA)).collect()}
    assert found[1][1:6] == (2, 0, 12, 1, 12000)
    assert found[2][1:6] == (1, 0, 40, 2, 20000)
    assert found[3][1:6] == found[4][1:6] == (0, None, None, None, None)
    assert all(r["runs_sha256"] and r["collapsed_sha256"] for r in found.values())


def test_no_texts_and_no_vectors(spark):
    texts = spark.createDataFrame([], TEXT_SCHEMA)
    assert periodic_runs(texts).count() == run_digests(texts).count() == 0
    assert languages_of(texts.selectExpr("*", "runs as lang")).count() == 0
    for rows in ([], [(1, None, "x", 0.0), (2, [], "x", 0.0)], [(1, [1.0, 2.0], "x", 0.0)] * 3):
        assert whitened(spark.createDataFrame(rows, VECTOR_SCHEMA)).count() == 0


LANGUAGES = {"aa": "ka lo mi ren tus bal", "bb": "sch ung ver hei zta pfo", "cc": "при дол вет стка ёлш оро",
             "dd": "的是 了不 在有 这中 大来 上国"}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1600):
        name = ("aa", "aa", "aa", "bb", "cc", "dd")[i % 6]
        syllables = LANGUAGES[name].split()
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.choice([2, 20, 300]))]
        rows.append((i, " ".join(words), name if i % 10 else None, 0.5))
    truth = {i: ("aa", "aa", "aa", "bb", "cc", "dd")[i % 6] for i in range(1600)}
    rows += [(2000, None, "aa", 0.5), (2001, "", "aa", 0.5), (2002, "12 - 7!", "bb", 0.5),
             (None, "kalo miren", "aa", 0.5), rows[1], (2003, "kalomi " * 50_000, None, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    found = languages_of(docs).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    for r in found:
        if r["doc_id"] is not None:
            assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
    held = [r for r in found if r["held_out"] and (r["doc_id"] or 0) in truth and r["doc_id"] is not None]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.99 * len(held) > 300
    by_id = {r["doc_id"]: r["lang_pred"] for r in found}
    assert [by_id[k] for k in (2000, 2001, 2002, 2003, None)] == ["und", "und", "und", "aa", "aa"]


def test_no_known_language(spark):
    docs = spark.createDataFrame([(1, "kalo", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in languages_of(docs).collect()} == {"und"}


@pytest.mark.parametrize("width", [1, 2, 7, 40])
def test_principal_axes(width):
    data = np.random.default_rng(width).normal(size=(3 * width + 5, width)) * np.geomspace(1, 1e-4, width)
    if width > 2:
        data[:, 3] = data[:, 0] - data[:, 1]  # one dimension less
    covariance = np.atleast_2d(np.cov(data.T, bias=True))
    values, axes = principal_axes(covariance)
    assert len(values) == width - (width > 2)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:len(values)], rtol=1e-9)
    assert np.allclose(axes.T @ axes, np.eye(len(values))) and np.allclose(axes * values @ axes.T, covariance)


def test_whitening(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 12)) @ rng.normal(size=(12, 12))
    rows = [(i % 590, v.tolist(), "x", 1.5) for i, v in enumerate(vectors)]
    odd = [(700, None), (701, []), (702, [1.0] * 11 + [None]), (703, [math.nan] * 12),
           (704, [math.inf] + [0.0] * 11), (705, [1.0, 2.0]), (706, [1e30] * 12)]
    df = spark.createDataFrame(rows + [(i, v, "x", 1.5) for i, v in odd], VECTOR_SCHEMA)
    found = whitened(df.repartition(5)).toPandas()
    assert len(found) == 600 * 8 and set(found["n"]) == {600}

    whole = np.floor(vectors * 1024).astype(int) + 100_000
    sums = whole.sum(axis=0)
    deviations = [int(d) for d in ((600 * whole - sums) ** 2).sum(axis=1)]
    assert sorted(found[found["component"] == 1]["deviation"]) == sorted(deviations)
    centred = whole - sums / 600
    values, axes = np.linalg.eigh(centred.T @ centred / 600)
    expected = (centred @ axes / np.sqrt(values))[:, ::-1]
    for k in range(8):
        own = found[found["component"] == k + 1]
        assert np.allclose(own["explained"], values[::-1][k] / values.sum())
        got = dict(zip(own["deviation"], own["whitened"], strict=True))
        got = np.array([got[d] for d in deviations])
        assert min(np.abs(got - expected[:, k]).max(), np.abs(got + expected[:, k]).max()) < 1e-8
    assert found["identity_error"].max() < 1e-9


def test_deviations_beyond_a_long(spark):
    rows = [(i, [3e8 * (i % 2), 1e7 * i], "x", 0.0) for i in range(4)]
    found = whitened(spark.createDataFrame(rows, VECTOR_SCHEMA)).collect()
    assert len(found) == 8 and all(r["deviation"] is None for r in found)
