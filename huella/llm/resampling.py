"""Choosing documents that read like good ones, by importance resampling.

Two generative models over hashed n-grams are estimated: one from the documents
marked as good, one from all raw text. How well the first explains a document is
taken for each n-gram, so that long documents are judged like short ones, and also over
its worst n-grams and passage, so that clean text of a language with much bad text is told from
the bad text. Marked documents that taught neither model turn both into the odds
that a document is good, its importance weight. The sample is drawn without
replacement in proportion to the weights: each log weight gets Gumbel noise, and the
highest sums are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huella.llm.sequences import word_bounds, word_ids
from huella.llm.tables import documents, map_arrays, map_tasks, stored
from huella.llm.toxicity import CALIBRATION_ROWS, fit_logistic
from huella.operators.lookups import bounded_broadcast

#: Buckets for hashed n-grams; one more counts words that repeat the one before.
BUCKETS = 1 << 16
#: The part of a document's n-grams that counts as its worst.
WORST = 0.1
#: N-grams in a passage: about twenty words.
PASSAGE = 100
#: No n-gram speaks against a document by more than this (natural logarithm).
MOST = 2.0
_SPREAD = np.uint32(0x9E3779B1)


def ngrams(text: bytes | None) -> np.ndarray:
    """The buckets of a text's n-grams: its byte trigrams, and immediate repetitions
    of a word."""
    data = np.frombuffer(text or b"", dtype=np.uint8)
    wide = data.astype(np.uint32)
    grams = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    words = word_ids(data, *word_bounds(data))
    repeats = np.count_nonzero(words[1:] == words[:-1])
    return np.concatenate([(grams * _SPREAD) >> np.uint32(16), np.full(repeats, BUCKETS, np.uint32)])


def evidence(text: bytes | None, ratios: np.ndarray) -> tuple[float | None, ...]:
    """Mean log ratio of a text's n-grams, of the worst tenth of them, and of its worst
    passage (repetitions of words count as a passage at the end)."""
    each = ratios[ngrams(text)]
    if not len(each):
        return None, None, None
    worst, width = max(1, int(len(each) * WORST)), min(PASSAGE, len(each))
    sums = np.concatenate(([0], np.cumsum(each)))
    return (float(each.mean()), float(np.partition(each, worst - 1)[:worst].mean()),
            float((sums[width:] - sums[:-width]).min() / width))


def rising_odds(sample: pd.DataFrame, names: list[str]) -> Column:
    """Log odds of ``quality`` fitted on ``sample``. Evidence by which worse text would
    have better odds is left out: it only makes up for other evidence."""
    while True:
        slopes, intercept = fit_logistic(sample[names].to_numpy(), sample["quality"].to_numpy())
        if len(names) == 1 or (slopes >= 0).all():
            break
        names = [n for k, n in enumerate(names) if k != slopes.argmin()]
    return sum((F.col(n) * float(s) for n, s in zip(names, slopes, strict=True)), F.lit(intercept))


def log_ratios(good: np.ndarray, marked: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of the target model to the raw one for each bucket.

    ``raw`` counts all text, ``marked`` the documents with a mark and ``good``
    those marked as good. The target's counts are the raw ones times the good
    share of the bucket's marked text, so it does not matter that some kinds of
    text have more marks than others.
    """
    overall = (good.sum() + 1) / (marked.sum() + 1)
    share = (good + overall) / (marked + 1)
    return np.log(share) - np.log((raw + 1) @ share / (raw + 1).sum())


def _count(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Bucket counts over all (text, quality) rows of a task: good, marked, raw."""
    counts = np.zeros((3, BUCKETS + 1), dtype=np.int64)
    for text, quality in rows:
        own = np.bincount(ngrams(text), minlength=BUCKETS + 1)
        counts[2] += own
        if quality is not None:
            counts[1] += own
        if quality == 1:
            counts[0] += own
    yield (np.arange(BUCKETS + 1, dtype=np.int32), *counts)


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, by counting in ever narrower ranges."""
    low, high, number = values.agg(F.min(column), F.max(column), F.count(column)).first()
    while low < high and number > 1:
        place = F.floor((F.col(column) - low) / (high - low) * 1000)
        bins = (values.filter(F.col(column).between(low, high)).groupBy(place.alias("bin"))
                .agg(F.min(column).alias("low"), F.max(column).alias("high"),
                     F.count("*").alias("number")).orderBy(F.desc("bin")).collect())
        for found in bins:
            if k <= found["number"]:
                break
            k -= found["number"]
        low, high, number = found["low"], found["high"], found["number"]
    return low


def importance_sample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", quality_column: str = "quality",
                      folds: int = 5) -> DataFrame:
    """Every document's importance weight and whether it is in the sample:
    ``doc_id, log_weight, priority, kept``.

    ``labels`` marks some documents as good (1) or bad (0); null marks do not
    count, and of repeated ones the least does. Marked documents whose ``crc32(id as
    text) mod folds`` is 0 are held out from the models; they (at most
    ``CALIBRATION_ROWS``) fit the log weight, the log odds that a document is good.
    The sample is as large as the number of documents with even odds or better.
    ``priority`` is the log weight plus Gumbel noise that depends on the id alone, so a
    rerun draws the same sample.
    Null and empty texts weigh nothing (0) and are kept or not like any other;
    rows without an id are left out and repeated ids are one document. Without
    marks of both kinds all weights are 0 and everything is kept.
    """
    texts = documents(docs, id_column, text_column)
    marks = labels.select(F.col(id_column).cast("long").alias("doc_id"),
                          F.col(quality_column).cast("int").alias("quality")).filter(
        "doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality")).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0)
    taught = marks.filter("not held_out").drop("held_out")
    counts = map_arrays(texts.join(bounded_broadcast(taught), "doc_id", "left")
                        .select("text", "quality"), _count,
                        "bucket int, good long, marked long, raw long")
    sums = counts.groupBy("bucket").agg(
        *(F.sum(c).alias(c) for c in ("good", "marked", "raw"))).toArrow()
    good, marked, raw = np.zeros((3, BUCKETS + 1))
    for array, name in ((good, "good"), (marked, "marked"), (raw, "raw")):
        array[sums["bucket"].to_numpy()] = sums[name].to_numpy()
    ratios = docs.sparkSession.sparkContext.broadcast(
        np.maximum(log_ratios(good, marked, raw), -MOST))

    def weigh(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, *evidence(text, ratios.value)

    found = stored(map_tasks(texts, weigh, "doc_id long, overall double, worst double, "
                                           "passage double"), "quality-evidence")
    names = ["overall", "worst", "passage"]
    known = found.dropna().join(marks, "doc_id")
    for sample in (known.filter("held_out"), known):  # few marks: those that taught serve, too
        sample = (sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_ROWS)
                  .select(*names, "quality").toPandas())
        if sample["quality"].nunique() == 2:
            break
    else:
        return found.select("doc_id", F.lit(0.0).alias("log_weight"), F.lit(0.0).alias("priority"),
                            F.lit(True).alias("kept"))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weighed = found.select("doc_id", F.coalesce(rising_odds(sample, names), F.lit(0.0)).alias("log_weight")).withColumn(
        "priority", F.col("log_weight") - F.log(-F.log(uniform)))
    size = weighed.filter("log_weight >= 0").count()
    if not size:
        return weighed.withColumn("kept", F.lit(False))
    return weighed.withColumn("kept", F.col("priority") >= kth_largest(weighed, "priority", size))
