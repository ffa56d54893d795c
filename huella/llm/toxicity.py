"""Toxicity from two Kneser-Ney word models, one per class.

Both count the documents that have a word, so that one document's favourite word
is no evidence. Each class has counts of its own and falls back on one shared
distribution, that of all documents, labelled or not. A rare word therefore weighs
little by itself, since both classes expect it alike.

The table of words grows with the text. Its frequent words, of which there can be
only so many, are sent to every task; rare ones are joined by a shuffle, in which no
word can be hot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huella.llm.tables import documents, map_arrays, map_tasks, stored
from huella.operators.lookups import bounded_broadcast

#: What smoothing takes off every count for the shared distribution. Of many rare
#: words, some are in two toxic documents and no other by chance.
DISCOUNT = 2.0
#: A word is frequent from this share of all (word, document) pairs on, so at most
#: 2^20 words are.
FREQUENT = 2.0 ** -20
#: Labelled documents, at most, that the weights of the final score are fitted on.
CALIBRATION_ROWS = 20_000

_WORD = regex.compile(r"[\p{L}\p{M}]+")
#: Scripts that leave no gaps between words.
_UNSPACED = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")
_EVIDENCE = ("overall", "strong", "strongest")


def words(text: bytes | None) -> list[str]:
    """The words of a text in lower case. Where a script leaves no gaps between
    words, each pair of neighbouring characters is one."""
    folded = (text or b"").decode("utf-8", "replace").lower()
    found = _WORD.findall(folded)
    if not _UNSPACED.search(folded):
        return found
    return [piece for word in found for piece in (
        [word[i:i + 2] for i in range(max(len(word) - 1, 1))] if _UNSPACED.search(word) else [word])]


def _numbers(found: Counter[str]) -> np.ndarray:
    """A 64-bit number for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)).view(np.int64)


def _count(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For (text, toxic) rows: how many documents have each word, in all
    and by class."""
    def counts() -> tuple:
        return (_numbers(seen), *(np.fromiter(map(of.__getitem__, seen), np.int64, len(seen))
                                  for of in (seen, marked[1], marked[0])))

    seen, marked = Counter(), (Counter(), Counter())
    for text, toxic in rows:
        found = set(words(text))
        seen.update(found)
        if toxic is not None:
            marked[toxic].update(found)
        if len(seen) > 500_000:
            yield counts()
            seen, marked = Counter(), (Counter(), Counter())
    yield counts()


def likelihood_ratio(documents: Column, toxic: Column, ordinary: Column,
                     totals: dict[str, int]) -> Column:
    """Log-likelihood ratio, toxic to ordinary, of a word in so many documents.

    ``totals`` has the sums of the three counts, and what was taken off those of each
    class as ``toxic_rest`` and ``ordinary_rest``.
    """
    shared = documents / F.lit(float(totals["documents"]))

    def likelihood(count: Column, name: str) -> Column:
        own = F.greatest(count - DISCOUNT, F.lit(0.0))
        return (own + shared * float(totals[f"{name}_rest"])) / float(totals[name])

    return F.log(likelihood(toxic, "toxic") / likelihood(ordinary, "ordinary"))


def fit_logistic(evidences: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression with a light penalty."""
    centre, spread = evidences.mean(axis=0), evidences.std(axis=0) + 1e-9
    x = np.column_stack([(evidences - centre) / spread, np.ones(len(toxic))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([0.1] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, x.T @ (toxic - p) - penalty @ weights)
        weights += np.clip(step, -2, 2)
    slopes = weights[:-1] / spread
    return slopes, float(weights[-1] - slopes @ centre)


def _evidence(texts: DataFrame, counted: DataFrame, totals: dict[str, int]) -> DataFrame:
    """How toxic each text reads: ``overall``, the ratio of its likelihoods for each
    word; ``strong``, the mean square of ratios that speak for toxic; ``strongest``,
    the largest ratio of a word. All are null without words."""
    ratios = counted.select("word", "documents", likelihood_ratio(
        F.col("documents"), F.col("toxic"), F.col("ordinary"), totals).alias("ratio"))
    frequent = F.col("documents") >= FREQUENT * totals["documents"]
    known = ratios.filter(frequent).select("word", F.col("ratio").cast("float")).toArrow()
    order = np.argsort(known["word"].to_numpy())
    sent = texts.sparkSession.sparkContext.broadcast(
        (known["word"].to_numpy()[order], known["ratio"].to_numpy()[order]))

    def look_up(rows: Iterator[tuple]) -> Iterator[tuple]:
        known, ratios = sent.value
        for doc_id, text in rows:
            found = Counter(words(text))
            numbers = _numbers(found)
            uses = np.fromiter(found.values(), np.int64, len(found))
            at = np.minimum(np.searchsorted(known, numbers), max(len(known) - 1, 0))
            hit = known[at] == numbers if len(known) else np.zeros(len(numbers), bool)
            each, often = ratios[at[hit]].astype(float), uses[hit]
            yield (doc_id, int(uses.sum()), float(each @ often),
                   float(np.maximum(each, 0) ** 2 @ often), float(each.max(initial=-99)),
                   numbers[~hit], uses[~hit])

    sums = "total double, squares double, strongest double"
    looked = stored(map_tasks(texts, look_up, f"doc_id long, words long, {sums}, "
                              "rare array<long>, uses array<long>"), "frequent-words")
    rare = looked.select("doc_id", F.explode(F.arrays_zip("rare", "uses")).alias("r")).select(
        "doc_id", F.col("r.rare").alias("word"), F.col("r.uses").alias("uses"))
    found = rare.join(ratios.filter(~frequent), "word").select(
        "doc_id", F.lit(0).cast("long").alias("words"), (F.col("ratio") * F.col("uses")).alias("total"),
        (F.greatest("ratio", F.lit(0.0)) ** 2 * F.col("uses")).alias("squares"),
        F.col("ratio").alias("strongest"))
    return looked.drop("rare", "uses").unionByName(found).groupBy("doc_id").agg(
        F.sum("words").alias("words"), F.sum("total").alias("total"),
        F.sum("squares").alias("squares"), F.max("strongest").alias("strongest")).select(
        "doc_id", F.try_divide("total", "words").alias("overall"),
        F.try_divide("squares", "words").alias("strong"),
        F.when(F.col("words") > 0, F.col("strongest")).alias("strongest"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", toxic_column: str = "toxic",
                    folds: int = 5) -> DataFrame:
    """Score every text for toxicity: ``doc_id, held_out, score, predicted``.

    Documents whose ``crc32(id as text) mod folds`` is 0 are held out: their
    labels teach nothing. Remainder 1 calibrates the score (on at most
    ``CALIBRATION_ROWS`` documents), all others are counted by the two models.
    Null texts are empty, and texts without a letter score the
    share of toxic documents. Rows without an id are left out and repeated ids are one
    document; labels that are null, or repeated with different values, are
    read as absent and as the highest. Without labels of both classes every
    score is 0.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    texts = documents(docs, id_column, text_column)
    marks = labels.select(F.col(id_column).cast("long").alias("doc_id"),
                          F.col(toxic_column).cast("int").alias("toxic")).filter(
        "doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).withColumn("fold", fold)
    taught = marks.filter("fold > 1").select("doc_id", "toxic")
    counted = stored(map_arrays(
        texts.join(bounded_broadcast(taught), "doc_id", "left").select("text", "toxic"),
        _count, "word long, documents long, toxic long, ordinary long").groupBy("word").agg(
        *(F.sum(c).alias(c) for c in ("documents", "toxic", "ordinary"))), "word-counts")
    totals = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c)
                           for c in ("documents", "toxic", "ordinary")),
                         *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_rest")
                           for c in ("toxic", "ordinary"))).first().asDict()
    if not totals["toxic"] or not totals["ordinary"]:
        return texts.select("doc_id", (fold == 0).alias("held_out"), F.lit(0.0).alias("score"),
                            F.lit(0).alias("predicted"))
    found = stored(_evidence(texts, counted, totals), "toxic-evidence")
    sample = (found.join(marks.filter("fold = 1"), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_ROWS)
              .select(*_EVIDENCE, "toxic").toPandas())
    usual = float(sample["toxic"].mean()) if len(sample) else 0.0
    sample = sample.dropna()
    if sample["toxic"].nunique() < 2:
        slopes, intercept = np.array([10.0, 0.0, 0.0]), 0.0
    else:
        slopes, intercept = fit_logistic(sample[list(_EVIDENCE)].to_numpy(), sample["toxic"].to_numpy())
    total = F.lit(intercept)
    for name, slope in zip(_EVIDENCE, slopes, strict=True):
        total = total + F.col(name) * F.lit(float(slope))
    return found.select("doc_id", (fold == 0).alias("held_out"),
                        F.coalesce(1 / (1 + F.exp(-total)), F.lit(usual)).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
