"""Telling the language of a text from the parts of its words.

Every overlapping part of two to six bytes has a bucket, every bucket a vector, and a
text is the average of its parts' vectors, which a linear softmax turns into one
probability for each language. Vectors and weights are learned by stochastic gradient
descent on passages of all lengths, so that short texts are judged as well as long
ones. Texts that taught nothing then set how sure a probability really is, and below
which one a prediction is better not relied on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huella.llm.tables import map_tasks

#: Bytes in a part of a word, and buckets that parts are hashed into.
PARTS, BITS = (2, 3, 4, 6), 16
#: Documents, about, that the model is learned from: as many of each language, as far as
#: there are. Rarer languages than the first LANGUAGES are not learned.
TRAINING_ROWS, LANGUAGES = 8_000, 400
#: Passages taken from each of them, with up to so many words each.
PASSAGES, PASSAGE_WORDS = 5, 100
#: Numbers in a vector; texts in a step of the descent; times that each passage is seen.
WIDTH, STEP, ROUNDS = 16, 64, 4
#: Share of accepted predictions that should be right.
PRECISION = 0.99

_LETTER = regex.compile(r"\p{L}")
# Anything in ASCII that isn't a letter parts words.
_GAPS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def word_parts(text: str) -> np.ndarray:
    """The bucket of every part of a text's words, in lower case and with the gaps
    between them."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(_GAPS).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint64)
    found, codes = [], data
    for length in range(2, PARTS[-1] + 1):
        codes = (codes[:-1] << np.uint64(8)) | data[length - 1:]
        if length in PARTS:
            found.append(((codes + np.uint64(length << 56)) * _SPREAD) >> np.uint64(64 - BITS))
    return np.concatenate(found).astype(np.uint16)


def passages(text: str, seed: int) -> Iterator[np.ndarray]:
    """Parts of ``PASSAGES`` stretches from anywhere in a text, short ones as often as long."""
    draw = np.random.default_rng(seed)
    words = text.split()
    for size in np.exp(draw.uniform(0, np.log(PASSAGE_WORDS), PASSAGES)).astype(int):
        first = int(draw.integers(max(len(words) - size, 0) + 1))
        passage = " ".join(words[first:first + size])
        if _LETTER.search(passage):
            yield word_parts(passage)[:16 * PASSAGE_WORDS]


class _Texts:
    """Texts as one array of parts, to be averaged together."""

    def __init__(self, parts: list[np.ndarray]):
        self.parts = np.concatenate(parts)
        self.sizes = np.array([len(p) for p in parts])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self.parts], self.starts) / self.sizes[:, None]


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def learn(parts: list[np.ndarray], languages: np.ndarray, kinds: int) -> np.ndarray:
    """What each bucket adds to the score of each language, from passages and the
    numbers of their languages."""
    draw = np.random.default_rng(7)
    vectors = draw.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32)
    weights = np.zeros((WIDTH, kinds), dtype=np.float32)
    weights += draw.normal(0, 0.1, weights.shape)
    steps = ROUNDS * -(-len(parts) // STEP)
    done = 0
    for _ in range(ROUNDS):
        for chosen in np.array_split(draw.permutation(len(parts)), steps // ROUNDS):
            texts = _Texts([parts[i] for i in chosen])
            means = texts.mean(vectors)
            wrong = softmax(means @ weights)
            wrong[np.arange(len(chosen)), languages[chosen]] -= 1
            rate = 1 - done / steps
            back = wrong @ weights.T / texts.sizes[:, None]
            weights -= np.float32(rate * 5 / len(chosen)) * (means.T @ wrong)
            np.subtract.at(vectors, texts.parts,
                           np.repeat(np.float32(rate * 5) * back, texts.sizes, axis=0))
            done += 1
    return vectors @ weights


def sharpness(scores: np.ndarray, languages: np.ndarray) -> float:
    """The factor for scores under which probabilities fit the known languages best."""
    factors = np.geomspace(0.05, 20, 60)
    rows = np.arange(len(scores))
    return float(min(factors, key=lambda f: -np.log(
        softmax(scores * f)[rows, languages] + 1e-12).mean()))


def least_certain(probabilities: np.ndarray, right: np.ndarray, precision: float) -> float:
    """The lowest probability from which on predictions are right often enough."""
    order = np.argsort(-probabilities, kind="stable")
    share = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(share >= precision)
    return float(probabilities[order[enough[-1]]]) if len(enough) else 1.0


def languages_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 language_column: str = "lang", folds: int = 4, held_out: int = 2,
                 precision: float = PRECISION) -> DataFrame:
    """The language of every text: ``doc_id, held_out, lang_pred, score, accepted``.

    The model learns from texts with a language, except those whose ``crc32(id as text)
    mod folds`` is ``held_out``. ``score`` is the probability of the predicted language.
    ``accepted`` says whether it is high enough for ``precision`` of such predictions to
    be right. Texts that are null or have no letter are ``und``, with a score of 0, and so
    are all texts where no language is known. Each row is judged for itself, repeated ids
    too; rows without an id teach nothing and count as held out.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).cast("string").alias("text"),
                        F.col(language_column).cast("string").alias("lang")).withColumn(
        "held_out", F.coalesce(fold == held_out, F.lit(True)))
    known = texts.filter("not held_out and lang is not null and text is not null")
    rows = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    names = sorted(r["lang"] for r in rows)
    each = TRAINING_ROWS / max(len(names), 1)
    shares = {r["lang"]: min(each / r["count"], 1.0) for r in rows}

    def sample(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, lang, place in rows:
            if place < shares.get(lang, 0):
                for parts in passages(text, doc_id & (1 << 63) - 1):
                    yield lang, doc_id, parts.tobytes()

    place = F.pmod(F.xxhash64("doc_id", F.lit("languages")), F.lit(1 << 30)) / (1 << 30)
    taught = map_tasks(known.select("doc_id", "text", "lang", place), sample,
                       "lang string, doc_id long, parts binary").toPandas() if names else None
    if taught is None or not len(taught):
        return texts.select("doc_id", "held_out", F.lit("und").alias("lang_pred"),
                            F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    taught = taught.sort_values(["doc_id", "lang", "parts"])
    parts = [np.frombuffer(p, dtype=np.uint16) for p in taught["parts"]]
    numbers = taught["lang"].map({n: k for k, n in enumerate(names)}).to_numpy()
    # One document of five sets the probabilities; with very few, all of them do.
    aside = taught["doc_id"].to_numpy() % 5 == 0
    if aside.all() or aside.sum() < 20:
        aside = np.zeros(len(aside), dtype=bool)
    table = learn([p for p, a in zip(parts, aside, strict=True) if not a], numbers[~aside], len(names))
    judged = aside if aside.any() else ~aside
    scores = _Texts([p for p, j in zip(parts, judged, strict=True) if j]).mean(table)
    table *= sharpness(scores, numbers[judged])
    chances = softmax(scores * sharpness(scores, numbers[judged]))
    least = least_certain(chances.max(axis=1), chances.argmax(axis=1) == numbers[judged], precision)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        table = shared.value
        for doc_id, text, held in rows:
            if text is None or not _LETTER.search(text):
                yield doc_id, held, "und", 0.0, False
                continue
            chances = softmax(table.take(word_parts(text), axis=0).mean(axis=0)[None])[0]
            best = int(chances.argmax())
            yield doc_id, held, names[best], float(chances[best]), bool(chances[best] >= least)

    return map_tasks(texts.select("doc_id", "text", "held_out"), judge,
                     "doc_id long, held_out boolean, lang_pred string, score double, "
                     "accepted boolean")
