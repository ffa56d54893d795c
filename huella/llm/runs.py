"""Finding stretches of text that repeat themselves over and over.

A run is a stretch of words that repeats with some period and that no neighbouring
word carries on. Every run of period q covers two places of the grid q, 2q, 3q, ... that
lie q apart, so it is enough to ask, at each place of each grid, how far the words from
there on agree with those q further, to the right and to the left.

Such questions are answered by a sparse sample of suffixes. The sample is a difference
cover: from any two places, a few words on, both are sampled. Only sampled suffixes are
sorted; how much two of them have in common is the least of what neighbours between
them in sorted order have in common, which a table of minima over powers of two gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huella.llm.tables import map_tasks

#: Places modulo PERIOD that are sampled: every difference of two places occurs among them.
COVER, PERIOD = np.array([0, 1, 4, 14, 16]), 21
#: Words, about, that a task looks at together (single longer texts count as one).
TOGETHER = 50_000
#: Pairs of places that are compared at once.
PAIRS = 1_000_000

_PLACES = np.arange(PERIOD)
_SAMPLED = np.isin(_PLACES, COVER)
_NUMBER = np.cumsum(_SAMPLED) - 1
# Words from places a and b (modulo PERIOD) to the next two places that are both sampled.
_AHEAD = np.array([[np.argmax(_SAMPLED[(a + _PLACES) % PERIOD] & _SAMPLED[(b + _PLACES) % PERIOD])
                    for b in _PLACES] for a in _PLACES])


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


class CommonLengths:
    """How many words from two different places on are equal.

    ``words`` are numbers from 0 on, and the last one occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        places = np.flatnonzero(_SAMPLED[np.arange(len(words)) % PERIOD])
        kinds = int(words.max()) + 1
        padded = np.append(words, np.zeros(PERIOD, dtype=words.dtype))
        names, size = np.zeros(len(places), dtype=np.int64), 1
        for step in range(PERIOD):
            if size * kinds >= 1 << 62:
                names, size = _ranks(names), len(names)
            names, size = names * kinds + padded[places + step], size * kinds
        levels = [_ranks(names)]  # the order by the first PERIOD, 2 PERIOD, 4 PERIOD, ... words
        while levels[-1].max() < len(places) - 1:
            later = np.zeros(len(places), dtype=np.int64)
            step = len(COVER) << len(levels) - 1
            later[:-step] = levels[-1][step:] + 1
            levels.append(_ranks(levels[-1] * (len(places) + 1) + later))
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        one, other = order[:-1], order[1:]
        common = np.zeros(len(one), dtype=np.int64)
        for level in range(len(levels) - 2, -1, -1):
            same = levels[level][one] == levels[level][other]
            one, other = (at + same * (len(COVER) << level) for at in (one, other))
            common += same * (PERIOD << level)
        common += self._equal(places[one], places[other], np.full(len(one), PERIOD))
        self.least = [common]  # of 1, 2, 4, ... neighbours from each rank on
        while 2 << len(self.least) - 1 <= len(common):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _equal(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from each two places on, counted up to ``most``."""
        found = np.zeros(len(one), dtype=np.int64)
        left, step = np.flatnonzero(most > 0), 0
        while len(left):
            left = left[self.words[one[left] + step] == self.words[other[left] + step]]
            step += 1
            found[left] = step
            left = left[most[left] > step]
        return found

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        ahead = _AHEAD[one % PERIOD, other % PERIOD]
        found = self._equal(one, other, ahead)
        left = np.flatnonzero(found == ahead)
        ranks = [self.rank[len(COVER) * (at // PERIOD) + _NUMBER[at % PERIOD]]
                 for at in (one[left] + ahead[left], other[left] + ahead[left])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            found[left[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return found


def runs_of(words: np.ndarray, longest: int, least: int) -> np.ndarray:
    """All runs of at least ``least`` words and two periods: rows (start, end, period)
    in the order of start and period.

    ``words`` are numbers; its first and last are found nowhere else. No run is longer
    than ``longest``.
    """
    n = len(words)
    forward, backward = CommonLengths(words), CommonLengths(words[::-1])
    found, waiting, held = [np.empty((0, 3), dtype=np.int64)], [], 0

    def extend() -> None:
        place, period = (np.concatenate(part) for part in zip(*waiting, strict=True))
        start = place - backward(n - place, n - place - period)
        end = place + period + forward(place, place + period)
        long = end - start >= np.maximum(least, 2 * period)
        found.append(np.unique(np.column_stack((start, end, period))[long], axis=0))

    for period in range(1, longest // 2 + 1):
        grid = np.flatnonzero(words[period:n - period:period] == words[2 * period::period])
        if len(grid):
            waiting.append(((grid + 1) * period, np.full(len(grid), period)))
            held += len(grid)
        if held >= PAIRS:
            extend()
            waiting, held = [], 0
    if waiting:
        extend()
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch is found at every multiple of its period, too: the least comes first.
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(rows: Iterator[tuple], least: int) -> Iterator[tuple]:
    """(id, words, runs, text without repetitions) for (id, text) rows."""
    waiting: list[tuple] = []
    held = 0

    def finish() -> Iterator[tuple]:
        kinds: dict[bytes, int] = {}
        numbers = [0]  # texts are told apart by numbers that no word has
        starts = []
        for _, words in waiting:
            starts.append(len(numbers))
            numbers += [kinds.setdefault(w, len(kinds)) for w in words]
            numbers.append(-len(starts))
        joined = np.array(numbers) + len(waiting) + 1
        joined[0] = joined.max() + 1
        runs = runs_of(joined, max(len(words) for _, words in waiting), least)
        bounds = np.searchsorted(runs[:, 0], [*starts, len(numbers)])
        for k, (doc_id, words) in enumerate(waiting):
            own = runs[bounds[k]:bounds[k + 1]] - [starts[k], starts[k], 0]
            kept = words
            if len(own):
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, own[:, 0] + own[:, 2], 1)
                np.add.at(change, own[:, 1], -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            yield (doc_id, len(words), [{"start": s, "length": e - s, "period": p}
                                        for s, e, p in own.tolist()], b" ".join(kept))

    for doc_id, text in rows:
        waiting.append((doc_id, (text or b"").split()))
        held += len(waiting[-1][1])
        if held >= TOGETHER or len(waiting) == 1024:
            yield from finish()
            waiting, held = [], 0
    if waiting:
        yield from finish()


def periodic_runs(docs: DataFrame, least: int = 12, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The runs of every text and the text without their repetitions: ``doc_id, n_words,
    runs, collapsed``.

    ``runs`` lists ``start`` (a word number from 0), ``length`` and ``period`` in words,
    ordered by start and period, of all stretches with at least ``least`` words and two
    full periods. ``collapsed`` has the words left, joined by single spaces: of each run
    only the first period stays. Null and empty texts have no words and no runs. Each
    row is judged for itself, so repeated rows and ids, and rows without an id, all
    give a row of their own.
    """
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary"))
    return map_tasks(texts, lambda rows: _collapse(rows, least),
                     "doc_id long, n_words long, runs array<struct<start: long, length: long, "
                     "period: long>>, collapsed binary").withColumn(
        "collapsed", F.col("collapsed").cast("string"))


def run_digests(docs: DataFrame, least: int = 12) -> DataFrame:
    """:func:`periodic_runs` in short: the number of runs, the longest one (of equals the
    first, then that with the least period; nulls where there is none) with its thousandths
    of periods, a digest of all runs and one of the text that is left."""
    found = periodic_runs(docs, least)
    longest = F.expr("array_max(transform(runs, r -> struct(r.length length, -r.start start, "
                     "-r.period period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', "
                   "r.period, '\n')), '')")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
