"""Quality rules: text statistics, and a decision list learned from them.

The list is grown by sequential covering. Each rule is a conjunction of
thresholds on the statistics that picks out bad documents: conditions are added
while they make it purer on one part of the labelled documents, and taken off
again from the end while that does no harm on the other part. The documents a
rule covers are set aside and the next rule is grown on the rest. The finished
list is an ordered Spark conditional expression that anyone can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huella.llm.sequences import window_ids, word_bounds, word_ids
from huella.llm.tables import map_tasks, stored

#: Labelled documents, at most, that the rules are learned from.
TRAINING_ROWS = 20_000
#: Words in a window that counts as repeated.
WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_marks", "n_same_words")
#: What rules test: each count against another, so that a text's length says nothing.
SHARES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "duplicate_lines_per_word": ("n_dup_lines", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "upper_case_share": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "same_as_previous_share": ("n_same_words", "n_words"),
}


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOLS, _MARKS = _members(b"#*$%&|<>"), _members(b"!?")
_UPPER = _members(bytes(range(65, 91)))
_INNER = _members(bytes(range(128, 192)))  # bytes of a character after its first


def statistics(text: str | None) -> tuple[int, ...]:
    """The counts of ``COUNTS`` over a whole text.

    ``n_dup_lines`` are lines with a word that equal an earlier line;
    ``n_repeat_words`` are words in five-word windows found twice or more.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, dtype=np.uint8)
    starts, ends = word_bounds(data)
    words = word_ids(data, starts, ends)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    _, kind, found = np.unique(window_ids(words, WINDOW), return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(found[kind] > 1)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + WINDOW, -1)
    return (len(words), int((ends - starts).sum()) - int(np.count_nonzero(_INNER[data])),
            int(np.count_nonzero(_SYMBOLS[data])), len(lines) - len(set(lines)),
            int(np.count_nonzero(np.cumsum(covered))), int(np.count_nonzero(_UPPER[data])),
            int(np.count_nonzero(_MARKS[data])), int(np.count_nonzero(words[1:] == words[:-1])))


@dataclass(frozen=True)
class Condition:
    """``share >= threshold`` or, if not ``above``, ``share < threshold``."""

    share: str
    above: bool
    threshold: float

    def holds(self, shares: dict[str, np.ndarray]) -> np.ndarray:
        return (shares[self.share] >= self.threshold) == self.above

    def column(self) -> Column:
        value = _share(self.share)
        return value >= self.threshold if self.above else value < self.threshold


def _share(name: str) -> Column:
    part, whole = SHARES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _covered(rule: list[Condition], shares: dict[str, np.ndarray], size: int) -> np.ndarray:
    covered = np.ones(size, dtype=bool)
    for condition in rule:
        covered &= condition.holds(shares)
    return covered


def _grow(shares: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the condition with the greatest information gain until no good document
    is covered or nothing is gained."""
    rule: list[Condition] = []
    covered = np.ones(len(bad), dtype=bool)
    while (~bad & covered).any():
        hits = np.count_nonzero(bad & covered)
        before = np.log2(hits / np.count_nonzero(covered))
        best, gained = None, 1e-9
        for name, values in shares.items():
            for threshold in np.unique(np.quantile(values[covered], np.linspace(0, 1, 101))):
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    kept = covered & condition.holds(shares)
                    hit = np.count_nonzero(bad & kept)
                    if hit:
                        gain = hit * (np.log2(hit / np.count_nonzero(kept)) - before)
                        if gain > gained:
                            best, gained = condition, gain
        if best is None:
            break
        rule.append(best)
        covered &= best.holds(shares)
    return rule


def learn_rules(shares: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95,
                most: int = 20) -> list[list[Condition]]:
    """An ordered list of rules that cover bad documents.

    Every third document prunes; the others grow. A rule is taken if at least
    ``precision`` of what it covers is bad, and learning ends at the first that
    is not, when no bad document is left, or after ``most`` rules.
    """
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), dtype=bool)
    prunes = np.arange(len(bad)) % 3 == 0
    while len(rules) < most and (bad & left & ~prunes).any():
        part = {name: values[left & ~prunes] for name, values in shares.items()}
        rule = _grow(part, bad[left & ~prunes])

        def worth(conditions: list[Condition]) -> float:
            covered = _covered(conditions, shares, len(bad)) & left & prunes
            hits = np.count_nonzero(covered & bad)
            return (2 * hits - np.count_nonzero(covered)) / max(np.count_nonzero(covered), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        covered = _covered(rule, shares, len(bad)) & left
        if not rule or np.count_nonzero(covered & bad) < precision * np.count_nonzero(covered):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that covers a document (from 1), 0 if none does."""
    chosen = None
    for number, rule in enumerate(rules, 1):
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        chosen = (F if chosen is None else chosen).when(test, number)
    return F.lit(0) if chosen is None else chosen.otherwise(0)


def quality_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", quality_column: str = "quality") -> DataFrame:
    """Statistics of every text, and whether the fixed rule and the learned ones keep it.

    ``base_failed`` marks texts under 10 words and those with over a fifth of their
    words in repeated windows. Others are kept unless a learned rule covers them;
    ``rule`` is its number. Rules are learned from at most ``TRAINING_ROWS``
    labelled documents (0 is bad) that do not fail already. Rows are handled one by
    one: repeated rows stay, null texts have no words, and a null id has no label.
    """
    def measure(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, *statistics(text)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).alias("text"))
    measured = stored(map_tasks(texts, measure, "doc_id long, " + ", ".join(
        f"{name} long" for name in COUNTS)).withColumn("base_failed", F.expr(
            "n_words < 10 or 100 * n_repeat_words > 20 * n_words")), "text-statistics")
    marks = labels.select(F.col(id_column).cast("long").alias("doc_id"),
                          F.col(quality_column).alias("quality")).filter("quality in (0, 1)")
    sample = (measured.filter("not base_failed").join(marks, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).limit(TRAINING_ROWS)
              .select(*(_share(name).alias(name) for name in SHARES), "quality").toPandas())
    rules = learn_rules({name: sample[name].to_numpy(dtype=float) for name in SHARES},
                        sample["quality"].to_numpy() == 0)
    return measured.withColumn("rule", verdict(rules)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0))
