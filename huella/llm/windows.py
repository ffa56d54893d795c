"""Removing word windows that an earlier document has, too.

Repeated text is looked for level by level, and only what repeats at one length
goes on to the next, longer one. Five-word phrases come first: each 13-word window
is filed under the least of its phrases, so that a few phrases stand for all
windows and equal windows are always filed together. Where a phrase repeats, the
stretches of windows around it are compared whole, and where those differ, the
windows in them one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huella.llm.sequences import covered, stretches, window_ids, word_bounds, word_ids
from huella.llm.tables import documents, map_arrays, map_tasks, packed, stored, unpacked
from huella.operators.lookups import bounded_broadcast

#: Words in a window, and in the phrases that the first level compares.
WINDOW, PHRASE = 13, 5
#: Rows of identifiers, at most, that are sent to every task to choose rows by;
#: longer lists are joined by a shuffle.
SENT_ROWS = 4_000_000


def _words(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    return word_ids(data, *word_bounds(data))


def _stretches(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        buckets, contents, firsts, sizes = stretches(_words(text), WINDOW, PHRASE)
        yield buckets, contents, np.full(len(firsts), doc_id), firsts, sizes


def _single_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(window, doc_id, place) for the windows in listed stretches of a text."""
    for doc_id, text, places in rows:
        windows = window_ids(_words(unpacked(text)), WINDOW)
        chosen = np.concatenate([np.arange(p["first"], p["first"] + p["size"]) for p in places])
        yield windows[chosen], np.full(len(chosen), doc_id), chosen


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Stretches of windows that start in a document with a smaller id, too:
    ``doc_id, first, size`` for ``texts`` of ``doc_id, text``."""
    found = map_arrays(texts, _stretches,
                       "bucket long, content long, doc_id long, first int, size int")
    phrases = stored(found.groupBy("bucket").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
        .filter("least < most").select("bucket"), "phrases")
    shared = stored(found.join(bounded_broadcast(phrases, SENT_ROWS), "bucket", "left_semi"),
                    "stretches")
    contents = stored(shared.groupBy("bucket", "content").agg(F.min("doc_id").alias("least")),
                      "contents")
    mixed = stored(contents.groupBy("bucket").count().filter("count > 1").select("bucket"), "mixed")
    # In the first document with some content only its windows can tell more.
    placed = stored(shared.join(contents, ["bucket", "content"]), "placed-stretches")
    whole = placed.filter("doc_id > least").select("doc_id", "first", "size")
    open_ones = placed.filter("doc_id = least").join(
        bounded_broadcast(mixed, SENT_ROWS), "bucket", "left_semi").groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "size")).alias("places"))
    asked = stored(open_ones, "open-stretches")
    chosen = texts.join(bounded_broadcast(asked.select("doc_id"), SENT_ROWS), "doc_id", "left_semi")
    windows = stored(map_arrays(packed(chosen).join(asked, "doc_id"), _single_windows,
                                "window long, doc_id long, first int"), "windows")
    firsts = stored(windows.groupBy("window").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
        .filter("least < most").select("window", "least"), "repeated-windows")
    single = windows.join(bounded_broadcast(firsts, SENT_ROWS), "window").filter(
        "doc_id > least").select("doc_id", "first", F.lit(1).alias("size"))
    return whole.union(single)


def remove_repeated_windows(docs: DataFrame, id_column: str = "doc_id",
                            text_column: str = "text", digest: bool = False) -> DataFrame:
    """Every document without the words of windows that also start in a document with
    a smaller id: ``doc_id, n_words, n_removed`` and ``kept``, the words left joined
    by single spaces (or ``kept_sha256``, its digest).

    Windows are judged on the texts as they come. Texts shorter than a window keep
    all their words; null texts have none. Rows without an id are left out; rows that
    repeat an id are one document, the least of theirs.
    """
    texts = documents(docs, id_column, text_column)
    places = repeated_windows(texts).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "size")).alias("places"))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, places in rows:
            words = unpacked(text).split()
            gone = covered(*(np.array([p[k] for p in places or ()], dtype=np.int64)
                             for k in ("first", "size")), WINDOW, len(words))
            kept = b" ".join(words[i] for i in np.flatnonzero(~gone).tolist())
            yield (doc_id, len(words), int(gone.sum()),
                   hashlib.sha256(kept).hexdigest() if digest else kept.decode("utf-8"))

    return map_tasks(packed(texts).join(places, "doc_id", "left"), cut,
                     "doc_id long, n_words long, n_removed long, "
                     + ("kept_sha256 string" if digest else "kept string"))
