"""Removing text that is repeated anywhere, by refining buckets of suffixes.

Every suffix of every text belongs to a bucket of those that begin alike, and
buckets are refined until they tell whether the first 200 bytes of a suffix occur
elsewhere. The first buckets are those of 48-byte grams. Of the suffixes only some
are sorted into them: a 200-byte string is filed under the least gram in it, so a
few grams stand for all strings and equal strings always meet in one bucket.

A bucket is refined by the identifiers that its members carry at later offsets.
Identifiers come from the ones before: that of a string twice as long is the pair
of those at its beginning and at its middle. Members whose surroundings are equal as
a whole stay together and are settled; one of them goes on for all. What is left is
split into blocks of 16 neighbouring strings and then into single ones, and a bucket
with one member left is given up at every step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huella.llm.sequences import (BYTE_KEYS, content_ids, covered, least_gram, stretches,
                                  window_ids)
from huella.llm.tables import documents, map_arrays, map_tasks, packed, stored, unpacked
from huella.operators.lookups import bounded_broadcast

#: Bytes in a string that counts as repeated, and in the grams of the first buckets.
LENGTH, GRAM = 200, 48
#: Neighbouring strings that are compared together in the second refinement.
BLOCK = 16
#: Rows of identifiers, at most, that are sent to every task to choose rows by;
#: longer lists are joined by a shuffle.
SENT_ROWS = 4_000_000


def _identifiers(text: bytes) -> np.ndarray:
    return BYTE_KEYS[np.frombuffer(text, dtype=np.uint8)]


def _stretches(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        buckets, contents, firsts, sizes = stretches(_identifiers(text), LENGTH, GRAM)
        yield buckets, contents, np.full(len(firsts), doc_id), firsts, sizes


def _surroundings(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(doc_id, first, text) of listed stretches."""
    for doc_id, text, places in rows:
        text = unpacked(text)
        for place in places:
            first = place["first"]
            yield doc_id, first, text[first:first + place["size"] + LENGTH - 1]


def _blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Blocks of neighbouring strings: (core, content, doc_id, stretch, first, size).

    Blocks are counted from the place of the least gram, so they begin alike in
    equal text. The core is what all strings of a whole block have in common.
    """
    for doc_id, stretch, text in rows:
        ids = _identifiers(text)
        strings, cores = window_ids(ids, LENGTH), window_ids(ids, LENGTH - BLOCK + 1)
        shift = least_gram(ids, LENGTH, GRAM) % BLOCK
        begins = np.arange(shift - BLOCK if shift else 0, len(strings), BLOCK)
        firsts = np.maximum(begins, 0)
        sizes = np.minimum(begins + BLOCK, len(strings)) - firsts
        yield (cores[begins + BLOCK - 1], content_ids(strings, firsts, sizes),
               np.full(len(firsts), doc_id), np.full(len(firsts), stretch), firsts, sizes)


def _strings(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(string, doc_id, place) for every string in listed blocks of a stretch."""
    for doc_id, stretch, text, places in rows:
        strings = window_ids(_identifiers(text), LENGTH)
        chosen = np.concatenate([np.arange(p["first"], p["first"] + p["size"]) for p in places])
        yield strings[chosen], np.full(len(chosen), doc_id), stretch + chosen


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Stretches of 200-byte strings that also start elsewhere: ``doc_id, first, size``
    for ``texts`` of ``doc_id, text``."""
    found = map_arrays(texts, _stretches,
                       "bucket long, content long, doc_id long, first int, size int")
    buckets = stored(found.groupBy("bucket").count().filter("count > 1").select("bucket"),
                     "buckets")
    shared = stored(found.join(bounded_broadcast(buckets, SENT_ROWS), "bucket", "left_semi"),
                    "members")

    # First refinement: by all that the strings around a gram cover.
    contents = stored(shared.groupBy("bucket", "content").agg(
        F.count("*").alias("number"), F.min(F.struct("doc_id", "first", "size")).alias("one")),
        "contents")
    settled = shared.join(bounded_broadcast(stored(
        contents.filter("number > 1").select("bucket", "content"), "settled"), SENT_ROWS),
        ["bucket", "content"], "left_semi").select("doc_id", "first", "size")
    mixed = stored(contents.groupBy("bucket").count().filter("count > 1").select("bucket"), "mixed")
    asked = stored(contents.join(bounded_broadcast(mixed, SENT_ROWS), "bucket", "left_semi")
                   .groupBy("one.doc_id").agg(F.collect_list("one").alias("places")), "open")
    chosen = texts.join(bounded_broadcast(asked.select("doc_id"), SENT_ROWS), "doc_id", "left_semi")
    around = stored(map_tasks(packed(chosen).join(asked, "doc_id"), _surroundings,
                              "doc_id long, stretch int, text binary"), "surroundings")

    # Second refinement: by blocks of neighbouring strings.
    blocks = stored(map_arrays(around, _blocks, "core long, content long, doc_id long, "
                                                "stretch int, first int, size int"), "blocks")
    pieces = stored(blocks.groupBy("core", "content").agg(
        F.count("*").alias("number"),
        F.min(F.struct("doc_id", "stretch", "first", "size")).alias("one")), "pieces")
    whole = blocks.join(bounded_broadcast(stored(
        pieces.filter("number > 1").select("core", "content"), "settled-blocks"), SENT_ROWS),
        ["core", "content"], "left_semi").select(
        "doc_id", F.expr("stretch + first").alias("first"), "size")
    cores = stored(pieces.groupBy("core").count().filter("count > 1").select("core"), "cores")

    # Third refinement: by single strings.
    left = pieces.join(bounded_broadcast(cores, SENT_ROWS), "core", "left_semi").groupBy(
        "one.doc_id", "one.stretch").agg(F.collect_list("one").alias("places"))
    strings = stored(map_arrays(around.join(left, ["doc_id", "stretch"]), _strings,
                                "string long, doc_id long, first int"), "strings")
    twice = stored(strings.groupBy("string").count().filter("count > 1").select("string"),
                   "repeated-strings")
    single = strings.join(bounded_broadcast(twice, SENT_ROWS), "string", "left_semi").select(
        "doc_id", "first", F.lit(1).alias("size"))
    return settled.union(whole).union(single)


def _without(rows: Iterator[tuple]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    for doc_id, text, places in rows:
        text = unpacked(text)
        yield doc_id, text, covered(*(np.array([p[k] for p in places or ()], dtype=np.int64)
                                      for k in ("first", "size")), LENGTH, len(text))


def _cut(texts: DataFrame, rows_of, schema: str) -> DataFrame:
    places = repeated_strings(texts).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "size")).alias("places"))
    return map_tasks(packed(texts).join(places, "doc_id", "left"), rows_of, schema)


def removal_digests(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """What :func:`remove_repeated_bytes` takes from every text:
    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, gone in _without(rows):
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(gone[:1].any())
            kept = np.frombuffer(text, dtype=np.uint8)[~gone]
            yield (doc_id, len(text), int(gone.sum()), int(spans),
                   hashlib.sha256(kept.tobytes()).hexdigest())

    return _cut(documents(docs, id_column, text_column), describe,
                "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Every text without the bytes of 200-byte strings that also start anywhere else,
    in the same document or another: ``doc_id, text``.

    All occurrences go, judged on the texts as they come; a character that is cut in
    two goes as a whole. Shorter texts stay as they are and null texts are empty. Rows
    without an id are left out; rows that repeat an id are one document, the least of
    theirs.
    """
    def keep(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, gone in _without(rows):
            kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
            yield doc_id, kept.decode("utf-8", "ignore")

    return _cut(documents(docs, id_column, text_column), keep, "doc_id long, text string")
