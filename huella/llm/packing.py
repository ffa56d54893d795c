"""Packing tokenised documents into sequences of a fixed capacity by best fit.

Documents are cut into pieces, the pieces are range-sorted by length across the
cluster, and every piece gets its rank among those of its length. Matching then
works on the sorted order in bulk: one sweep for each length, longest first,
finds the smallest gaps that hold it (the successors of that length), gives them
out by rank, and puts the gaps that are left back in order for the next sweep.
There are no more lengths and gaps than tokens in a sequence, so a sweep handles
runs of equal pieces and equal gaps: what it decides stays small however many
documents there are, and the pieces pick their places up by a join.
"""

from __future__ import annotations

import array
import zlib
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterable

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from huella.llm.bpe import byte_symbols
from huella.llm.tables import map_tasks, stored

#: How byte-level BPE of this family splits a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words and space-separated parts whose ids a task keeps at hand.
CACHED = 500_000
_ID_BYTES = 4


class _Ids(dict):
    """Little-endian 32-bit ids of strings, encoded once each while they fit."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        self[text] = ids = self.encode(text)
        return ids


class TextIds:
    """Encodes whole texts as the tokenizer does, reusing the ids of repeated words.

    A text is taken apart at single spaces, where this kind of tokenizer always
    starts a new word. Texts with runs of white space, and parts that hold one of
    the tokenizer's special tokens, go to the tokenizer as they are.

    Nothing that it keeps refers back to it, so the ids at hand are freed with it at
    once: a worker process runs many tasks, and each has an encoder of its own.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        special = regex.compile("|".join(
            regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        symbols = str.maketrans({chr(b): c for b, c in byte_symbols().items()})
        pieces_of = tokenizer.model.tokenize

        def whole(text: str) -> bytes:
            return array.array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

        def word(text: str) -> bytes:
            text = text.encode("utf-8").decode("latin-1").translate(symbols)
            return array.array("I", [piece.id for piece in pieces_of(text)]).tobytes()

        words = _Ids(word)

        def part(text: str) -> bytes:
            if text.isalpha():
                return words[" " + text]
            if not text or text[0].isspace() or text[-1].isspace():
                raise ValueError("white space beside a space")
            if special.search(text):
                return whole(" " + text)
            return b"".join(map(words.__getitem__, WORDS.findall(" " + text)))

        self.whole, self.parts = whole, _Ids(part)

    def __call__(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self.whole(text)
        try:
            return self.whole(first) + b"".join(map(self.parts.__getitem__, rest))
        except ValueError:
            return self.whole(text)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """Every document's token ids and ``end_id``, cut into pieces of ``capacity``.

    Only documents longer than ``capacity`` are cut; their first piece is the
    short one. Null and empty texts are a piece that holds ``end_id`` alone. Rows
    are handled one by one, so repeated rows are packed as often as they occur.
    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array.array("I", [end_id]).tobytes()

    def cut(rows) -> Iterable[tuple]:
        ids_of = TextIds(definition.value)
        for doc_id, text in rows:
            ids = memoryview(ids_of(text or "") + end)
            n = len(ids) // _ID_BYTES
            edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
            for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                part = ids[start * _ID_BYTES:stop * _ID_BYTES]
                row = doc_id, piece, start, stop - start, zlib.crc32(part)
                yield (*row, np.frombuffer(part, dtype=np.int32)) if with_ids else row

    return map_tasks(docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text"),
                     cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
                     + ", ids array<int>" * with_ids)


def best_fit_sweeps(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Where the pieces of each length go: best fit, longest pieces first.

    ``counts`` has the number of pieces of each length. Returns rows (length,
    from_rank, to_rank, first_sequence, sequences, offset): the pieces of those
    ranks fill that run of sequences in turn, from ``offset`` on.
    """
    gaps: dict[int, deque[tuple[int, int]]] = defaultdict(deque)  # runs of sequences by gap
    order: list[int] = []  # gaps in use, ascending
    opened, placed = 0, []

    def release(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not gaps[gap]:
                insort(order, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            place = bisect_left(order, length)
            if place == len(order):
                number = -(-left // (capacity // length))
                release(capacity, opened, number)
                opened += number
                continue
            gap = order[place]
            first, number = gaps[gap].popleft()
            if not gaps[gap]:
                order.pop(place)
            each = gap // length
            used = min(number, -(-left // each))
            taken = min(left, used * each)
            placed.append((length, rank, rank + taken, first, used, capacity - gap))
            rank, left = rank + taken, left - taken
            release(gap, first + used, number - used)
            full, more = divmod(taken, used)
            release(gap - (full + 1) * length, first, more)
            release(gap - full * length, first + more, used - more)
    return placed


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (which has ``doc_id``,
    ``piece`` and ``length`` from 1 to ``capacity``), using few sequences.

    Pieces lie gapless from offset 0. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    ordered = stored(
        stored(pieces, "pieces").repartitionByRange("length", "doc_id", "piece")
        .sortWithinPartitions("length", "doc_id", "piece")
        .withColumn("place", F.monotonically_increasing_id()), "ranked-pieces")
    # The place holds the sorted partition in its upper bits: a length that spans
    # several partitions has one run in each, and any other just one.
    part = F.shiftright("place", 33).alias("part")
    runs = (ordered.groupBy("length", part).agg(F.min("place").alias("first"),
                                                F.count("*").alias("number"))
            .orderBy("length", "part").collect())
    counts: dict[int, int] = defaultdict(int)
    ranks = []
    for run in runs:
        ranks.append((run["length"], run["part"], counts[run["length"]] - run["first"]))
        counts[run["length"]] += run["number"]
    shifts = F.broadcast(spark.createDataFrame(ranks, "length long, part long, shift long"))
    ranked = (ordered.withColumn("part", part).join(shifts, ["length", "part"])
              .withColumn("rank", F.expr("place + shift")))
    places = F.broadcast(spark.createDataFrame(
        best_fit_sweeps(counts, capacity),
        "length long, from_rank long, to_rank long, first long, sequences long, base long"))
    return ranked.join(places, "length").filter("rank >= from_rank and rank < to_rank").select(
        *pieces.columns,
        F.expr("first + (rank - from_rank) % sequences").alias("sequence_id"),
        F.expr("base + (rank - from_rank) div sequences * length").alias("offset"))
