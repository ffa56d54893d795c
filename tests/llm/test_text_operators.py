"""The text operators against brute-force versions, on small texts built here.

All texts are invented for the tests: random syllables, with planted copies, nulls,
blanks, repeated rows, long texts and extra columns.
"""

from __future__ import annotations

import array
import gc
import hashlib
import os
import random
import re
import weakref
import zlib

import pytest
from tokenizers import Tokenizer

from huella.llm import bpe, neardup, packing, suffixes, windows

SCHEMA = "doc_id long, text string, size int, first string, bucket string, label double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "é", "zu", "Ba"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(7)
    long = sentence(rng, 6000)
    passage = sentence(rng, 60)
    found = {1: None, 2: "", 3: " \n\t ", 4: "ka", 5: "ka", 6: "ka lo mi", 7: "KA lo mi",
             8: long, 9: long, 10: long.replace("ren", "tus", 40), 11: "lo " * 400,
             12: "x" * 1000, 13: passage, 14: passage[:199], 15: passage[1:202]}
    for i in range(20, 50):
        found[i] = f"{sentence(rng, rng.randint(5, 90))} {passage[i:]} {sentence(rng, 40)}"
    base = sentence(rng, 200).split()
    for i in range(60, 100):
        copy = list(base)
        for _ in range(i % 9):
            copy[rng.randrange(200)] = sentence(rng, 1)
        found[i] = "\n".join(copy) if i % 5 == 0 else " ".join(copy)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, v, 1, "a", "b", 0.5) for k, v in texts.items()]
    rows += [rows[8], rows[20], (None, "no id", 1, "a", "b", 0.5)]  # repeated rows, no id
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_bytes(docs, texts, none):
    data = {k: (v or "").encode() for k, v in texts.items()}
    seen: dict[bytes, int] = {}
    for text in data.values():
        for i in range(len(text) - 199):
            seen[text[i:i + 200]] = seen.get(text[i:i + 200], 0) + 1
    want = set()
    for k, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want.add((k, len(text), sum(gone), spans, sha(kept)))
    assert {tuple(r) for r in suffixes.removal_digests(docs).collect()} == want
    left = {r["doc_id"]: r["text"] for r in suffixes.remove_repeated_bytes(docs).collect()}
    assert left[4] == "ka" and left[8] == "" and left[1] == ""
    assert suffixes.removal_digests(none).count() == 0


def test_repeated_windows(docs, texts, none):
    words = {k: WORD.findall(v or "") for k, v in texts.items()}
    first: dict[tuple, int] = {}
    for k in sorted(words):
        for i in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][i:i + 13]), k)
    want = set()
    for k, own in words.items():
        gone = [False] * len(own)
        for i in range(len(own) - 12):
            if first[tuple(own[i:i + 13])] < k:
                gone[i:i + 13] = [True] * 13
        want.add((k, len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g)))
    assert {tuple(r) for r in windows.remove_repeated_windows(docs).collect()} == want
    assert windows.remove_repeated_windows(none).count() == 0


def shingle_sets(texts):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for k, text in texts.items():
        own = WORD.findall((text or "").translate(lower))
        yield k, frozenset(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))
                           if own)


def test_near_duplicates(docs, texts, none):
    sets = dict(shingle_sets(texts))
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            same = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * same >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {tuple(r) for r in neardup.near_duplicates(docs).collect()}
    assert got == {(k, len(sets[k]), group[k]) for k in sets}
    assert neardup.near_duplicates(none).count() == 0


def test_registers_estimate_similarity():
    import numpy as np
    items = np.random.default_rng(3).integers(0, 2**63, 3000).astype(np.uint64)
    for same in (0, 1000, 1800, 2000):  # of 2,000 in each set
        a, b = items[:2000], items[2000 - same:4000 - same]
        estimate = neardup.estimated_similarity(neardup.registers(a), neardup.registers(b))
        assert abs(estimate - same / len(np.union1d(a, b))) < 0.15


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("capacity", [1024, 7])
def test_packing(spark, docs, texts, none, capacity):
    reference = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = packing.pack(packing.token_pieces(docs.filter("doc_id is not null"),
                                             tokenizer("byte_bpe_50k.json"), capacity, 2),
                        capacity).collect()
    assert len({(r["doc_id"], r["piece"]) for r in rows}) < len(rows)  # repeated rows stay
    pieces = {(r["doc_id"], r["start"]): r["ids"] for r in rows}
    for k, text in texts.items():
        own = sorted((start, ids) for (doc, start), ids in pieces.items() if doc == k)
        assert [i for _, ids in own for i in ids] == reference.encode(
            text or "", add_special_tokens=False).ids + [2]
        assert all(len(ids) == capacity for _, ids in own[1:])
    places: dict[int, list] = {}
    for r in rows:
        assert r["length"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(array.array("I", r["ids"]).tobytes())
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for used in places.values():
        end = 0
        for offset, length in sorted(used):
            assert offset == end
            end += length
        assert end <= capacity
    least = -(-sum(r["length"] for r in rows) // capacity)
    assert len(places) <= 1.25 * least + 1
    assert packing.pack(packing.token_pieces(none, tokenizer("byte_bpe_50k.json"), capacity, 2),
                        capacity).count() == 0


def test_best_fit_fills_gaps_exactly():
    placed = packing.best_fit_sweeps({6: 10, 4: 10, 5: 4, 1: 0}, 10)
    assert max(first + used for *_, first, used, _ in placed) == 12


ODD_TEXTS = ["", "ΣΑΣ İstanbul ﬁ Å", "don't WE'LL", "<|endoftext|>a<|startoftext|>", "a" * 3000,
             "é ² ½ Ⅷ 123", "日本語 テスト 😀😀", "\x00\x1f\x85 x", "abab" * 500]


def test_exact_encoding(spark, texts):
    path = tokenizer("word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    rng = random.Random(5)
    tokens = [t.removesuffix("</w>") for t in reference.get_vocab()]
    made = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)]
    every = [*ODD_TEXTS, *made, *texts.values()]
    df = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string")
    for r in bpe.encode_round_trip(df, path).collect():
        ids = reference.encode(every[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == " ".join(map(str, ids)) and r["n_tokens"] == len(ids)
        assert r["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_an_encoder_leaves_no_memory_behind():
    ids_of = packing.TextIds(Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).to_str())
    ids_of("ka lo mi")
    kept = weakref.ref(ids_of.parts)
    gc.disable()  # the collector may come late: a task's ids must go with its encoder
    try:
        del ids_of
        assert kept() is None
    finally:
        gc.enable()
