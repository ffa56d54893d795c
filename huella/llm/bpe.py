"""Exact byte-pair encoding by dynamic programming over the prefixes of a word.

Each prefix of a word has exactly one last token in its encoding: the vocabulary
entry that ends there and that merges leave apart from the last token of the
prefix before it. An automaton over the vocabulary finds the entries ending at
each place, a test of two neighbouring tokens picks the one, and following the
stored tokens back from the end of the word gives its ids.

The vocabulary is a ``tokenizers`` definition with word ends: text is brought to
NFC and lower case, white space is dropped, and each word's last symbol carries
the end mark. The definition's special tokens are found in the raw text first.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import regex
from pyspark.sql import DataFrame

from huella.llm.tables import map_tasks

#: Stands for the end-of-word mark inside the automaton; no symbol uses it.
_END = "\n"
#: Words whose encodings a task keeps at hand; others are encoded again.
CACHED_WORDS = 300_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PrefixEncoder(dict):
    """Maps a word to (number of tokens, ids as text, tokens as text); works as a cache."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        self.mark = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.tokens = {i: t for t, i in self.vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self.words = regex.compile(pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.symbols = str.maketrans({chr(b): c for b, c in byte_symbols().items()})
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.vocabulary[left], self.vocabulary[right]
            self.rank[pair] = rank
            whole = self.vocabulary[left + right]
            if whole not in self.parts:
                self.parts[whole], self.made[whole] = pair, rank
        self.endings = ahocorasick.Automaton()
        for token, number in self.vocabulary.items():
            if token in self.special or not self.whole(number):
                continue
            text = token.removesuffix(self.mark) + _END if token.endswith(self.mark) else token
            self.endings.add_word(text, (len(text), number))
        self.endings.make_automaton()
        self.apart = lru_cache(1 << 18)(self._apart)

    def whole(self, token: int) -> bool:
        """Whether the token's own text is encoded as that one token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return (self._apart(left, right, self.made[token])
                and self.whole(left) and self.whole(right))

    def _apart(self, left: int, right: int, limit: int | None = None) -> bool:
        """Whether no merge joins the two tokens across their border.

        Their own merges are undone, latest first; a merge across the border
        that comes before the one undone last would have happened instead. Of
        equal merges the one further left comes first.
        """
        limit = len(self.rank) if limit is None else limit
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            made_left, made_right = self.made.get(left, -1), self.made.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                limit, left = min(limit, made_left), self.parts[left][1]
            else:
                limit, right = min(limit, made_right + 1), self.parts[right][0]

    def ids(self, word: str) -> list[int]:
        """The tokens of one word."""
        text = word.encode("utf-8").decode("latin-1").translate(self.symbols) + _END
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        for end, (length, token) in self.endings.iter(text):
            end += 1
            if last[end] is None:
                before = end - length
                if before == 0 or (last[before] is not None
                                   and self.apart(last[before][1], token)):
                    last[end] = (before, token)
        out, place = [], len(text)
        while place:
            place, token = last[place]
            out.append(token)
        return out[::-1]

    def __missing__(self, word: str) -> tuple[int, str, str]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self.ids(word)
        found = len(ids), " ".join(map(str, ids)), " ".join(self.tokens[i] for i in ids)
        self[word] = found
        return found

    def encode(self, text: str) -> Iterator[tuple[int, str, str]]:
        """The encoded words and special tokens of a text, in order."""
        for part in self.specials.split(text) if "<" in text else (text,):
            if part in self.special:
                yield 1, str(self.special[part]), part
            else:
                # Lower case goes letter by letter: a final capital sigma is no exception.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                yield from map(self.__getitem__, self.words.findall(plain))


def encode_round_trip(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Token ids of every text, and the text they decode to.

    ``tokenizer`` is the path of the definition; the driver reads it and ships
    it to the tasks. Returns, for each row, ``doc_id``, ``n_tokens``, ``ids``
    (decimal, joined by one space) and ``decoded``. Null texts are empty and
    have no tokens; rows are handled one by one, so repeated ids stay repeated.
    """
    return _encoded(docs, tokenizer, id_column, text_column,
                    "doc_id long, n_tokens long, ids string, decoded string", lambda x: x)


def encoding_digests(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Like :func:`encode_round_trip`, with SHA-256 digests in place of the two texts."""
    return _encoded(docs, tokenizer, id_column, text_column,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                    lambda x: hashlib.sha256(x.encode("utf-8")).hexdigest())


def _encoded(docs, tokenizer, id_column, text_column, schema, shown) -> DataFrame:
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(rows):
        encoder = PrefixEncoder(definition.value)
        for doc_id, text in rows:
            words = list(encoder.encode(text or ""))
            counts, ids, tokens = zip(*words, strict=True) if words else ((), (), ())
            yield (doc_id, sum(counts), shown(" ".join(i for i in ids if i)),
                   shown(" ".join(t for t in tokens if t)))

    return map_tasks(docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text"),
                     encode, schema)
