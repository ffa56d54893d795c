"""Identifiers of words, phrases and windows of a text, computed with NumPy.

Texts are handled as UTF-8 bytes and words as the runs of bytes between
ASCII white space (space, tab, line feed, vertical tab, form feed, carriage
return). Every identifier is a 64-bit number that depends on the content
alone, so it is the same in every task and every run.
"""

from __future__ import annotations

import numpy as np

_SEEDED = np.random.Generator(np.random.PCG64(20240229))
#: A random number for each byte value.
BYTE_KEYS = _SEEDED.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = 1 << int(n).bit_length()
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))


def as_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; a null text has none."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last."""
    white = np.ones(len(data) + 2, dtype=bool)
    white[1:-1] = _WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1])
    return edges[0::2], edges[1::2]


def mix(ids: np.ndarray) -> np.ndarray:
    """Spread each identifier over all 64 bits."""
    ids = (ids ^ (ids >> _HALF)) * _SPREAD
    return ids ^ (ids >> _HALF)


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """An identifier for each word: a polynomial of its bytes, from prefix sums."""
    _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_KEYS[data] * _Powers.up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def join_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The identifier of each pair (first, second); order matters."""
    ids = first * _BASE + second
    return (ids ^ (ids >> _HALF)) * _SPREAD


def window_ids(ids: np.ndarray, length: int) -> np.ndarray:
    """The identifier of every ``length`` consecutive items, by doubling.

    A window of twice the length is the pair of the identifiers at its start
    and at its middle; the last step lets the two halves overlap.
    """
    if len(ids) < length:
        return ids[:0]
    size = 1
    while size < length:
        step = min(size, length - size)
        ids = join_ids(ids[:-step], ids[step:])
        size += step
    return ids


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def stretches(ids: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring windows that share their least gram.

    Each window of ``length`` items belongs to the bucket of the least identifier
    among its grams of ``gram`` items, so equal windows always share a bucket,
    wherever they occur. Returns, for each stretch, its bucket, an identifier of all
    it covers, its first window and its number of windows. A stretch ends where
    the gram is another one or the same one at another place.
    """
    windows, grams = window_ids(ids, length), window_ids(ids, gram)
    if not len(windows):
        return windows, windows, np.empty(0, np.int64), np.empty(0, np.int64)
    places = np.arange(len(grams), dtype=np.uint64)
    least = sliding_minimum(_rank(grams) | places, length - gram + 1) & _PLACE
    firsts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    sizes = np.diff(np.append(firsts, len(windows)))
    return grams[least[firsts]], content_ids(windows, firsts, sizes), firsts, sizes


_PLACE = np.uint64((1 << 31) - 1)


def _rank(grams: np.ndarray) -> np.ndarray:
    """The upper bits of each gram: equal ones are told apart by their place."""
    return grams & ~_PLACE


def least_gram(ids: np.ndarray, length: int, gram: int) -> int:
    """Where the least gram of the first window begins."""
    return int(np.argmin(_rank(window_ids(ids[:length], gram))))


def content_ids(windows: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """An identifier of what ``sizes`` windows from ``firsts`` on cover: as they are no
    more than a window is long, the first and the last of them cover it all."""
    ends = join_ids(windows[firsts], windows[firsts + sizes - 1])
    return join_ids(ends, sizes.astype(np.uint64))


def covered(starts: np.ndarray, sizes: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` items lie in a window of ``length`` that starts in one of the
    stretches of ``sizes`` windows from ``starts`` on."""
    change = np.zeros(total + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + sizes + length - 1, -1)
    return np.cumsum(change[:-1]) > 0
