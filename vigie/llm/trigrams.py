"""Trigrams that a regular expression's matches must contain, and an inverted index to look them up.

Trigrams are three bytes of UTF-8 with A-Z in lower case, so one index serves
patterns with and without case.
"""

from __future__ import annotations

from re import _constants as kind
from re import _parser as parser

import numpy as np
import pyarrow as pa

#: A query: any of these sets, each with trigrams that must all be there.
Query = frozenset[frozenset[bytes]]

#: More alternatives than this are not followed; the query then asks for less.
MOST_ALTERNATIVES = 64
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.int32)


def _of(text: str) -> set[bytes]:
    data = bytes(_FOLDED[list(text.encode())].astype(np.uint8)) if text else b""
    return {data[i : i + 3] for i in range(len(data) - 2)}


#: One way through a pattern: trigrams so far, and the literal text that it ends in.
Way = tuple[frozenset[bytes], str]


def _closed(way: Way) -> Way:
    """The way after something of unknown text."""
    return way[0] | _of(way[1]), ""


def _follow(items: list, ways: set[Way]) -> set[Way]:
    for op, value in items:
        if op is kind.LITERAL:
            ways = {(found, tail + chr(value)) for found, tail in ways}
        elif op is kind.SUBPATTERN:
            ways = _follow(value[-1], ways)
        elif op is kind.BRANCH:
            ways = set().union(*[_follow(branch, ways) for branch in value[1]])
        elif op in (kind.MAX_REPEAT, kind.MIN_REPEAT) and value[:2] == (0, 1):
            ways = ways | _follow(value[2], ways)
        elif op in (kind.MAX_REPEAT, kind.MIN_REPEAT) and value[0] > 0:
            ways = {_closed(way) for way in _follow(value[2], ways)}
        elif op is not kind.AT:
            ways = {_closed(way) for way in ways}
        if len(ways) > MOST_ALTERNATIVES:
            common = frozenset.intersection(*[_closed(way)[0] for way in ways])
            ways = {(common, "")}
    return ways


def required_trigrams(pattern: str) -> Query | None:
    """What a text must contain to match; None if some match needs no trigram, so that every text must be searched."""
    sets = {_closed(way)[0] for way in _follow(list(parser.parse(pattern)), {(frozenset(), "")})}
    return None if frozenset() in sets else frozenset(sets)


class TrigramIndex:
    """For each trigram that some query asks for, the numbers of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: set[bytes]):
        self.texts = len(texts)
        codes = np.array(sorted(int.from_bytes(t, "big") for t in trigrams), dtype=np.int32)
        asked = np.zeros(1 << 24, dtype=bool)
        asked[codes] = True
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        folded = _FOLDED[data]
        code = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
        at = np.flatnonzero(asked[code])
        text = np.searchsorted(offsets - offsets[0], at, side="right") - 1
        inside = at + 3 <= (offsets - offsets[0])[text + 1]
        pairs = np.unique((code[at[inside]].astype(np.int64) << 32) | text[inside])
        found, numbers = pairs >> 32, pairs & 0xFFFFFFFF
        bounds = np.searchsorted(found, codes), np.searchsorted(found, codes, side="right")
        self.postings = {int(c).to_bytes(3, "big"): numbers[a:b] for c, a, b in zip(codes, *bounds, strict=True)}

    def candidates(self, query: Query | None) -> np.ndarray:
        """Numbers of the texts that can match, ascending."""
        if query is None:
            return np.arange(self.texts)
        found = []
        for trigrams in query:
            first, *others = sorted((self.postings[t] for t in trigrams), key=len)
            for other in others:
                first = np.intersect1d(first, other, assume_unique=True)
            found.append(first)
        return np.unique(np.concatenate(found)).astype(np.int64)
