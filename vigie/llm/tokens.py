"""Token ids of whole texts, computed once per distinct word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vigie.llm import worker_memory

# White space in Unicode's sense.  Python's \s has four control characters more.
_SPACE = r"\t-\r \x85\xa0  -     　"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + "".join(map(chr, {*range(0xC0, 0x100)} - {0xD7, 0xF7}))
#: ASCII punctuation but the apostrophe, which tokenizers treat in ways of their own.
_STOPS = re.escape("!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")
#: A line feed before a plain word, a plain word, or anything else up to the next white space.
_PIECE = re.compile(f"\n(?=[{_LETTERS}])| ?[{_LETTERS}]++(?=[{_STOPS}{_SPACE}]|\\Z)|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_PLAIN = re.compile(f" ?[{_LETTERS}]+")


class WordEncoder(dict):
    """Encodes texts as little-endian 32-bit token ids.

    The tokenizers used here never join characters across the start of a run of
    white space, nor a letter with punctuation after it, nor a single line feed with
    a letter after it.  So a text's ids are those of its words, each taken with the
    white space before it.  Most words occur again and again, so the encoder is a
    dictionary of the recent ones' ids.  It has two generations of ``remembered``
    words: when the younger is full it replaces the older, and words still in use
    move back to it.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 200_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.spelling = {ord(c): self._spelled(c) for c in _LETTERS}
        self.spelling[ord(" ")] = self._spelled(" a").removesuffix(self._spelled("a"))
        self.remembered = remembered
        self.older: dict[str, bytes] = {}

    def _spelled(self, word: str) -> str:
        """How the tokenizer spells a word of letters for its model."""
        normal = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)[0][0]

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            if _PLAIN.fullmatch(piece):  # straight to the model, which takes a fifth of the time
                ids = [token.id for token in self.model.tokenize(piece.translate(self.spelling))]
            else:
                ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
            found = array("I", ids).tobytes()
        self[piece] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a text.  A null text counts as empty."""
        if len(self) > self.remembered:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, _PIECE.findall(text or "")))


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which goes on using it in its later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks keep the cores busy
    return worker_memory.keep(f"encoder {tokenizer_file}", lambda: WordEncoder(tokenizer_file))


def encoded_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, texts_at_once: int = 256
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each batch of rows with a ``text`` column, in small slices, with the ids of its texts."""
    encoder, end = word_encoder(tokenizer_file), array("I", [end_id]).tobytes()
    for batch in batches:
        for start in range(0, batch.num_rows, texts_at_once):
            part = batch.slice(start, texts_at_once)
            yield part, [encoder.encode(text) + end for text in part.column("text").to_pylist()]
        worker_memory.give_back()


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """The ids as one Arrow list of 32-bit integers per text."""
    offsets = np.cumsum([0, *[len(ids) // 4 for ids in encoded]], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))
