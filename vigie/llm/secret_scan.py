"""Finds credentials in texts with regular expressions, most of which only few texts have to be searched for.

Each task indexes its texts by the trigrams that the rules' matches must contain,
and runs a rule only on the texts that have them.  Rules without such trigrams,
like a long hexadecimal number, search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigie.llm.trigrams import TrigramIndex, required_trigrams

SPANS = "array<struct<kind: string, start: int, end: int>>"
#: Texts are indexed in blocks of about this many bytes.
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class SecretRule:
    """A match counts if ``group`` (0: the whole match) has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    SecretRule(
        "assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]+", 0, 32),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule("url_login", r"[a-z]+://[^\s/:@]+:[^\s/:@]+@"),
    SecretRule("bearer", r"(?i:bearer)\x20+([A-Za-z0-9+/_.=-]+)", 1, 20),
)


def find_spans(texts: pa.Array, rules: tuple[SecretRule, ...]) -> list[list[tuple[str, int, int]]]:
    """The spans of each text by start, then in the order of the rules."""
    queries = [required_trigrams(rule.pattern) for rule in rules]
    index = TrigramIndex(texts, {t for query in queries if query for trigrams in query for t in trigrams})
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    words = texts.to_pylist()
    for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        pattern = re.compile(rule.pattern, re.ASCII)
        for number in index.candidates(query):
            for match in pattern.finditer(words[number]):
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    found[number].append((match.start(), order, match.end()))
    return [[(rules[order].kind, start, end) for start, order, end in sorted(spans)] for spans in found]


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> Column:
    """All spans of a text, in code points with the end exclusive.  A null text has none."""

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        spans: list = []
        at_once = max(1, len(texts) * BLOCK_BYTES // max(texts.nbytes, 1))
        for start in range(0, len(texts), at_once):
            block = texts.slice(start, at_once).cast(pa.string())
            found = find_spans(block, rules)
            spans += [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in one] for one in found]
        return pa.array(spans, kind)

    return scan(F.coalesce(text, F.lit("")))
