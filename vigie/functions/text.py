"""Text rules: post cleaning, hashtag and mention extraction, white space, accent folding."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it, spelled out so that the
# Java regex engine treats no-break and other Unicode spaces the same way.
UNICODE_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
# The ASCII white space of the post cleaner: space, tab, line breaks.
ASCII_SPACE = r"[ \t\n\r\f\x0B]"
ASCII_NON_SPACE = r"[^ \t\n\r\f\x0B]"

# Word characters for hashtags and mentions: the stream jobs use ASCII classes,
# the batch report uses Unicode letters, digits and underscore.
WORD_CHARS = {"ascii": "A-Za-z0-9_", "unicode": r"\p{L}\p{N}_"}


def squeeze(col: Column, space: str = UNICODE_SPACE) -> Column:
    """Collapse every run of white space to one space and trim the ends."""
    return F.regexp_replace(F.regexp_replace(col, f"{space}+", " "), r"^ | $", "")


def strip_space(col: Column, space: str = UNICODE_SPACE) -> Column:
    """Remove leading and trailing white space (any kind)."""
    return F.regexp_replace(col, f"^{space}+|{space}+$", "")


def clean_post_text(col: Column) -> Column:
    """The one cleaned text used for training, serving and word reports.

    Null becomes ''; lower-case; drop URLs (``http`` + non-space), mentions
    (``@`` + ASCII word characters) and ``#``; drop everything but a-z and white
    space (accented letters vanish rather than fold); squeeze; trim.
    """
    c = F.lower(F.coalesce(col, F.lit("")))
    c = F.regexp_replace(c, f"http{ASCII_NON_SPACE}+", "")
    c = F.regexp_replace(c, "@[A-Za-z0-9_]+", "")
    c = F.regexp_replace(c, "#", "")
    c = F.regexp_replace(c, r"[^a-z \t\n\r\f\x0B]", "")
    c = F.regexp_replace(c, f"{ASCII_SPACE}+", " ")
    return F.trim(c)


def entity_pattern(marker: str, rule: str) -> str:
    return f"{re.escape(marker)}([{WORD_CHARS[rule]}]+)"


def extract_entities(col: Column, marker: str, rule: str = "unicode") -> Column:
    """Array of the hashtags (``#``) or mentions (``@``) of a text, lower-cased, marker removed.

    No word boundary is needed before the marker, so ``a@b.fr`` yields ``b``.
    Null text gives an empty array.
    """
    return F.coalesce(
        F.regexp_extract_all(F.lower(col), F.lit(entity_pattern(marker, rule)), 1),
        F.array().cast("array<string>"),
    )


def _fold_table() -> tuple[str, str]:
    """Precomposed Latin letters and the ASCII letter they decompose to (é -> e)."""
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


FOLD_SOURCE, FOLD_TARGET = _fold_table()


def fold_accents(col: Column) -> Column:
    """Strip accents: fold precomposed letters and delete combining marks U+0300-U+036F."""
    return F.regexp_replace(F.translate(col, FOLD_SOURCE, FOLD_TARGET), r"[\u0300-\u036F]", "")


def normalize_name(col: Column) -> Column:
    """Lower-case, fold accents, every other symbol to a space, squeeze, trim."""
    c = fold_accents(F.lower(F.coalesce(col, F.lit(""))))
    return squeeze(F.regexp_replace(c, "[^a-z0-9 ]", " "))


def normalize_name_text(value: str) -> str:
    """The same rule for a parameter held on the driver (a subject's name)."""
    c = unicodedata.normalize("NFD", (value or "").lower())
    c = re.sub(r"[\u0300-\u036F]", "", c)
    c = re.sub("[^a-z0-9 ]", " ", c)
    return re.sub(r"\s+", " ", c).strip()


def subject_tokens(subject: str) -> list[str]:
    return [t for t in normalize_name_text(subject).split(" ") if t]


def contains_tokens(normalized: Column, tokens: list[str]) -> Column:
    """True when every token is a substring of an already normalized name."""
    if not tokens:
        return F.lit(False)
    cond = F.length(normalized) > 0
    for tok in tokens:
        cond = cond & normalized.contains(tok)
    return cond


def name_matches(col: Column, subject: str) -> Column:
    """True when every token of the subject is a substring of the normalized name.

    Callers that test many names should normalize them once in a projection of
    their own and use ``contains_tokens``: a Column reused in one expression is
    evaluated once per use.
    """
    return contains_tokens(normalize_name(col), subject_tokens(subject))


def referee_key(col: Column) -> Column:
    """Order-free identity of a person's name: normalized tokens sorted and joined."""
    norm = normalize_name(col)
    toks = F.array_sort(F.filter(F.split(norm, " "), lambda t: t != ""))
    return F.when(F.size(toks) > 0, F.array_join(toks, " "))


def split_list(col: Column, sep: str = ",") -> Column:
    """Split on a separator, trim each item, drop empty items; null gives []."""
    parts = F.split(F.coalesce(col, F.lit("")), re.escape(sep))
    trimmed = F.transform(parts, lambda p: strip_space(p))
    return F.filter(trimmed, lambda p: p != "")
