"""Venue and club identity: address keys, cities, postal codes and club groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigie.functions.text import UNICODE_SPACE, squeeze, strip_space

# Ordered spelling fixes applied to venue addresses, first occurrence only and
# case-sensitive: a road-type typo, three spellings of GYMNASE, then three
# place-name corrections.  These values must match the dashboard's own list.
ADDRESS_FIXES = (
    ("Rute ", "Route "),
    ("GYMNAZNE", "GYMNASE"),
    ("GYMNAZIE", "GYMNASE"),
    ("GYMNASSE", "GYMNASE"),
    ("VOUQUEUIL-SOUS-BIARD", "VOUNEUIL-SOUS-BIARD"),
    ("VOUQUEUIL", "VOUNEUIL"),
    ("LOAURENT", "LAURENT"),
)

NO_CLUB = "Club non renseigne"
NO_COMPETITION = "Non renseignee"
BLANK = "-"

_NOT_WORD_BEFORE = "(?<![A-Za-z0-9_])"
_NOT_WORD_AFTER = "(?![A-Za-z0-9_])"


def _replace_first(col: Column, needle: str, repl: str) -> Column:
    # Everything up to the first occurrence is kept by a lazy, anchored prefix.
    quoted = "\\Q" + needle + "\\E"
    return F.regexp_replace(col, f"(?s)^(.*?){quoted}", "$1" + repl.replace("$", "\\$"))


def address_key(col: Column, fixes: tuple[tuple[str, str], ...] = ADDRESS_FIXES) -> Column:
    """Venue identity: phone notes in parentheses removed, typos fixed, squeezed, trailing ';,' dropped."""
    c = strip_space(F.coalesce(col, F.lit("")))
    c = F.regexp_replace(c, r"\([^)]*[tT][^)]*\)", "")
    for needle, repl in fixes:
        c = _replace_first(c, needle, repl)
    c = squeeze(c)
    return F.regexp_replace(c, "[;,]+$", "")


def city_from_key(key: Column) -> Column:
    """Letters, apostrophes, spaces and hyphens after a standalone 5-digit code, to the end."""
    pat = _NOT_WORD_BEFORE + r"[0-9]{5}" + UNICODE_SPACE + r"+([A-Za-z\u00C0-\u017F' -]+)\)?$"
    return squeeze(F.regexp_extract(key, pat, 1))


def postal_code(key: Column) -> Column:
    """The first standalone 5-digit group, or null."""
    pat = _NOT_WORD_BEFORE + "([0-9]{5})" + _NOT_WORD_AFTER
    found = F.regexp_extract(key, pat, 1)
    return F.when(found != "", found)


def clean_or(col: Column, default: str) -> Column:
    c = squeeze(F.coalesce(col, F.lit("")))
    return F.when(c == "", F.lit(default)).otherwise(c)


def club_group(host_club: Column) -> Column:
    """Merge a club's numbered teams: drop a trailing ' - <digits>', ' / ' becomes '/'."""
    c = squeeze(F.coalesce(host_club, F.lit("")))
    c = F.regexp_replace(c, UNICODE_SPACE + r"+-" + UNICODE_SPACE + r"+[0-9]+$", "")
    c = F.regexp_replace(c, UNICODE_SPACE + "+/" + UNICODE_SPACE + "+", "/")
    c = F.trim(c)
    return F.when(c == "", F.lit(NO_CLUB)).otherwise(c)


def department_from_postcode(code: Column) -> Column:
    """Department code candidate: Corsica's '20xxx' splits at 201; else the first two digits."""
    first3 = F.substring(code, 1, 3).try_cast("int")
    return (
        F.when(code.isNull(), F.lit(None).cast("string"))
        .when(code.startswith("20"), F.when(first3 <= 201, F.lit("2A")).otherwise(F.lit("2B")))
        .otherwise(F.substring(code, 1, 2))
    )
