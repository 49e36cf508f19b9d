"""Money and distance amounts written by people: '35,50 €', '12,5 km', '1 035,40'.

Only finite decimal notation is accepted; anything else (``NaN``, ``12 km`` where
units are not allowed, hex, exponents) is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigie.functions.common import let
from vigie.functions.text import UNICODE_SPACE, strip_space

DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
AMOUNT_TYPE = "decimal(18,4)"


def _first_replaced(col: Column, needle: str, repl: str) -> Column:
    # Anchored lazy prefix: only the first occurrence is replaced.
    return F.regexp_replace(col, f"^([^{needle}]*){needle}", f"$1{repl}")


def fact_amount(col: Column) -> Column:
    """Dashboard rule: delete white space, first ',' to '.', delete the first '€'."""
    c = F.regexp_replace(F.coalesce(col, F.lit("")), f"{UNICODE_SPACE}+", "")
    c = _first_replaced(c, ",", ".")
    c = _first_replaced(c, "€", "")
    return let(c, lambda v: F.when(v.rlike(DECIMAL_NUMBER), v.try_cast(AMOUNT_TYPE)))


def record_amount(col: Column) -> Column:
    """Extraction rule: trim; delete '€', 'km', 'KM' and spaces (also U+00A0, U+202F); ',' to '.'."""
    c = strip_space(col)
    c = F.regexp_replace(c, r"€|km|KM|[ \u00A0\u202F]", "")
    c = F.regexp_replace(c, ",", ".")
    return let(c, lambda v: F.when(v.rlike(DECIMAL_NUMBER), v.try_cast("double")))


def sheet_amount(col: Column) -> Column:
    """Sheet rule: commas to dots; a finite number written without a trailing '.0'; else ''."""
    c = F.regexp_replace(F.coalesce(col, F.lit("")), ",", ".")
    return plain_decimal_text(let(c, lambda v: F.when(v.rlike(DECIMAL_NUMBER), v)).try_cast("double"))


def plain_decimal_text(col: Column) -> Column:
    """A double written as plain decimal text ('' for null), for the wide string table."""
    as_dec = col.try_cast("decimal(38,10)").cast("string")
    return F.coalesce(F.regexp_replace(F.regexp_replace(as_dec, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ""), F.lit(""))
