"""Strict reading of JSON texts: complete values only, and the last of repeated keys."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vigie.functions.common import let

#: Spark's JSON reader takes 'single quotes', NaN and Infinity unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def starts_object(text: Column) -> Column:
    """Whether a text that holds a JSON value holds an object, rather than a string with one in it."""
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def json_value(text: Column) -> Column:
    """The value in compact form if the text is exactly one JSON value, else null.  A string comes without quotes.

    The reader stops at the end of the first value and would pass over what follows.
    The text is therefore read inside brackets and inside braces: whatever follows
    its first value can close one of them early, never both.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", STRICT)["v"]
    return F.when(F.size(items) == 1, member)


def json_object(text: Column) -> Column:
    """The object in compact form if the text is exactly one JSON object, else null."""
    return F.when(starts_object(text), json_value(text))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session's variant values keep the last of repeated keys.  By default Spark reads no such object."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _n_keys(compact: Column) -> Column:
    """How many keys a compact JSON text has: its colons outside of strings."""
    strings_without_escapes = F.regexp_replace(compact, r"\\.", "")
    return F.regexp_count(F.regexp_replace(strings_without_escapes, r'"[^"]*"', ""), F.lit(":"))


def last_of_repeated_keys(obj: Column) -> Column:
    """The compact JSON object with each key once and with its last value, at every depth.

    An object without repeated keys stays as it is; another comes with its keys sorted.
    The session must ``allow_repeated_keys``.
    """
    value = F.from_json(F.concat(F.lit('{"v":'), obj, F.lit("}")), "v variant", STRICT)["v"]
    return let(F.to_json(value), lambda once: F.when(_n_keys(once) < _n_keys(obj), once).otherwise(obj))
