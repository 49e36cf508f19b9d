"""French calendar rules: d/m/y dates with roll-over, H:MM times, seasons, periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_SEASON = "Inconnue"


def french_date(col: Column) -> Column:
    """``d/m/y`` with three non-zero unsigned integers; overflow rolls over.

    ``31/02/2024`` is 2024-03-02 and years below 100 mean 19xx.  Anything else is null.
    """
    pat = r"^(\d+)/(\d+)/(\d+)$"
    text = F.coalesce(col, F.lit(""))
    d = F.regexp_extract(text, pat, 1).try_cast("int")
    m = F.regexp_extract(text, pat, 2).try_cast("int")
    y = F.regexp_extract(text, pat, 3).try_cast("int")
    year = F.when(y < 100, y + 1900).otherwise(y)
    valid = text.rlike(pat) & (d > 0) & (m > 0) & (y > 0) & (year <= 9999) & (m <= 120000) & (d <= 3660000)
    built = F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), m - 1), d - 1)
    return F.when(valid, built)


def time_minutes(col: Column) -> Column:
    """``H:MM`` or ``HH:MM`` (hour <= 23, minute <= 59) as minutes since midnight, else null."""
    pat = r"^(\d{1,2}):(\d{2})$"
    t = F.trim(F.coalesce(col, F.lit("")))
    h = F.regexp_extract(t, pat, 1).cast("int")
    mi = F.regexp_extract(t, pat, 2).cast("int")
    return F.when(t.rlike(pat) & (h <= 23) & (mi <= 59), h * 60 + mi).cast("int")


def season(date_col: Column) -> Column:
    """Season starting on 1 August, ``2024-2025``; no date gives ``Inconnue``."""
    start = F.when(F.month(date_col) >= 8, F.year(date_col)).otherwise(F.year(date_col) - 1)
    return F.when(date_col.isNull(), F.lit(UNKNOWN_SEASON)).otherwise(
        F.concat(start.cast("string"), F.lit("-"), (start + 1).cast("string"))
    )


def period_key(date_col: Column, grain: str) -> Column:
    if grain == "month":
        return F.date_format(date_col, "yyyy-MM")
    if grain == "quarter":
        return F.concat(F.year(date_col).cast("string"), F.lit("-T"), F.quarter(date_col).cast("string"))
    if grain == "year":
        return F.year(date_col).cast("string")
    raise ValueError(f"unknown grain {grain!r}")


def period_label(date_col: Column, grain: str) -> Column:
    if grain == "quarter":
        return F.concat(F.lit("T"), F.quarter(date_col).cast("string"), F.lit(" "), F.year(date_col).cast("string"))
    return period_key(date_col, grain)


def weekday_monday0(date_col: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(date_col)
