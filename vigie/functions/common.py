"""Expression helpers shared by the scalar rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    A Column object used twice in an expression is computed twice; binding it
    to a lambda variable of a one-element array computes it once per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def explode_rows(df: DataFrame, keep: list, array: Column, out: str, position: str | None = None) -> DataFrame:
    """One row per element of ``array`` (rows with an empty or null array give none).

    A plain ``explode`` makes Catalyst add ``size(array) > 0`` below the
    projection, which evaluates an expensive array expression twice; the outer
    form with a filter on the element position evaluates it once.
    """
    pos = position or "_pos"
    rows = df.select(*keep, F.posexplode_outer(array).alias(pos, out)).filter(F.col(pos).isNotNull())
    if position:
        return rows.withColumn(position, (F.col(position) + 1).cast("int"))
    return rows.drop(pos)
