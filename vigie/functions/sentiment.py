"""The three sentiment scales, kept apart.

* raw ``sentiment``: 0 negative, 4 positive (2 and null are neutral or unknown)
* ``sentiment_score``: -1 / 0 / +1, neutral at 0
* ``label`` and predictions: 0.0 / 1.0
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_LABEL = "Positif"
NEGATIVE_LABEL = "Négatif"
UNKNOWN_LABEL = "Inconnu"


def sentiment_score(col: Column) -> Column:
    return F.when(col == 0, F.lit(-1)).when(col == 4, F.lit(1)).otherwise(F.lit(0)).cast("int")


def sentiment_label01(col: Column) -> Column:
    return F.when(col == 4, F.lit(1.0)).otherwise(F.lit(0.0)).cast("double")


def display_label(prediction: Column) -> Column:
    return (
        F.when(prediction == 1.0, F.lit(POSITIVE_LABEL))
        .when(prediction == 0.0, F.lit(NEGATIVE_LABEL))
        .otherwise(F.lit(UNKNOWN_LABEL))
    )


def is_positive(prediction: Column) -> Column:
    return F.coalesce(prediction == 1.0, F.lit(False))


def is_negative(prediction: Column) -> Column:
    return F.coalesce(prediction == 0.0, F.lit(False))
