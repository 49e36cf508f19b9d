"""Hard negatives against brute force."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vigie.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, slot int, score string"


def brute_force(rows: list[tuple], k: int = 5) -> set[tuple]:
    usable = [
        (i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = set()
    for anchor, vector, label in (r for r in usable if r[0] % 10 == 0):
        scored = sorted(((-sum(map(lambda a, b: a * b, vector, v)), i, other) for i, v, other in usable if i != anchor))
        for minus, positive, _ in [s for s in scored if s[2] == label][:k]:
            fitting = [s for s in scored if s[2] != label and -80 * minus <= -100 * s[0] <= -100 * minus][:k]
            found |= {(anchor, positive, n + 1, i, -minus, -score) for n, (score, i, _) in enumerate(fitting)}
    return found


def made_up_vectors(n: int = 900) -> list[tuple]:
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.4) for _ in range(8)] for _ in range(6)]
    # Coarse components make many equal scores.
    rows = [(i, [round(c + rng.gauss(0, 0.15), 1) for c in centres[i % 6]], rng.randrange(4)) for i in range(n)]
    odd = [
        (n, None, 1), (n + 10, [0.5] * 8, None), (n + 11, [0.5, None] * 4, 1), (n + 20, [math.nan] * 8, 1), (n + 30, [math.inf] * 8, 2),
        (n + 40, [], 1), (n + 50, [0.5] * 3, 2), (n + 60, [300.0] * 8, 3), (None, [0.5] * 8, 1), (n + 70, [0.0] * 8, 2),
    ]
    return [(*row, 7, "clash") for row in rows + odd]


@pytest.mark.parametrize("anchors_at_once", [32_768, 60])
def test_equals_brute_force(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", anchors_at_once)
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    want = brute_force(rows)
    assert len(found) == len(set(found)) and len(want) > 1000
    per_anchor = defaultdict(set)
    for row in set(found) ^ want:
        per_anchor[row[0]].add(row)
    assert not per_anchor


def test_few_rows(spark):
    def mine(rows):
        return hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()

    assert mine([]) == []
    assert mine([(10, [1.0], 1, 0, ""), (11, [1.0], 2, 0, "")]) == []  # no positive
    same = [(10, [1.0], 1, 0, "")] * 2 + [(11, [1.0], 1, 0, ""), (12, [1.0], 2, 0, ""), (12, [1.0], 2, 0, "")]
    assert [tuple(r)[:4] for r in mine(same)] == [(10, 11, 1, 12), (10, 11, 2, 12)]  # repeated rows count each
