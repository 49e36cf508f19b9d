"""Influence in the network of mentions, against a plain computation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from vigie.operators.influence import influence, mention_links
from vigie.plans import posts as PP
from vigie.sources.posts import scored_table


def plain_influence(rows: list[tuple[str | None, str | None]], rounds: int = 20) -> dict[str, tuple]:
    weights: Counter[tuple[str, str]] = Counter()
    accounts = set()
    for user, text in rows:
        if user is not None:
            accounts.add(user.lower())
            for target in re.findall(r"@(\w+)", (text or "").lower()):
                accounts.add(target)
                weights[user.lower(), target] += 1
    links = {pair: w for pair, w in weights.items() if pair[0] != pair[1]}
    total: Counter[str] = Counter()
    for (source, _), w in links.items():
        total[source] += w
    n = len(accounts)
    score = dict.fromkeys(accounts, 1 / n) if n else {}
    for _ in range(rounds):
        received: defaultdict[str, float] = defaultdict(float)
        for (source, target), w in links.items():
            received[target] += score[source] * w / total[source]
        kept = sum(s for a, s in score.items() if not total[a])
        score = {a: 0.15 / n + 0.85 * (received[a] + kept / n) for a in accounts}
    return {
        a: (s, sum(w for (_, t), w in links.items() if t == a), sum(t == a for _, t in links)) for a, s in score.items()
    }


def check(found, want):
    found = {r.account: tuple(r)[1:] for r in found.collect()}
    assert {a: r[1:] for a, r in found.items()} == {a: r[1:] for a, r in want.items()}
    assert {a: r[0] for a, r in found.items()} == pytest.approx({a: r[0] for a, r in want.items()}, rel=1e-9)
    if found:
        assert sum(r[0] for r in found.values()) == pytest.approx(1)


def test_made_up_posts(spark):
    rows = [
        ("Ana", "@Ben and @BEN and @cleo"), ("ana", "me, @ana"), ("ben", "hi @cleo@ana"), ("dan", None), (None, "@ghost"),
        ("eve", "@nobody"), ("eve", "@nobody"), ("solo", "@solo"), ("", "@ben"),
    ]
    posts = spark.createDataFrame([(*r, "x") for r in rows], "user string, text string, source string")
    check(influence(mention_links(posts)), plain_influence(rows))
    check(influence(mention_links(posts.limit(0))), {})
    check(influence(mention_links(posts.where("user = 'dan'"))), plain_influence([("dan", None)]))


def test_scored_posts(spark, odd):
    rows = [(r.user, r.text) for r in scored_table(spark, odd).collect()]
    check(PP.mention_influence(spark, odd), plain_influence(rows))
