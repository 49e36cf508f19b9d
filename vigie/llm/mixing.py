"""Mixes sources to target weights by a min-cost flow over membership patterns.

A document may belong to several sources.  Documents with the same set of sources
form a pattern, and the flow routes words from patterns to the sources' quotas.
A pattern's first copy costs nothing and each further copy costs more than the one
before, so nothing is repeated while unused words can do.  Within a pattern,
documents are then selected in a seeded order, long and short ones alike.  Only the last
few documents are chosen by size: those whose sizes add up best to what is left of the quota.

The plan is made on one row per pattern, and on one per pattern and size for the last
words; its size depends on the sources and on the sizes that occur, not on the documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigie.operators.common import broadcast_if_small
from vigie.operators.ordering import running_totals
from vigie.sources.tables import stored

Source = str | None
Pattern = tuple[Source, ...]

#: About so many documents of each pattern, the last ones, are chosen by their sizes.
LAST_DOCUMENTS = 4
#: The best choice of sizes is searched for up to so many words; long documents fill what is above.
FILLED_BY_SIZE = 1 << 18
#: The list of documents in the mix is broadcast up to this size (about 50 MB).
ROWS_TO_BROADCAST = 1_000_000


def source_order(source: Source) -> tuple[bool, str]:
    """Sources by code point, null last."""
    return source is None, source or ""


def share_out(sizes: dict[Source, int], weights: Sequence[float], total: float, most_copies: int) -> dict[Source, float]:
    """Split ``total`` words over the sources by weight.

    The weights repeat over the ordered sources.  No source gets more than
    ``most_copies`` times its size; what exceeds that is shared again among the others.
    """
    names = sorted(sizes, key=source_order)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[Source, float] = {}
    open_ = list(names)
    while open_:
        rest, all_weights = total - sum(targets.values()), sum(weight[n] for n in open_)
        over = [n for n in open_ if rest * weight[n] / all_weights > most_copies * sizes[n]]
        for n in over or open_:
            targets[n] = float(most_copies * sizes[n]) if over else rest * weight[n] / all_weights
        open_ = [n for n in open_ if n not in targets]
    return targets


def route(patterns: dict[Pattern, int], quotas: dict[Source, int], most_copies: int) -> dict[Pattern, int]:
    """Words to take from each pattern at least cost.

    Only copies cost something, and later ones more.  So the cheapest flow grows
    copy by copy: each round offers every pattern's words once more and sends them
    along augmenting paths, which may move earlier words to another source.
    """
    flow: dict[Pattern, dict[Source, int]] = {p: defaultdict(int) for p in patterns}
    left = dict(quotas)
    users = defaultdict(list)
    for p in patterns:
        for s in p:
            users[s].append(p)

    def path_from(start: Pattern) -> list[tuple[Pattern, Source]] | None:
        came: dict[Source, tuple[Pattern, Source | None, bool]] = {}
        queue = deque([(start, None, True)])
        while queue:
            pattern, previous, first = queue.popleft()
            for s in pattern:
                if s in came:
                    continue
                came[s] = (pattern, previous, first)
                if left[s]:
                    steps = []
                    while True:
                        pattern, previous, first = came[s]
                        steps.append((pattern, s))
                        if first:
                            return steps[::-1]
                        s = previous
                queue.extend((p, s, False) for p in users[s] if flow[p][s])
        return None

    for _ in range(most_copies):
        for pattern, words in patterns.items():
            while words and (steps := path_from(pattern)):
                moved = [flow[p][steps[i][1]] for i, (p, _) in enumerate(steps[1:])]
                amount = min(words, left[steps[-1][1]], *moved)
                for i, (p, s) in enumerate(steps):
                    flow[p][s] += amount
                    if i:
                        flow[p][steps[i - 1][1]] -= amount
                left[steps[-1][1]] -= amount
                words -= amount
    return {p: sum(by.values()) for p, by in flow.items()}


def spread(gap: int, counts: dict[int, int]) -> dict[int, int]:
    """How many documents of each size to take, so that every size gives about the same share of its documents.

    This continues the seeded order where a very long document did not fit and left a wide
    gap behind.  Documents that are long beside the gap are left out, and so are the gap's
    last words, about ``LAST_DOCUMENTS`` documents of mean length.
    """
    short = {size: count for size, count in counts.items() if size * LAST_DOCUMENTS <= gap}
    number, words = sum(short.values()), sum(size * count for size, count in short.items())
    taken: dict[int, int] = {}
    if not number or (aim := gap - LAST_DOCUMENTS * words / number) <= 0:
        return taken
    share, due = min(aim / words, 1), 0.5
    for size, count in short.items():
        due += share * count
        taken[size] = min(int(due), count, gap // size)
        due -= taken[size]
        gap -= taken[size] * size
    return taken


def fill(gap: int, counts: dict[int, int]) -> dict[int, int]:
    """How many documents of each size to take, so that they have ``gap`` words or as few less as possible.

    ``counts`` has the number of documents by size; sizes that come first are preferred.
    Of a gap far above ``FILLED_BY_SIZE``, long documents fill the part above it.
    """
    taken: dict[int, int] = defaultdict(int)
    for size in sorted(counts, reverse=True):
        if gap <= FILLED_BY_SIZE:
            break
        taken[size] = min(counts[size], (gap - FILLED_BY_SIZE) // size)
        gap -= taken[size] * size

    # Bit n of ``sums`` is set if some of the documents so far have n words together.
    sums, within, steps = 1, (1 << gap + 1) - 1, []
    left, together = {size: min(count - taken[size], gap // size) for size, count in counts.items()}, 1
    # One document of each size comes first, then two more, four more and so on.
    while any(left.values()) and not sums >> gap:
        for size in left:
            number = min(together, left[size])
            more = (sums | sums << number * size) & within
            if more != sums:
                steps.append((size, number, sums))
            sums, left[size] = more, left[size] - number
            if sums >> gap:
                break
        together *= 2
    total = sums.bit_length() - 1
    for size, number, before in reversed(steps):
        if not before >> total & 1:
            taken[size] += number
            total -= number * size
    return {size: number for size, number in taken.items() if number}


def _filled(left: DataFrame, quotas: dict[Pattern, int]) -> DataFrame:
    """The ``number`` of each document that fills what the seeded order leaves of its pattern's quota.

    ``left`` has the documents that are not selected yet, and how many words are ``ahead`` of each.
    """
    by_size = left.groupBy("sources", "size").agg(
        F.count(F.lit(1)).alias("count"), F.min("number").alias("first"), F.min("ahead").alias("ahead")
    )
    found = defaultdict(list)
    for r in by_size.collect():  # one row per pattern and size
        found[tuple(r.sources)].append(r)
    picks, before = [], 0
    for pattern in sorted(found, key=lambda p: [source_order(s) for s in p]):
        sizes = sorted(found[pattern], key=lambda r: r["first"])
        counts = {r["size"]: r["count"] for r in sizes}
        gap = quotas[pattern] - min(r.ahead for r in sizes)
        evenly = Counter(spread(gap, counts))
        gap -= sum(size * number for size, number in evenly.items())
        for size, number in (evenly + Counter(fill(gap, {n: c - evenly[n] for n, c in counts.items()}))).items():
            picks.append((list(pattern), size, len(picks), before + number))
            before += counts[size]
    schema = "sources array<string>, size long, pick long, last long"
    picked = left.join(F.broadcast(left.sparkSession.createDataFrame(picks, schema)), ["sources", "size"])
    # The first documents of each size are taken; ``last`` is the place of the last one.
    placed = running_totals(picked.select("pick", "number", "last"), ["pick", "number"], {"place": F.lit(1)}, "mixing/sizes")
    return placed.where("place <= last").select("number")


def mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_copies: int = 2,
    seed: int = 17,
    id_col: str = "doc_id",
) -> tuple[DataFrame, dict[Source, int], dict[Source, float]]:
    """How often the mix takes each document, with the sources' sizes and targets.

    ``sources`` is an array of the sources a document belongs to (null is a source of
    its own), ``size`` its number of words.  The mix has ``share`` times the words
    of all documents.  The rows are ``doc_id, sources, size, hash, copies``; ``hash`` is over the
    whole document.  The same input and seed select the same documents.
    """
    rows = docs.select(
        F.array_sort(F.array_distinct(sources)).alias("sources"), size.cast("long").alias("size"),
        F.col(id_col).alias("doc_id"), F.xxhash64(F.lit(seed), *docs.columns).alias("hash"),
    )
    rows = running_totals(rows, ["sources", "hash", "doc_id"], {"number": F.lit(1), "words": F.col("size")}, "mixing/order")
    rows = stored(rows, "mixing/rows")
    groups = rows.groupBy("sources").agg(
        F.sum("size").alias("size"), F.min(F.col("words") - F.col("size")).alias("first"), F.ceil(F.avg("size")).alias("mean")
    )
    groups = groups.collect()  # one row per pattern
    patterns = {tuple(g.sources): g.size for g in groups}
    sizes: dict[Source, int] = defaultdict(int)
    for pattern, words in patterns.items():
        for source in pattern:
            sizes[source] += words
    targets = share_out(sizes, weights, share * sum(patterns.values()), most_copies)
    taken = route(patterns, {s: round(t) for s, t in targets.items()}, most_copies)

    plan = []
    for g in groups:
        whole, rest = divmod(taken[tuple(g.sources)], g.size) if g.size else (1, 0)
        plan.append((g.sources, whole, rest, rest - LAST_DOCUMENTS * g.mean, g.first))
    schema = T.StructType([
        T.StructField("sources", T.ArrayType(T.StringType())), T.StructField("whole", T.LongType()),
        T.StructField("rest", T.LongType()), T.StructField("in_order", T.LongType()), T.StructField("first", T.LongType()),
    ])
    planned = rows.join(F.broadcast(rows.sparkSession.createDataFrame(plan, schema)), "sources")
    planned = planned.withColumn("ahead", F.col("words") - F.col("size") - F.col("first"))
    in_order = F.col("ahead") + F.col("size") <= F.col("in_order")
    left = planned.where(~in_order & (F.col("rest") > 0) & (F.col("size") > 0))
    filled = stored(_filled(left, {p: words % patterns[p] for p, words in taken.items() if patterns[p]}), "mixing/filled")
    filled = broadcast_if_small(filled.withColumn("fills", F.lit(1)), ROWS_TO_BROADCAST)
    chosen = planned.join(filled, "number", "left")
    copies = (F.col("whole") + (in_order | F.col("fills").isNotNull()).cast("long")).alias("copies")
    return chosen.select("doc_id", "sources", "size", "hash", copies), dict(sizes), targets


def mixed_documents(docs: DataFrame, sources: Column, size: Column, seed: int = 17, **options) -> DataFrame:
    """The mix itself: the documents, all columns as they were, each as often as it is taken.

    Rows that are equal in every column are taken equally often.
    """
    mixed, _, _ = mix(docs, sources, size, seed=seed, **options)
    copies = mixed.where("copies > 0").groupBy("hash").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(F.lit(seed), *docs.columns).alias("hash"))
    copies = broadcast_if_small(stored(copies, "mixing/copies"), ROWS_TO_BROADCAST)
    return rows.join(copies, "hash").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
