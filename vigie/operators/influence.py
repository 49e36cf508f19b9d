"""Influence of accounts in the network of who mentions whom: a weighted random walk with restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.functions.common import explode_rows
from vigie.functions.text import extract_entities
from vigie.session import fresh_dir
from vigie.sources.tables import stored


def mention_links(posts: DataFrame) -> DataFrame:
    """``source, target, weight``: how often each user mentions each account, oneself included.

    Names are lower-cased.  A user without mentions has one row with a null target, so
    every account of the network is there.
    """
    users = posts.where("user IS NOT NULL").select(F.lower("user").alias("source"), "text")
    mentions = explode_rows(users, ["source"], extract_entities(F.col("text"), "@", "unicode"), "target")
    alone = users.select("source", F.lit(None).cast("string").alias("target")).distinct()
    return mentions.unionByName(alone).groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def influence(links: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """``account, score, mentions_received, mentioned_by`` for every account that ``mention_links`` names.

    All scores start equal and sum to 1.  In each round an account passes ``damping`` of
    its score on along its links, in proportion to their weights, and accounts without
    links to others pass it to all; the rest of all scores is shared out equally.

    The links are dealt out by source once and kept so for all rounds.  A round then shuffles
    only scores and what accounts receive, summed before the shuffle.  Its result is stored.
    """
    spark = links.sparkSession
    links = stored(links, "influence/links")
    others = links.where("source <> target")  # also leaves out null targets
    totals = others.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = others.join(totals, "source").select("source", "target", (F.col("weight") / F.col("total")).alias("share"))
    shares = stored(shares, "influence/shares")
    accounts = links.select(F.explode(F.array("source", "target")).alias("account")).where("account IS NOT NULL").distinct()
    senders = totals.select(F.col("source").alias("account"), F.lit(True).alias("sends"))
    accounts = stored(accounts.join(senders, "account", "left").select("account", F.coalesce("sends", F.lit(False)).alias("sends")),
                      "influence/accounts")
    n = accounts.count()
    scores = accounts.withColumn("score", F.lit(1.0 / max(n, 1)))
    dealt = shares.repartition("source").persist()
    folder = fresh_dir(spark, "influence/scores")
    for number in range(rounds if n else 0):
        kept = scores.where(~F.col("sends")).agg(F.sum("score")).first()[0] or 0.0
        passed = dealt.join(scores, F.col("source") == F.col("account")).select(
            F.col("target").alias("account"), F.lit(False).alias("sends"), (F.col("score") * F.col("share")).alias("received")
        )
        everyone = scores.select("account", "sends", F.lit(0.0).alias("received"))
        summed = passed.unionByName(everyone).groupBy("account").agg(F.max("sends").alias("sends"), F.sum("received").alias("received"))
        score = (1 - damping) / n + damping * (F.col("received") + kept / n)
        # Two folders take turns: one is read while the other is written.
        summed.select("account", "sends", score.alias("score")).write.mode("overwrite").parquet(f"{folder}/{number % 2}")
        scores = spark.read.schema(scores.schema).parquet(f"{folder}/{number % 2}")
    dealt.unpersist()
    received = others.groupBy(F.col("target").alias("account")).agg(
        F.sum("weight").alias("mentions_received"), F.count(F.lit(1)).alias("mentioned_by")
    )
    return scores.join(received, "account", "left").select(
        "account", "score", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("mentions_received", "mentioned_by")]
    )
