"""Operators on small invented tables, with the values each rule must give."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from vigie.operators import classify as C
from vigie.operators import geo as G
from vigie.operators import post_report as PR
from vigie.operators import posts as P
from vigie.operators import sheets as SH
from vigie.streaming import indicators as I

TS = dt.datetime(2026, 3, 14, 10, 0, 0)


def responses(spark, outputs):
    rows = [(f"L{i}.pdf", TS + dt.timedelta(seconds=i), o) for i, o in enumerate(outputs)]
    return spark.createDataFrame(rows, "fichier_pdf string, received_at timestamp, _raw_model_output string")


def sheet(spark, rows):
    cols = ["DATE", " locaux ", "VISITEURS", "DIVISION", "INDEMNITE", "ARBITRES", "POSTE_ARBITRE", "LIEU", "KM"]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))


def test_conform_fails_without_required_column(spark):
    df = spark.createDataFrame([("x",)], "DATE string")
    try:
        SH.conform_sheet(df)
    except ValueError as err:
        assert "LOCAUX" in str(err)
    else:
        raise AssertionError("missing columns must fail")


def test_centroid_is_match_weighted(spark):
    venues = spark.createDataFrame([("A", "v1", 3, 46.0, 1.0), ("A", "v2", 1, 48.0, 3.0), ("B", "v3", 2, None, None)],
                                   "host_group string, address_key string, matches bigint, lat double, lng double")
    got = {r["host_group"]: (r["lat"], r["lng"]) for r in G.club_centroids(venues).collect()}
    assert got == {"A": (46.5, 1.5), "B": (None, None)}


def square(x0, y0, x1, y1):
    return [{"lng": x0, "lat": y0}, {"lng": x1, "lat": y0}, {"lng": x1, "lat": y1}, {"lng": x0, "lat": y1}, {"lng": x0, "lat": y0}]


def test_point_in_polygon_holes_edges_and_order(spark):
    # Feature 1 is a 4x4 square with a 2x2 hole; feature 2 covers the hole; feature 3 is concave (an L).
    l_shape = [{"lng": 10.0, "lat": 0.0}, {"lng": 13.0, "lat": 0.0}, {"lng": 13.0, "lat": 1.0}, {"lng": 11.0, "lat": 1.0},
               {"lng": 11.0, "lat": 3.0}, {"lng": 10.0, "lat": 3.0}, {"lng": 10.0, "lat": 0.0}]
    bounds = spark.createDataFrame(
        [(1, "01", "one", [square(0.0, 0.0, 4.0, 4.0), square(1.0, 1.0, 3.0, 3.0)]),
         (2, "02", "two", [square(1.0, 1.0, 3.0, 3.0)]),
         (3, "03", "three", [l_shape]),
         (4, "04", "four", [square(0.0, 0.0, 4.0, 4.0)])],
        "feature_order int, code string, name string, rings array<array<struct<lng double, lat double>>>")
    pts = spark.createDataFrame(
        [("in_ring", 0.5, 0.5), ("in_hole", 2.0, 2.0), ("left_edge", 0.0, 2.0), ("right_edge", 4.0, 2.0),
         ("concave_notch", 12.0, 2.0), ("concave_arm", 10.5, 2.5), ("nowhere", 50.0, 50.0), ("no_coords", None, None)],
        "address_key string, lng double, lat double")
    got = {r["address_key"]: r["code"] for r in G.area_by_point(pts, bounds).collect()}
    assert got == {"in_ring": "01", "in_hole": "02", "left_edge": "01", "right_edge": None,
                   "concave_notch": None, "concave_arm": "03", "nowhere": None}


def test_area_rank_uses_km_then_matches(spark):
    located = spark.createDataFrame(
        [("X", "x", "R", "r", "c1", None, None)] * 5 + [("Y", "y", "R", "r", "c2", Decimal("3"), None)],
        "department_code string, department_name string, region_code string, region_name string, host_group string,"
        " km decimal(18,4), fee decimal(18,4)")
    dep = {r["area_code"]: r for r in G.area_stats(located).filter("level = 'department'").collect()}
    assert dep["X"]["rank"] == 1 and dep["X"]["metric_name"] == "km" and dep["X"]["metric_value"] == 0.0


def test_alert_thresholds_are_strict(spark):
    scored = spark.createDataFrame([("t", "u", "x", TS, 1.0 if i < 7 else 0.0) for i in range(20)],
                                   "tweet_id string, user string, text string, event_time timestamp, predicted_sentiment double")
    assert PR.alert_minutes(PR.count_features(scored)).collect()[0]["alert"] is False
    for neg, alert in ((13, False), (14, True)):
        posts = spark.createDataFrame([(0 if i < neg else 4, TS + dt.timedelta(seconds=1)) for i in range(20)],
                                      "sentiment int, event_time timestamp")
        windows = I.sentiment_alerts(posts).collect()
        assert (len(windows) == 4) == alert


def test_word_frequencies_match_brute_force(spark, sf0001):
    from vigie.sources.posts import scored_table
    import re

    scored = scored_table(spark, sf0001)
    stop = set(P.english_stop_words())
    counts = {"all": Counter(), "positive": Counter(), "negative": Counter()}
    for r in scored.collect():
        t = (r["text"] or "").lower()
        t = re.sub(r"http[^ \t\n\r\f\v]+", "", t)
        t = re.sub(r"@[A-Za-z0-9_]+", "", t).replace("#", "")
        t = re.sub(r"[^a-z \t\n\r\f\v]", "", t)
        words = [w for w in re.sub(r"[ \t\n\r\f\v]+", " ", t).strip().split(" ") if w and w not in stop]
        groups = ["all"] + (["positive"] if r["predicted_sentiment"] == 1.0 else []) + (["negative"] if r["predicted_sentiment"] == 0.0 else [])
        for g in groups:
            counts[g].update(words)
    want = set()
    for g, k in (("all", 100), ("positive", 80), ("negative", 80)):
        top = sorted(counts[g].items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        want |= {(g, i + 1, w, n) for i, (w, n) in enumerate(top)}
    got = {tuple(r) for r in PR.word_frequencies(PR.count_features(scored)).collect()}
    assert got == want


def test_split_is_stable_under_repartitioning(spark, sf001):
    from vigie.sources.posts import corpus_table

    corpus = corpus_table(spark, sf001)
    a = Counter(tuple(r) for r in C.split_train_test(corpus).collect())
    b = Counter(tuple(r) for r in C.split_train_test(corpus.repartition(13)).collect())
    assert a == b
    share = sum(v for k, v in a.items() if k[-1] == "train") / sum(a.values())
    assert abs(share - 0.8) <= 0.01


def test_broadcast_guard_falls_back_beyond_its_bounds(spark):
    dims = spark.createDataFrame([(i, [[{"lng": 0.0, "lat": 0.0}] * 3]) for i in range(5)],
                                 "k int, rings array<array<struct<lng double, lat double>>>")
    weight = F.size(F.flatten(F.col("rings")))

    def broadcast_hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert broadcast_hinted(G.broadcast_if_small(dims, max_rows=10))
    assert not broadcast_hinted(G.broadcast_if_small(dims, max_rows=4))
    assert not broadcast_hinted(G.broadcast_if_small(dims, max_rows=10, weight=weight, max_weight=14))
    assert broadcast_hinted(G.broadcast_if_small(dims, max_rows=10, weight=weight, max_weight=15))


def test_vocabulary_cap_keeps_the_most_frequent_terms(spark):
    # Invented token lists: term frequencies 5, 4, 4, 4, 3 across documents.
    docs = [["a", "b", "c", "d", "e"]] * 3 + [["a", "b", "c", "d"]] + [["a"]]
    rows = spark.createDataFrame([(d, [], []) for d in docs], "tokens array<string>, bigrams array<string>, trigrams array<string>")
    full = {r["term"]: r["total_count"] for r in C.fit_vocabularies(C.document_terms(rows, []), min_df=3).collect()}
    assert full == {"a": 5, "b": 4, "c": 4, "d": 4, "e": 3}
    capped = C.fit_vocabularies(C.document_terms(rows, []), min_df=3, caps={"unigram": 3, "bigram": 10, "trigram": 10}).collect()
    assert sorted(r["term"] for r in capped) == ["a", "b", "c"]
    assert len(C.fit_vocabularies(C.document_terms(rows, []), min_df=3, caps={"unigram": 1, "bigram": 1, "trigram": 1}).collect()) == 1


def test_running_counts_split_a_hot_event_time(spark):
    # Invented scored rows: one event time holds most rows, so it fills several quantiles.
    hot = [(f"{i:04d}", "u", "t", TS, 1.0 if i % 3 else 0.0) for i in range(300)]
    cold = [(f"c{i}", "u", "t", TS + dt.timedelta(seconds=i + 1), 0.0 if i % 2 else 1.0) for i in range(40)]
    nulls = [(None, "u", "t", TS, 1.0), ("x", "u", "t", None, 1.0)]
    scored = spark.createDataFrame(hot + cold + nulls,
                                   "tweet_id string, user string, text string, event_time timestamp, predicted_sentiment double")
    got = [(r["seq"], r["tweet_id"], r["cum_positives"], r["cum_negatives"])
           for r in P.cumulative_sentiment(scored).orderBy("seq").collect()]
    ordered = sorted((r for r in hot + cold + nulls if r[3] is not None),
                     key=lambda r: (r[3], r[0] is not None, r[0] or "", r[4]))
    want, pos, neg = [], 0, 0
    for i, r in enumerate(ordered, 1):
        pos += r[4] == 1.0
        neg += r[4] == 0.0
        want.append((i, r[0], pos, neg))
    assert got == want


def test_training_iterates_on_features_without_a_description_of_every_term(spark, monkeypatch):
    rows = spark.createDataFrame([(float(i % 2), ["good day", "bad night"][i % 2]) for i in range(12)], "label double, clean_text string")
    seen, sized = [], C._sized_for_iterations
    monkeypatch.setattr(C, "_sized_for_iterations", lambda features, n: seen.append(features) or sized(features, n))
    model = C.train(rows)
    assert [f.schema["features"].metadata for f in seen] == [{}]
    assert [r.prediction == r.label for r in C.score(model, rows).collect()] == [True] * 12


def test_model_takes_the_most_frequent_terms_and_of_equal_ones_the_first(spark, monkeypatch):
    monkeypatch.setattr(C, "BLOCKS", (("unigram", "tokens", 6),))
    names = " ".join(f"term{i:03}" for i in reversed(range(200)))
    texts = [f"often {names} often"] * 3 + ["rare rare rare rare"] * 2
    rows = spark.createDataFrame([(float(i % 2), t) for i, t in enumerate(texts)], "label double, clean_text string")
    vocabulary = C.train(rows).stages[4].vocabulary
    assert vocabulary == ["often", *[f"term{i:03}" for i in range(5)]]
