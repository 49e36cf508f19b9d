"""Jobs without reference SQL, checked against plain-Python versions or exact laws."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.support import spark_rows
from vigie.operators import posts as P
from vigie.plans import classify as PC
from vigie.plans import matches as PM
from vigie.plans import posts as PP
from vigie.plans import sheets as PS
from vigie.sources.tables import read_table


def clean(text):
    t = (text or "").lower()
    t = re.sub(r"http[^ \t\n\r\f\v]+", "", t)
    t = re.sub(r"@[A-Za-z0-9_]+", "", t).replace("#", "")
    t = re.sub(r"[^a-z \t\n\r\f\v]", "", t)
    return re.sub(r"[ \t\n\r\f\v]+", " ", t).strip()


def tokens_of(text, stop):
    return [w for w in re.split(r"\W+", clean(text)) if w and w not in stop]


def test_tokens_and_ngrams(spark, sf001):
    stop = set(P.english_stop_words())
    corpus = read_table(spark, sf001, "post_corpus").collect()
    want_tok = Counter((r["tweet_id"], tuple(tokens_of(r["text"], stop))) for r in corpus)
    got_tok = Counter((r["tweet_id"], tuple(r["tokens"])) for r in PC.tokenize_posts(spark, sf001).collect())
    assert got_tok == want_tok

    def grams(ts, n):
        return tuple(" ".join(ts[i:i + n]) for i in range(len(ts) - n + 1))

    want_ng = Counter((r["tweet_id"], grams(tokens_of(r["text"], stop), 2), grams(tokens_of(r["text"], stop), 3))
                      for r in corpus)
    got_ng = Counter((r["tweet_id"], tuple(r["bigrams"]), tuple(r["trigrams"])) for r in PC.post_ngrams(spark, sf001).collect())
    assert got_ng == want_ng


def test_tfidf_weights(spark, sf001):
    stop = set(P.english_stop_words())
    train_ids = Counter(r["tweet_id"] for r in PC.split_train_test(spark, sf001).collect() if r["part"] == "train")
    split = PC._split(spark, sf001).filter(F.col("part") == "train").collect()
    assert sum(train_ids.values()) == len(split)
    docs = []
    for r in split:
        t = tokens_of(r["text"], stop)
        docs.append((r["tweet_id"], {"unigram": Counter(t), "bigram": Counter(" ".join(t[i:i + 2]) for i in range(len(t) - 1)),
                                     "trigram": Counter(" ".join(t[i:i + 3]) for i in range(len(t) - 2))}))
    n = len(docs)
    vocab = {(r["block"], r["term"]): r["df"] for r in PC.fit_vocabularies(spark, sf001).collect()}
    df_count = Counter((b, term) for _, blocks in docs for b, c in blocks.items() for term in c)
    assert all(df_count[k] == v and v >= 3 for k, v in vocab.items())
    want = Counter()
    for tid, blocks in docs:
        for b, c in blocks.items():
            for term, tf in c.items():
                if (b, term) in vocab:
                    want[(tid, b, term, tf, round(tf * math.log((n + 1) / (vocab[(b, term)] + 1)), 9))] += 1
    got = Counter((r["tweet_id"], r["block"], r["term"], r["tf"], round(r["weight"], 9))
                  for r in PC.tfidf_weights(spark, sf001).collect())
    assert got == want


def inside(rings, x, y):
    crossings = 0
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            if (a["lat"] > y) != (b["lat"] > y) and x < (b["lng"] - a["lng"]) * (y - a["lat"]) / (b["lat"] - a["lat"]) + a["lng"]:
                crossings += 1
    return crossings % 2 == 1


def test_area_by_point_matches_python(spark, sf001):
    feats = sorted(read_table(spark, sf001, "boundaries").collect(), key=lambda r: r["feature_order"])
    want = {}
    for p in read_table(spark, sf001, "geocodes").collect():
        if p["lat"] is None or p["lng"] is None:
            continue
        hit = next((f for f in feats if inside(f["rings"], p["lng"], p["lat"])), None)
        want[p["address_key"]] = (hit["code"], hit["feature_order"]) if hit else (None, None)
    got = {r["address_key"]: (r["code"], r["feature_order"]) for r in PM.area_by_point(spark, sf001).collect()}
    assert got == want


def test_area_reports_are_consistent(spark, sf001):
    facts = PM.build_match_facts(spark, sf001).count()
    coverage = {r["level"]: r for r in PM.area_coverage(spark, sf001).collect()}
    assert set(coverage) == {"department", "region"}
    for r in coverage.values():
        assert r["resolved_matches"] + r["unresolved_matches"] == facts
    stats = PM.area_stats(spark, sf001).collect()
    for level in ("department", "region"):
        assert sum(r["matches"] for r in stats if r["level"] == level) == coverage[level]["resolved_matches"]
        ranks = sorted(r["rank"] for r in stats if r["level"] == level)
        assert ranks == list(range(1, len(ranks) + 1))
    classes = PM.area_classes(spark, sf001).collect()
    assert all(1 <= r["class"] <= 5 for r in classes)
    resolved = PM.resolve_venue_areas(spark, sf001).collect()
    for r in resolved:
        assert (r["method"] is None) == (r["department_code"] is None)
    anomalies = PM.location_anomalies(spark, sf001).collect()
    assert [r["position"] for r in anomalies] == list(range(1, len(anomalies) + 1))
    assert coverage["department"]["anomalies"] == len(anomalies)
    insights = PM.match_insights(spark, sf001).collect()
    assert len(insights) == 9


def test_top_clubs_per_area_counts(spark, sf001):
    rows = PM.top_clubs_per_area(spark, sf001).collect()
    stats = {(r["level"], r["area_code"]): r["clubs"] for r in PM.area_stats(spark, sf001).collect()}
    for key, clubs in stats.items():
        mine = [r for r in rows if (r["level"], r["area_code"]) == key]
        assert len(mine) == min(6, clubs)
        assert all(r["more_clubs"] == max(clubs - 6, 0) for r in mine)


def test_csv_round_trips(spark, sf001):
    table = read_table(spark, sf001, "match_table").fillna("")
    assert spark_rows(PS.match_table_csv_roundtrip(spark, sf001)) == spark_rows(table)
    assert spark_rows(PS.sheet_to_match_table(spark, sf001)) == spark_rows(PS.spread_officials(spark, sf001))


def test_samples_are_existing_rows_and_seeded(spark, sf001):
    corpus = Counter((r["sentiment"], r["tweet_id"], r["user"], (r["text"] or "")[:100] if r["text"] is not None else None)
                     for r in read_table(spark, sf001, "post_corpus").collect())
    picks = [tuple(r) for r in PP.sample_posts_by_class(spark, sf001).collect()]
    per_class = Counter(p[0] for p in picks)
    class_sizes = Counter()
    for key, n in corpus.items():
        class_sizes[key[0]] += n
    assert per_class == {c: min(5, n) for c, n in class_sizes.items()}
    assert not (Counter(picks) - corpus)
    assert Counter(picks) == Counter(tuple(r) for r in PP.sample_posts_by_class(spark, sf001).collect())


def test_facets_order(spark, sf001):
    rows = PM.facet_values(spark, sf001).collect()
    seasons = [r["value"] for r in sorted(rows, key=lambda r: r["position"]) if r["facet"] == "season"]
    known = [s for s in seasons if s != "Inconnue"]
    assert known == sorted(known, reverse=True)
    assert "Inconnue" not in seasons or seasons[-1] == "Inconnue"
    tags = [r["value"] for r in sorted(rows, key=lambda r: r["position"]) if r["facet"] == "tag"]
    assert tags == sorted(tags, key=lambda t: t.encode("utf-8"))


def test_dashboard_reports_equal_their_jobs(spark, sf001):
    index = {r["report"]: r for r in PM.referee_dashboard(spark, sf001).collect()}
    assert len(index) == 22
    for name in ("match_kpis", "weekday_profile", "competition_stats", "club_stats", "area_stats", "location_anomalies"):
        stored = spark.read.parquet(index[name]["path"])
        assert spark_rows(stored) == spark_rows(getattr(PM, name)(spark, sf001))
        assert index[name]["rows"] == stored.count()


def test_match_insights_follow_their_reports(spark, sf001):
    got = {r["insight"]: (r["label"], r["value"]) for r in PM.match_insights(spark, sf001).collect()}
    comp = min(PM.competition_stats(spark, sf001).collect(), key=lambda r: r["rank"])
    assert got["top_competition"] == (comp["competition"], float(comp["matches"]))
    months = [r for r in PM.activity_by_period(spark, sf001).collect() if r["grain"] == "month"]
    best = min(months, key=lambda r: (-r["matches"], r["period_key"]))
    assert got["busiest_period"] == (best["period_key"], float(best["matches"]))
    kpis = PM.match_kpis(spark, sf001).collect()[0]
    assert got["total_km"] == (None, float(kpis["total_km"])) and got["total_fee"] == (None, float(kpis["total_fee"]))
    assert got["mean_km"][1] == kpis["mean_km"]
    far = [r for r in PM.extreme_matches(spark, sf001).collect() if r["kind"] == "farthest"][0]
    assert got["longest_trip"] == (far["numero_rencontre"], float(far["km"]))
    clubs = [r for r in PM.club_stats(spark, sf001).collect() if r["total_km"] > 0]
    top = min(clubs, key=lambda r: (-r["total_km"], -r["matches"], r["host_group"]))
    assert got["top_club_by_km"] == (top["host_group"], float(top["total_km"]))
    assert got["anomalies"] == (None, float(PM.location_anomalies(spark, sf001).count()))
    days = PM.weekday_profile(spark, sf001).collect()
    peak = min(days, key=lambda r: (-r["matches"], r["weekday"]))
    assert got["peak_weekday"] == (str(peak["weekday"]), float(peak["matches"]))


def test_sentiment_report_sections_equal_their_jobs(spark, sf001):
    report = PP.sentiment_report(spark, sf001)
    kpis = {r["measure"]: r["value"] for r in report.filter("section = 'post_kpis'").collect()}
    row = PP.post_kpis(spark, sf001).collect()[0]
    for m in ("total", "positives", "negatives", "distinct_users", "distinct_hashtags", "distinct_mentions", "alert_minutes"):
        assert kpis[m] == float(row[m])
    tags = {(r["key"], r["measure"]): r["value"] for r in report.filter("section = 'top_hashtags'").collect()}
    for r in PP.top_hashtags(spark, sf001).collect():
        assert tags[(r["hashtag"], "occurrences")] == float(r["occurrences"])
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert len(sections) == 13
    running = {(r["key"], r["measure"]): r["value"] for r in report.filter("section = 'cumulative_sentiment'").collect()}
    posts = PP.cumulative_sentiment(spark, sf001).collect()
    assert {str(r["seq"]) for r in posts} == {key for key, _ in running}
    assert all(running[(str(r["seq"]), "cum_positives")] == float(r["cum_positives"]) for r in posts)
