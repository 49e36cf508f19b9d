"""Match dashboard jobs over the wide match table (and geography for location reports)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigie.operators import geo as G
from vigie.operators import items as IT
from vigie.operators import matches as M
from vigie.operators.insights import match_insights as build_insights
from vigie.session import fresh_dir
from vigie.sources.tables import read_table

SUBJECT = M.DEFAULT_SUBJECT


def wide_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_table")


def subject_facts(spark: SparkSession, folder: str, subject: str = SUBJECT) -> DataFrame:
    return M.build_match_facts(M.select_subject(wide_table(spark, folder), subject))


def select_subject_matches(spark: SparkSession, folder: str) -> DataFrame:
    return M.select_subject(wide_table(spark, folder), SUBJECT)


def canonical_venues(spark: SparkSession, folder: str) -> DataFrame:
    return M.canonical_venues(M.select_subject(wide_table(spark, folder), SUBJECT))


def build_match_facts(spark: SparkSession, folder: str) -> DataFrame:
    return subject_facts(spark, folder)


def filter_matches(spark: SparkSession, folder: str) -> DataFrame:
    facts = M.filter_matches(subject_facts(spark, folder), season="2024-2025")
    return facts.select("numero_rencontre", "match_date", "season", "competition", "host_group", "fee", "km")


def match_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return M.match_kpis(subject_facts(spark, folder))


def activity_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return M.activity_by_period(subject_facts(spark, folder))


def competition_stats(spark: SparkSession, folder: str) -> DataFrame:
    return M.competition_stats(subject_facts(spark, folder))


def competition_share(spark: SparkSession, folder: str) -> DataFrame:
    return M.competition_share(M.competition_stats(subject_facts(spark, folder)))


def top_competitions_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_competitions_by_distance(M.competition_stats(subject_facts(spark, folder)))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return M.weekday_profile(subject_facts(spark, folder))


def top_competitions_per_period(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_competitions_per_period(subject_facts(spark, folder))


def top_home_teams(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_home_teams(subject_facts(spark, folder))


def extreme_matches(spark: SparkSession, folder: str) -> DataFrame:
    return M.extreme_matches(subject_facts(spark, folder))


def recent_matches(spark: SparkSession, folder: str) -> DataFrame:
    return M.recent_matches(subject_facts(spark, folder))


def match_chronology(spark: SparkSession, folder: str) -> DataFrame:
    return M.match_chronology(subject_facts(spark, folder))


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    facts = subject_facts(spark, folder)
    items = read_table(spark, folder, "portfolio_items")
    return M.season_facet(facts).unionByName(M.competition_facet(facts)).unionByName(IT.tag_facet(items))


def referee_activity_all(spark: SparkSession, folder: str) -> DataFrame:
    return M.referee_activity_all(wide_table(spark, folder))


# --- clubs, venues and geography --------------------------------------------

def _geo_inputs(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "geocodes"),
        read_table(spark, folder, "boundaries"),
        read_table(spark, folder, "departments"),
    )


def _located(spark: SparkSession, folder: str, facts: DataFrame | None = None):
    # The facts feed several branches (venue keys, misses, the join back); checkpointing them
    # once avoids re-reading and re-matching the wide table in each branch.
    facts = facts if facts is not None else subject_facts(spark, folder).checkpoint()
    geocodes, boundaries, departments = _geo_inputs(spark, folder)
    resolved = G.resolve_areas(G.venue_keys(facts), geocodes, boundaries, departments)
    return facts, resolved, G.facts_with_areas(facts, resolved), geocodes


def club_stats(spark: SparkSession, folder: str) -> DataFrame:
    return G.club_stats(subject_facts(spark, folder), read_table(spark, folder, "geocodes"))


def top_clubs_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    return G.top_clubs_by_distance(club_stats(spark, folder))


def venue_stats(spark: SparkSession, folder: str) -> DataFrame:
    return G.venue_stats(subject_facts(spark, folder), read_table(spark, folder, "geocodes"))


def club_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return G.club_centroids(venue_stats(spark, folder))


def top_venues_per_club(spark: SparkSession, folder: str) -> DataFrame:
    return G.top_venues_per_club(venue_stats(spark, folder))


def attach_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    keys = G.venue_keys(subject_facts(spark, folder)).select("address_key")
    return G.attach_geocodes(keys, read_table(spark, folder, "geocodes"))


def area_by_postcode(spark: SparkSession, folder: str) -> DataFrame:
    venues = canonical_venues(spark, folder).filter(F.col("address_key") != "")
    return G.area_by_postcode(venues, read_table(spark, folder, "departments"))


def area_by_point(spark: SparkSession, folder: str) -> DataFrame:
    return G.area_by_point(read_table(spark, folder, "geocodes"), read_table(spark, folder, "boundaries"))


def resolve_venue_areas(spark: SparkSession, folder: str) -> DataFrame:
    return _located(spark, folder)[1]


def area_stats(spark: SparkSession, folder: str) -> DataFrame:
    return G.area_stats(_located(spark, folder)[2])


def area_classes(spark: SparkSession, folder: str) -> DataFrame:
    return G.area_classes(area_stats(spark, folder))


def top_clubs_per_area(spark: SparkSession, folder: str) -> DataFrame:
    return G.top_clubs_per_area(_located(spark, folder)[2])


def _anomalies(located: DataFrame, facts: DataFrame, geocodes: DataFrame) -> DataFrame:
    return G.location_anomalies(located, G.attach_geocodes(G.venue_keys(facts).select("address_key"), geocodes))


def location_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    facts, _, located, geocodes = _located(spark, folder)
    return _anomalies(located, facts, geocodes)


def area_coverage(spark: SparkSession, folder: str) -> DataFrame:
    facts, _, located, geocodes = _located(spark, folder)
    return G.area_coverage(located, G.area_stats(located), _anomalies(located, facts, geocodes))


def match_insights(spark: SparkSession, folder: str) -> DataFrame:
    facts, _, located, geocodes = _located(spark, folder)
    stats = M.competition_stats(facts)
    return build_insights(
        stats,
        M.activity_by_period(facts, ("month",)),
        M.match_kpis(facts),
        M.extreme_matches(facts),
        G.club_stats(facts, geocodes),
        _anomalies(located, facts, geocodes),
        M.weekday_profile(facts),
    )


def dashboard_tables(facts: DataFrame, geocodes: DataFrame, boundaries: DataFrame,
                     departments: DataFrame) -> dict[str, DataFrame]:
    """Every report of the match dashboard over one set of (optionally filtered) facts.

    The venue areas feed six reports, so they are resolved once and stored.
    """
    resolved = G.resolve_areas(G.venue_keys(facts), geocodes, boundaries, departments).checkpoint()
    located = G.facts_with_areas(facts, resolved)
    geocoded = G.attach_geocodes(G.venue_keys(facts).select("address_key"), geocodes)
    comp = M.competition_stats(facts)
    clubs = G.club_stats(facts, geocodes)
    venues = G.venue_stats(facts, geocodes)
    areas = G.area_stats(located)
    anomalies = G.location_anomalies(located, geocoded)
    periods = M.activity_by_period(facts)
    kpis = M.match_kpis(facts)
    extremes = M.extreme_matches(facts)
    weekdays = M.weekday_profile(facts)
    return {
        "match_kpis": kpis,
        "activity_by_period": periods,
        "competition_stats": comp,
        "competition_share": M.competition_share(comp),
        "top_competitions_by_distance": M.top_competitions_by_distance(comp),
        "top_competitions_per_period": M.top_competitions_per_period(facts),
        "weekday_profile": weekdays,
        "top_home_teams": M.top_home_teams(facts),
        "extreme_matches": extremes,
        "recent_matches": M.recent_matches(facts),
        "club_stats": clubs,
        "top_clubs_by_distance": G.top_clubs_by_distance(clubs),
        "venue_stats": venues,
        "club_centroids": G.club_centroids(venues),
        "top_venues_per_club": G.top_venues_per_club(venues),
        "resolve_venue_areas": resolved,
        "area_stats": areas,
        "area_classes": G.area_classes(areas),
        "area_coverage": G.area_coverage(located, areas, anomalies),
        "top_clubs_per_area": G.top_clubs_per_area(located),
        "location_anomalies": anomalies,
        "match_insights": build_insights(comp, periods, kpis, extremes, clubs, anomalies, weekdays),
    }


def referee_dashboard(spark: SparkSession, folder: str, season: str | None = None,
                      competition: str | None = None, workers: int = 4) -> DataFrame:
    """The dashboard job: select, type and filter the subject's matches, write every report.

    The facts are checkpointed once and shared by all reports.  Returns one row
    per written report: its name, row count and folder.
    """
    facts = M.filter_matches(subject_facts(spark, folder), season, competition).checkpoint()
    geocodes, boundaries, departments = _geo_inputs(spark, folder)
    out = fresh_dir(spark, "referee_dashboard")

    def write(item: tuple[str, DataFrame]) -> tuple[str, int, str]:
        name, table = item
        path = f"{out}/{name}"
        table.write.parquet(path)
        return name, spark.read.parquet(path).count(), path

    # The reports are independent jobs; submitting a few at a time keeps the executors busy.
    with ThreadPoolExecutor(max_workers=workers) as pool:
        index = list(pool.map(write, dashboard_tables(facts, geocodes, boundaries, departments).items()))
    return spark.createDataFrame(index, "report string, rows bigint, path string")
