"""Referee activity: select a subject's matches from the wide table, type them, report on them.

The wide table has one row per match with up to five official slots
(``arbitre_N_nom``, fee, km ...).  Selection is a narrow filter (no shuffle);
the reports are hash aggregates with partial aggregation, and rankings end
with their key ascending so that ties are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigie.functions import dates as D
from vigie.functions.amounts import fact_amount
from vigie.functions.common import explode_rows
from vigie.functions.text import contains_tokens, normalize_name, referee_key, squeeze, subject_tokens
from vigie.functions.venues import (
    BLANK,
    NO_COMPETITION,
    address_key,
    city_from_key,
    club_group,
    postal_code,
)
from vigie.operators.common import top_k, top_k_per_group
from vigie.operators.ordering import running_totals

DEFAULT_SUBJECT = "Maëlis Vorandel"
SLOTS = 5
KM_TOTAL = "decimal(28,4)"


def _pct_half_up(part: Column, whole: Column) -> Column:
    """Whole-number percentage, rounded half up in exact decimal arithmetic; 0 when whole is 0."""
    exact = (part.cast("decimal(38,0)") * 100) / whole.cast("decimal(38,0)")
    return F.when(whole > 0, F.round(exact, 0).cast("int")).otherwise(F.lit(0))


def _sum0(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(KM_TOTAL)


def _mean0(total: str, known: str) -> Column:
    return F.when(F.col(known) > 0, F.col(total).cast("double") / F.col(known)).otherwise(F.lit(0.0))


def select_subject(wide: DataFrame, subject: str = DEFAULT_SUBJECT, slots: int = SLOTS) -> DataFrame:
    """Rows where some slot names the subject; the first such slot gives role, fee and km."""
    present = [i for i in range(1, slots + 1) if f"arbitre_{i}_nom" in wide.columns]
    tokens = subject_tokens(subject)
    normalized = wide.select("*", *[normalize_name(F.col(f"arbitre_{i}_nom")).alias(f"_n{i}") for i in present])
    role = F.coalesce(*[F.when(contains_tokens(F.col(f"_n{i}"), tokens), F.lit(i)) for i in present])

    def pick(field: str) -> Column:
        cols = [F.when(F.col("role") == i, F.col(f"arbitre_{i}_{field}")) for i in present
                if f"arbitre_{i}_{field}" in wide.columns]
        return F.coalesce(*cols) if cols else F.lit(None).cast("string")

    keep = ["numero_rencontre", "fichier_pdf", "date", "heure", "competition",
            "groupe_sportif_recevant", "groupe_sportif_visiteur", "adresse_salle"]
    matched = normalized.withColumn("role", role.cast("int")).filter(F.col("role").isNotNull())
    return matched.select(*keep, "role", pick("nom").alias("slot_name"),
                          pick("indemnite_eur").alias("fee_raw"), pick("km").alias("km_raw"))


def _clean_or(col: Column, default: str) -> Column:
    c = squeeze(F.coalesce(col, F.lit("")))
    return F.when(c == "", F.lit(default)).otherwise(c)


def canonical_venues(selected: DataFrame) -> DataFrame:
    """Distinct non-empty venues with their address key, city and postal code."""
    venues = selected.select(squeeze(F.coalesce(F.col("adresse_salle"), F.lit(""))).alias("venue")).filter(
        F.col("venue") != ""
    ).distinct()
    keyed = venues.select("venue", address_key(F.col("venue")).alias("address_key"))
    return keyed.select(
        "venue",
        "address_key",
        city_from_key(F.col("address_key")).alias("city"),
        postal_code(F.col("address_key")).alias("postal_code"),
    )


def build_match_facts(selected: DataFrame) -> DataFrame:
    """Type the subject's matches: dates, times, amounts, season, flags, host club and group."""
    cleaned = selected.select(
        "numero_rencontre", "date", "heure", "role", "fee_raw", "km_raw",
        _clean_or(F.col("competition"), NO_COMPETITION).alias("competition"),
        squeeze(F.coalesce(F.col("groupe_sportif_recevant"), F.lit(""))).alias("_home"),
        squeeze(F.coalesce(F.col("groupe_sportif_visiteur"), F.lit(""))).alias("_away"),
        _clean_or(F.col("adresse_salle"), BLANK).alias("venue"),
    )
    keyed = cleaned.select(
        "*",
        F.when(F.col("_home") != "", F.col("_home")).when(F.col("_away") != "", F.col("_away"))
        .otherwise(F.col("competition")).alias("host_club"),
        F.when(F.col("venue") == BLANK, F.lit("")).otherwise(address_key(F.col("venue"))).alias("address_key"),
        D.french_date(F.col("date")).alias("match_date"),
        fact_amount(F.col("fee_raw")).alias("fee"),
        fact_amount(F.col("km_raw")).alias("km"),
    )
    return keyed.select(
        "numero_rencontre",
        F.col("date").alias("date_raw"),
        "match_date",
        D.time_minutes(F.col("heure")).alias("time_minutes"),
        "competition",
        F.when(F.col("_home") == "", F.lit(BLANK)).otherwise(F.col("_home")).alias("home"),
        F.when(F.col("_away") == "", F.lit(BLANK)).otherwise(F.col("_away")).alias("away"),
        "host_club",
        club_group(F.col("host_club")).alias("host_group"),
        "venue",
        "address_key",
        F.when(F.col("address_key") == "", F.lit("")).otherwise(city_from_key(F.col("address_key"))).alias("city"),
        F.col("role").cast("int").alias("role"),
        D.season(F.col("match_date")).alias("season"),
        "fee", F.col("fee").isNotNull().alias("fee_known"),
        "km", F.col("km").isNotNull().alias("km_known"),
    )


def filter_matches(facts: DataFrame, season: str | None = None, competition: str | None = None) -> DataFrame:
    """Optional exact filters on season and competition, joined by AND."""
    out = facts
    if season is not None:
        out = out.filter(F.col("season") == season)
    if competition is not None:
        out = out.filter(F.col("competition") == competition)
    return out


def match_kpis(facts: DataFrame) -> DataFrame:
    """One row (also for no matches): counts, totals, means, coverage and date range."""
    agg = facts.agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("km").alias("km_known"),
        _sum0("km").alias("total_km"),
        F.max("km").alias("max_km"),
        F.count("fee").alias("fee_known"),
        _sum0("fee").alias("total_fee"),
        F.countDistinct("competition").alias("competitions"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )
    return agg.select(
        "matches", "km_known", "total_km",
        F.when(F.col("km_known") > 0, F.col("total_km").cast("double") / F.col("km_known")).alias("mean_km"),
        "max_km", "fee_known", "total_fee",
        F.when(F.col("fee_known") > 0, F.col("total_fee").cast("double") / F.col("fee_known")).alias("mean_fee"),
        "competitions",
        _pct_half_up(F.col("km_known"), F.col("matches")).alias("km_coverage_percent"),
        _pct_half_up(F.col("fee_known"), F.col("matches")).alias("fee_coverage_percent"),
        "first_date", "last_date",
    )


GRAINS = ("month", "quarter", "year")


def activity_by_period(facts: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Matches, km and fees per period for each grain, in one shuffle."""
    periods = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), D.period_key(F.col("match_date"), g).alias("period_key"),
                 D.period_label(F.col("match_date"), g).alias("label"))
        for g in grains
    ]))
    return (
        facts.filter(F.col("match_date").isNotNull())
        .select(periods.alias("p"), "km", "fee")
        .groupBy("p.grain", "p.period_key", "p.label")
        .agg(F.count(F.lit(1)).alias("matches"), _sum0("km").alias("total_km"), _sum0("fee").alias("total_fee"))
    )


def competition_stats(facts: DataFrame) -> DataFrame:
    stats = facts.groupBy("competition").agg(
        F.count(F.lit(1)).alias("matches"),
        _sum0("km").alias("total_km"),
        F.count("km").alias("km_known"),
        _sum0("fee").alias("total_fee"),
        F.max("match_date").alias("last_date"),
    )
    order = Window.orderBy(F.desc("matches"), F.desc("total_km"), F.asc("competition"))
    return stats.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "competition", "matches", "total_km", "km_known",
        _mean0("total_km", "km_known").alias("mean_km"),
        "total_fee", "last_date",
    )


def competition_share(stats: DataFrame, k: int = 7, shown_members: int = 8) -> DataFrame:
    """The first k competitions and one 'Autres' row folding the rest, with whole-percent shares."""
    total = stats.select(F.sum("matches")).scalar()
    head = stats.filter(F.col("rank") <= k).select(
        F.col("rank").alias("position"), "competition", "matches", "total_km", "total_fee",
        F.array().cast("array<string>").alias("folded_members"), F.lit(0).alias("more_members"),
    )
    rest = stats.filter(F.col("rank") > k).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("matches").alias("matches"),
        F.sum("total_km").cast(KM_TOTAL).alias("total_km"),
        F.sum("total_fee").cast(KM_TOTAL).alias("total_fee"),
        # Only the first few folded names are kept, so the list is bounded.
        F.collect_list(F.when(F.col("rank") <= k + shown_members, F.struct("rank", "competition"))).alias("m"),
    ).filter(F.col("n") > 0)
    tail = rest.select(
        F.lit(k + 1).alias("position"), F.lit("Autres").alias("competition"),
        "matches", "total_km", "total_fee",
        F.transform(F.array_sort("m"), lambda s: s["competition"]).alias("folded_members"),
        F.greatest(F.col("n") - shown_members, F.lit(0)).cast("int").alias("more_members"),
    )
    both = head.unionByName(tail)
    return both.select(
        F.col("position").cast("int"), "competition", F.col("matches").cast("bigint"), "total_km", "total_fee",
        _pct_half_up(F.col("matches"), total).alias("share_percent"),
        "folded_members", F.col("more_members").cast("int"),
    )


def top_competitions_by_distance(stats: DataFrame, k: int = 10) -> DataFrame:
    eligible = stats.filter(F.col("total_km") > 0)
    ranked = top_k(eligible, [F.desc("total_km"), F.desc("matches"), F.asc("competition")], k)
    return ranked.select("rank", "competition", "total_km", "matches")


def weekday_profile(facts: DataFrame) -> DataFrame:
    """Matches and fees per weekday, Monday = 0, always seven rows."""
    spark = facts.sparkSession
    days = spark.range(7).select(F.col("id").cast("int").alias("weekday"))
    per_day = (
        facts.filter(F.col("match_date").isNotNull())
        .groupBy(D.weekday_monday0(F.col("match_date")).cast("int").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("matches"), _sum0("fee").alias("total_fee"))
    )
    return days.join(per_day, "weekday", "left").select(
        "weekday",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("total_fee", F.lit(0)).cast(KM_TOTAL).alias("total_fee"),
    )


def top_competitions_per_period(facts: DataFrame, grain: str = "month", k: int = 4) -> DataFrame:
    counts = (
        facts.filter(F.col("match_date").isNotNull())
        .groupBy(D.period_key(F.col("match_date"), grain).alias("period_key"), "competition")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    ranked = top_k_per_group(counts, ["period_key"], [F.desc("matches"), F.asc("competition")], k)
    return ranked.select("period_key", "rank", "competition", "matches")


def top_home_teams(facts: DataFrame, k: int = 10) -> DataFrame:
    teams = facts.groupBy("home").agg(F.count(F.lit(1)).alias("matches"), _sum0("fee").alias("total_fee"))
    ranked = top_k(teams, [F.desc("matches"), F.desc("total_fee"), F.asc("home")], k)
    return ranked.select("rank", "home", "matches", "total_fee")


def _chrono(prefix: list[Column] | None = None) -> Column:
    return F.struct(*(prefix or []), F.col("match_date"), F.col("time_minutes"), F.col("numero_rencontre"))


def extreme_matches(facts: DataFrame) -> DataFrame:
    """The latest dated match and the farthest match with known km (ties to the later one)."""
    shown = F.struct("numero_rencontre", "match_date", "competition", "host_club", "km", "fee")
    latest = facts.filter(F.col("match_date").isNotNull()).agg(
        F.max_by(shown, _chrono()).alias("m")
    ).select(F.lit("latest").alias("kind"), "m")
    farthest = facts.filter(F.col("km").isNotNull()).agg(
        F.max_by(shown, _chrono([F.col("km")])).alias("m")
    ).select(F.lit("farthest").alias("kind"), "m")
    return latest.unionByName(farthest).filter(F.col("m").isNotNull()).select("kind", "m.*")


def recent_matches(facts: DataFrame, k: int = 70) -> DataFrame:
    """Newest day first, undated last, times ascending within a day."""
    cols = ["numero_rencontre", "match_date", "time_minutes", "competition", "home", "away", "venue", "role",
            "fee", "km"]
    order = [F.desc_nulls_last("match_date"), F.asc_nulls_first("time_minutes"), F.asc("numero_rencontre")] + [
        F.asc(c) for c in cols[3:]
    ]
    ranked = top_k(facts.select(*cols), order, k, rank_col="position")
    return ranked.select("position", *cols)


def season_facet(facts: DataFrame) -> DataFrame:
    seasons = facts.select("season").filter(F.col("season") != "").distinct()
    order = Window.orderBy((F.col("season") == D.UNKNOWN_SEASON).asc(), F.desc("season"))
    return seasons.select(F.lit("season").alias("facet"), F.row_number().over(order).cast("int").alias("position"),
                          F.col("season").alias("value"))


def competition_facet(facts: DataFrame) -> DataFrame:
    comps = facts.select("competition").filter(F.col("competition") != "").distinct()
    order = Window.orderBy(F.collate(F.col("competition"), "fr"), F.col("competition"))
    return comps.select(F.lit("competition").alias("facet"), F.row_number().over(order).cast("int").alias("position"),
                        F.col("competition").alias("value"))


def _slot_array(wide: DataFrame, slots: int = SLOTS) -> Column:
    return F.array(*[
        F.struct(F.lit(i).alias("slot"), referee_key(F.col(f"arbitre_{i}_nom")).alias("key"),
                 F.col(f"arbitre_{i}_indemnite_eur").alias("fee_raw"), F.col(f"arbitre_{i}_km").alias("km_raw"))
        for i in range(1, slots + 1) if f"arbitre_{i}_nom" in wide.columns
    ])


def referee_activity_all(wide: DataFrame) -> DataFrame:
    """The subject report for every official at once, keyed by an order-free name key."""
    staged = wide.select(_slot_array(wide).alias("_slots"), "competition", "date")
    keys = F.transform(F.col("_slots"), lambda s: s["key"])
    # A person named in several slots of one row counts once, at the lowest slot.
    firsts = F.filter(F.col("_slots"),
                      lambda s, i: s["key"].isNotNull() & ~F.array_contains(F.slice(keys, 1, i), s["key"]))
    dated = staged.select(
        "_slots",
        _clean_or(F.col("competition"), NO_COMPETITION).alias("competition"),
        D.french_date(F.col("date")).alias("match_date"),
    )
    per_slot = explode_rows(dated, ["competition", "match_date"], firsts, "s").select(
        F.col("s.key").alias("referee_key"),
        fact_amount(F.col("s.fee_raw")).alias("fee"),
        fact_amount(F.col("s.km_raw")).alias("km"),
        "competition", "match_date",
    )
    return per_slot.groupBy("referee_key").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("km").alias("km_known"),
        _sum0("km").alias("total_km"),
        _sum0("fee").alias("total_fee"),
        F.countDistinct("competition").alias("competitions"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


CHRONOLOGY = ["match_date", "time_minutes", "numero_rencontre", "competition", "home", "away", "venue", "role", "fee", "km"]


def match_chronology(facts: DataFrame) -> DataFrame:
    """All matches with their position, oldest first; undated ones, and unknown times within a day, lead."""
    numbered = running_totals(facts, CHRONOLOGY, {"position": F.lit(1)}, "match_chronology")
    return numbered.select(F.col("position").cast("bigint"), *facts.columns)
