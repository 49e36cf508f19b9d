"""Where the subject's venues are: geocodes, departments, regions, and location reports.

Fixed dimensions (departments, boundaries) are broadcast only after their size
is checked; the point-in-polygon join is an equi-join on grid cells followed
by a bounding-box filter and the even-odd test, never a cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigie.functions.geometry import bounding_box, contains_point
from vigie.functions.venues import department_from_postcode, postal_code
from vigie.operators.common import broadcast_if_small, top_k, top_k_per_group
from vigie.operators.ordering import running_totals

KM_TOTAL = "decimal(28,4)"
LEVELS = ("department", "region")
MISSING_ADDRESS = "Adresse manquante dans le CSV"
NO_AREA = "Zone cartographique introuvable"
NOT_LOCATED = "Salle non localisée"




def _sum0(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(KM_TOTAL)


def venue_keys(facts: DataFrame) -> DataFrame:
    """Distinct non-empty venue keys with their postal code."""
    keys = facts.select("address_key").filter(F.col("address_key") != "").distinct()
    return keys.withColumn("postal_code", postal_code(F.col("address_key")))


def attach_geocodes(keys: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Exact (case- and space-sensitive) lookup; a miss gives null coordinates."""
    return keys.join(geocodes.select("address_key", "lat", "lng"), "address_key", "left").select(
        "address_key", "lat", "lng", (F.col("lat").isNotNull() & F.col("lng").isNotNull()).alias("geocoded")
    )


def area_by_postcode(venues: DataFrame, departments: DataFrame) -> DataFrame:
    """Department and region from a postal code; Corsica splits at 201; unknown codes give null."""
    cand = venues.select("address_key", "postal_code").dropDuplicates(["address_key"]).withColumn(
        "_cand", department_from_postcode(F.col("postal_code"))
    )
    dims = broadcast_if_small(departments)
    joined = cand.join(dims, cand["_cand"] == dims["department_code"], "left")
    return joined.select(
        "address_key", "postal_code", "department_code", "department_name", "region_code", "region_name"
    )


def boundary_cells(boundaries: DataFrame, cell: float = 1.0) -> DataFrame:
    """Each feature once per grid cell its bounding box touches."""
    boxed = boundaries.select("feature_order", "code", "rings", *bounding_box("rings"))
    return boxed.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("min_lng") / cell), F.floor(F.col("max_lng") / cell))).alias("cx"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("min_lat") / cell), F.floor(F.col("max_lat") / cell))).alias("cy"),
    )


def area_by_point(points: DataFrame, boundaries: DataFrame, cell: float = 1.0) -> DataFrame:
    """For each point, the containing feature with the smallest feature_order (null if none)."""
    pts = points.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "address_key", "lng", "lat",
        F.floor(F.col("lng") / cell).alias("cx"), F.floor(F.col("lat") / cell).alias("cy"),
    )
    cells = broadcast_if_small(boundary_cells(boundaries, cell), weight=F.size(F.flatten(F.col("rings"))))
    cand = pts.join(cells, ["cx", "cy"]).filter(
        F.col("lng").between(F.col("min_lng"), F.col("max_lng"))
        & F.col("lat").between(F.col("min_lat"), F.col("max_lat"))
    )
    inside = cand.filter(contains_point("rings", "lng", "lat"))
    best = inside.groupBy("address_key").agg(
        F.min_by("code", "feature_order").alias("code"), F.min("feature_order").alias("feature_order")
    )
    return pts.select("address_key").join(best, "address_key", "left").select(
        "address_key", "code", F.col("feature_order").cast("int")
    )


def resolve_areas(
    venues: DataFrame, geocodes: DataFrame, boundaries: DataFrame, departments: DataFrame
) -> DataFrame:
    """Per distinct venue key: postal code first, geocoded point only for the misses, else unresolved."""
    by_code = area_by_postcode(venues, departments)
    misses = by_code.filter(F.col("department_code").isNull()).select("address_key")
    located = attach_geocodes(misses, geocodes).filter("geocoded")
    by_point = area_by_point(located, boundaries).filter(F.col("code").isNotNull())
    dims = broadcast_if_small(departments)
    point_areas = by_point.join(dims, by_point["code"] == dims["department_code"], "left").select(
        "address_key", F.col("code").alias("p_code"), F.col("department_name").alias("p_name"),
        F.col("region_code").alias("p_region"), F.col("region_name").alias("p_region_name"),
    )
    both = by_code.join(point_areas, "address_key", "left")
    coded = F.col("department_code").isNotNull()
    pointed = F.col("p_code").isNotNull()
    return both.select(
        "address_key",
        F.when(coded, F.lit("postcode")).when(pointed, F.lit("point")).alias("method"),
        F.when(coded, F.col("department_code")).otherwise(F.col("p_code")).alias("department_code"),
        F.when(coded, F.col("department_name")).otherwise(F.col("p_name")).alias("department_name"),
        F.when(coded, F.col("region_code")).otherwise(F.col("p_region")).alias("region_code"),
        F.when(coded, F.col("region_name")).otherwise(F.col("p_region_name")).alias("region_name"),
    )


def facts_with_areas(facts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Facts with their venue's area; addressless or unresolved facts get null area columns.

    Facts without an address have no area to find.  They are joined under a key of
    their own each, which no venue has, so that they don't all meet in one task.
    """
    columns = ["department_code", "department_name", "region_code", "region_name"]
    venue = [F.col("address_key").alias("_venue"), F.lit(0).cast("bigint").alias("_spread")]
    areas = resolved.where("address_key <> ''").select(*venue, *columns)
    spread = F.when(F.col("address_key") != "", F.lit(0)).otherwise(F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns]))
    keyed = facts.withColumns({"_venue": F.col("address_key"), "_spread": spread.cast("bigint")})
    rest = [c for c in facts.columns if c != "address_key"]
    return keyed.join(areas, ["_venue", "_spread"], "left").select("address_key", *rest, *columns)


def _by_level(located: DataFrame) -> DataFrame:
    levels = F.explode(F.array(
        F.struct(F.lit("department").alias("level"), F.col("department_code").alias("area_code"),
                 F.col("department_name").alias("area_name")),
        F.struct(F.lit("region").alias("level"), F.col("region_code").alias("area_code"),
                 F.col("region_name").alias("area_name")),
    ))
    return located.select(levels.alias("a"), "host_group", "km", "fee").select("a.*", "host_group", "km", "fee").filter(
        F.col("area_code").isNotNull()
    )


def area_stats(located: DataFrame) -> DataFrame:
    """Per level and area: matches, km, fees, clubs; rank and the metric to report."""
    stats = _by_level(located).groupBy("level", "area_code").agg(
        F.first("area_name", ignorenulls=True).alias("area_name"),
        F.count(F.lit(1)).alias("matches"),
        _sum0("km").alias("total_km"),
        _sum0("fee").alias("total_fee"),
        F.countDistinct("host_group").alias("clubs"),
    )
    key = F.when(F.col("total_km") > 0, F.col("total_km").cast("double")).otherwise(F.col("matches").cast("double"))
    rank_w = Window.partitionBy("level").orderBy(key.desc(), F.desc("matches"), F.asc("area_code"))
    any_km = F.max((F.col("total_km") > 0).cast("int")).over(Window.partitionBy("level")) == 1
    return stats.select(
        "level", "area_code", "area_name", "matches", "total_km", "total_fee", "clubs",
        F.row_number().over(rank_w).cast("int").alias("rank"),
        F.when(any_km, F.lit("km")).otherwise(F.lit("matches")).alias("metric_name"),
        F.when(any_km, F.col("total_km").cast("double")).otherwise(F.col("matches").cast("double")).alias("metric_value"),
    )


def area_classes(stats: DataFrame, n: int = 5) -> DataFrame:
    """Equal-width class 1..n of the metric over 0..max of its level (max 0 reads as 1)."""
    top = F.max("metric_value").over(Window.partitionBy("level"))
    m = F.when(top > 0, top).otherwise(F.lit(1.0))
    cls = F.least(F.floor(F.col("metric_value") / m * n) + 1, F.lit(n)).cast("int")
    return stats.select("level", "area_code", "metric_value", cls.alias("class"))


def top_clubs_per_area(located: DataFrame, k: int = 6) -> DataFrame:
    clubs = _by_level(located).groupBy("level", "area_code", "host_group").agg(
        F.count(F.lit(1)).alias("matches"), _sum0("km").alias("total_km")
    )
    n_clubs = F.count(F.lit(1)).over(Window.partitionBy("level", "area_code"))
    counted = clubs.withColumn("_n", n_clubs)
    ranked = top_k_per_group(counted, ["level", "area_code"], [F.desc("total_km"), F.desc("matches"), F.asc("host_group")], k)
    return ranked.select(
        "level", "area_code", "rank", "host_group", "matches", "total_km",
        F.greatest(F.col("_n") - k, F.lit(0)).cast("int").alias("more_clubs"),
    )


def club_stats(facts: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Per club group: competition measures plus fee coverage, address gaps and geocoding gaps."""
    per_venue = facts.groupBy("host_group", "address_key").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("km").alias("km"),
        F.count("km").alias("km_known"),
        F.sum("fee").alias("fee"),
        F.count("fee").alias("fee_known"),
        F.max("match_date").alias("last_date"),
    )
    geo = geocodes.select(
        "address_key", (F.col("lat").isNotNull() & F.col("lng").isNotNull()).alias("_geo")
    )
    with_geo = per_venue.join(geo, "address_key", "left")
    has_key = F.col("address_key") != ""
    stats = with_geo.groupBy("host_group").agg(
        F.sum("matches").alias("matches"),
        _sum0("km").alias("total_km"),
        F.sum("km_known").alias("km_known"),
        _sum0("fee").alias("total_fee"),
        F.sum("fee_known").alias("fee_known"),
        F.max("last_date").alias("last_date"),
        F.coalesce(F.sum(F.when(~has_key, F.col("matches"))), F.lit(0)).alias("matches_without_address"),
        F.count_if(has_key).alias("venues"),
        F.count_if(has_key & ~F.coalesce(F.col("_geo"), F.lit(False))).alias("venues_without_geocode"),
    )
    return stats.select(
        "host_group",
        F.col("matches").cast("bigint"), "total_km", F.col("km_known").cast("bigint"),
        F.when(F.col("km_known") > 0, F.col("total_km").cast("double") / F.col("km_known")).otherwise(F.lit(0.0)).alias("mean_km"),
        "total_fee", F.col("fee_known").cast("bigint"), "last_date",
        F.col("matches_without_address").cast("bigint"), F.col("venues").cast("bigint"),
        F.col("venues_without_geocode").cast("bigint"),
    )


def top_clubs_by_distance(stats: DataFrame, k: int = 10) -> DataFrame:
    eligible = stats.filter(F.col("km_known") >= 1)
    ranked = top_k(eligible, [F.desc("total_km"), F.desc("matches"), F.asc("host_group")], k)
    return ranked.select("rank", "host_group", "total_km", "matches", "km_known")


def venue_stats(facts: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Per club and venue: measures, coordinates, and venue text and city of the earliest match."""
    chrono = F.struct("match_date", "time_minutes", "numero_rencontre")
    per = facts.filter(F.col("address_key") != "").groupBy("host_group", "address_key").agg(
        F.count(F.lit(1)).alias("matches"),
        _sum0("km").alias("total_km"),
        F.count("km").alias("km_known"),
        _sum0("fee").alias("total_fee"),
        F.min_by(F.struct("venue", "city"), chrono).alias("first"),
    )
    return per.join(geocodes.select("address_key", "lat", "lng"), "address_key", "left").select(
        "host_group", "address_key", "matches", "total_km", "km_known",
        F.when(F.col("km_known") > 0, F.col("total_km").cast("double") / F.col("km_known")).otherwise(F.lit(0.0)).alias("mean_km"),
        "total_fee", "lat", "lng", F.col("first.venue").alias("venue"), F.col("first.city").alias("city"),
    )


def club_centroids(venues: DataFrame) -> DataFrame:
    """Match-weighted mean position of each club's geocoded venues, 6 decimals; null without any."""
    geo = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    agg = venues.groupBy("host_group").agg(
        F.sum(F.when(geo, F.col("lat") * F.col("matches"))).alias("_slat"),
        F.sum(F.when(geo, F.col("lng") * F.col("matches"))).alias("_slng"),
        F.sum(F.when(geo, F.col("matches"))).alias("_n"),
    )
    return agg.select(
        "host_group",
        F.round(F.try_divide("_slat", "_n"), 6).alias("lat"),
        F.round(F.try_divide("_slng", "_n"), 6).alias("lng"),
    )


def top_venues_per_club(venues: DataFrame, k: int = 6) -> DataFrame:
    counted = venues.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("host_group")))
    ranked = top_k_per_group(counted, ["host_group"], [F.desc("total_km"), F.desc("matches"), F.asc("address_key")], k)
    return ranked.select(
        "host_group", "rank", "address_key", "matches", "total_km",
        F.greatest(F.col("_n") - k, F.lit(0)).cast("int").alias("more_venues"),
    )


def location_anomalies(located: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Clubs with addressless matches, and club venues that no area contains."""
    missing = located.filter(F.col("address_key") == "").groupBy("host_group").agg(
        F.count(F.lit(1)).alias("matches")
    ).select("host_group", F.lit(MISSING_ADDRESS).alias("kind"), F.lit("").alias("address_key"), "matches")
    unresolved = (
        located.filter((F.col("address_key") != "") & F.col("department_code").isNull())
        .groupBy("host_group", "address_key")
        .agg(F.count(F.lit(1)).alias("matches"))
        .join(geocoded.select("address_key", "geocoded"), "address_key", "left")
        .select(
            "host_group",
            F.when(F.coalesce(F.col("geocoded"), F.lit(False)), F.lit(NO_AREA)).otherwise(F.lit(NOT_LOCATED)).alias("kind"),
            "address_key", "matches",
        )
    )
    both = missing.unionByName(unresolved)
    order = ["host_group", "kind", "address_key"]
    numbered = running_totals(both, order, {"position": F.lit(1)}, "location_anomalies")
    return numbered.select(F.col("position").cast("int"), "host_group", "kind", "address_key", "matches")


def area_coverage(located: DataFrame, stats: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One row per level: resolved/unresolved matches, metric and max, top area, clubs, anomalies."""
    spark = located.sparkSession
    total = located.select(F.count(F.lit(1))).scalar()
    host_clubs = located.select(F.countDistinct("host_group")).scalar()
    n_anomalies = anomalies.select(F.count(F.lit(1))).scalar()
    resolved = {
        "department": located.select(F.count_if(F.col("department_code").isNotNull())).scalar(),
        "region": located.select(F.count_if(F.col("region_code").isNotNull())).scalar(),
    }
    per_level = stats.groupBy("level").agg(
        F.first("metric_name").alias("metric_name"),
        F.max("metric_value").alias("metric_max"),
        F.min_by("area_code", "rank").alias("top_area"),
    )
    levels = spark.createDataFrame([(lv,) for lv in LEVELS], "level string")
    res = F.when(F.col("level") == "department", resolved["department"]).otherwise(resolved["region"])
    return levels.join(per_level, "level", "left").select(
        "level",
        res.cast("bigint").alias("resolved_matches"),
        (total - res).cast("bigint").alias("unresolved_matches"),
        F.coalesce("metric_name", F.lit("matches")).alias("metric_name"),
        F.coalesce("metric_max", F.lit(0.0)).alias("metric_max"),
        "top_area",
        host_clubs.cast("bigint").alias("host_clubs"),
        n_anomalies.cast("bigint").alias("anomalies"),
    )
