"""Gold summaries over typed or enriched rows.

Distinct aircraft counts use two aggregation levels: rows first collapse
per (group, icao24) with their counters, then groups count addresses.  The
first level is partially aggregated in every task, so a hot address (the
default '000000' holds a large share of rows) is pre-aggregated before any
shuffle, and no group is collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.derived import decode
from airstate.schema import CATEGORY_LABELS, DICTIONARY_CATEGORY_LABELS, STAMP


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("int")


def per_group_aircraft(
    df: DataFrame, keys: Sequence[str], counters: dict[str, Column], any_flags: dict[str, Column] | None = None
) -> DataFrame:
    """Per group of ``keys``: ``reports`` (rows), ``aircraft`` (distinct icao24),
    sums of ``counters`` (0/1 columns) and, per ``any_flags``, the number of
    addresses with at least one row where the flag holds."""
    any_flags = any_flags or {}
    first = df.groupBy(*keys, "icao24").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(_flag(c)).alias(f"_c_{n}") for n, c in counters.items()],
        *[F.max(_flag(c)).alias(f"_a_{n}") for n, c in any_flags.items()],
    )
    return first.groupBy(*keys).agg(
        F.sum("_rows").cast("bigint").alias("reports"),
        F.count("icao24").cast("bigint").alias("aircraft"),
        *[F.sum(f"_c_{n}").cast("bigint").alias(n) for n in counters],
        *[F.sum(f"_a_{n}").cast("bigint").alias(n) for n in any_flags],
    )


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def snapshot_summary(silver: DataFrame, flag: str = "isPoland") -> DataFrame:
    """Per snapshot: reports, aircraft, airborne, grounded, in-region counts and
    mean airborne speed and barometric altitude.

    One pass: the first level collapses rows per (stamp, address) with all
    counters and the partial sums and counts of the two means; the second
    level adds them up per stamp.
    """
    airborne = F.col("on_ground") == F.lit(False)
    speed = F.when(airborne & _finite("velocity"), F.col("velocity").cast("double"))
    height = F.when(airborne & _finite("baro_altitude"), F.col("baro_altitude").cast("double"))
    first = silver.groupBy(STAMP, "icao24").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(_flag(airborne)).alias("_airborne"),
        F.sum(_flag(F.col("on_ground") == F.lit(True))).alias("_grounded"),
        F.sum(_flag(F.col(flag))).alias("_in_region"),
        F.sum(speed).alias("_v_sum"),
        F.count(speed).alias("_v_n"),
        F.sum(height).alias("_h_sum"),
        F.count(height).alias("_h_n"),
    )
    totals = first.groupBy(STAMP).agg(
        F.sum("_rows").cast("bigint").alias("reports"),
        F.count("icao24").cast("bigint").alias("aircraft"),
        F.sum("_airborne").cast("bigint").alias("airborne"),
        F.sum("_grounded").cast("bigint").alias("grounded"),
        F.sum("_in_region").cast("bigint").alias("in_region"),
        (F.sum("_v_sum") / F.sum("_v_n")).alias("avg_velocity"),
        (F.sum("_h_sum") / F.sum("_h_n")).alias("avg_baro_altitude"),
    )
    return totals.select(
        STAMP, "reports", "aircraft", "airborne", "grounded", "in_region", "avg_velocity", "avg_baro_altitude"
    )


def country_traffic(typed: DataFrame) -> DataFrame:
    """Per snapshot and origin country (exact text): reports, aircraft, airborne aircraft."""
    return per_group_aircraft(
        typed, [STAMP, "origin_country"], {}, {"airborne_aircraft": F.col("on_ground") == F.lit(False)}
    )


def category_mix(labelled: DataFrame) -> DataFrame:
    """Per snapshot and decoded category (NULL its own group): reports and aircraft."""
    return per_group_aircraft(labelled, [STAMP, "aircraft_category"], {})


def position_source_mix(labelled: DataFrame) -> DataFrame:
    """Per snapshot and position source name: reports, aircraft and positioned rows."""
    positioned = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    return per_group_aircraft(labelled, [STAMP, "position_source_name"], {"positioned": positioned})


def region_vertical_counts(silver: DataFrame, flag: str = "isPoland") -> DataFrame:
    """Per snapshot, region flag and climb class: reports and aircraft."""
    return per_group_aircraft(silver, [STAMP, flag, "vertical_category"], {})


def top_countries(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with most aircraft; ties by reports, then name (UTF-8 byte order)."""
    per = per_group_aircraft(snapshot, ["origin_country"], {})
    order = [F.col("aircraft").desc(), F.col("reports").desc(), F.col("origin_country").asc_nulls_last()]
    top = per.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "origin_country", "aircraft", "reports",
    )


def traffic_grid(typed: DataFrame) -> DataFrame:
    """Per snapshot and one-degree cell (floor of longitude, latitude): reports and aircraft.

    A finite coordinate too large for a cell number has a NULL cell.
    """
    finite = (
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
        & ~F.isnan("longitude") & ~F.isnan("latitude")
        & (F.abs("longitude") != F.lit(float("inf"))) & (F.abs("latitude") != F.lit(float("inf")))
    )
    cells = typed.where(finite).select(
        STAMP, "icao24",
        F.floor("longitude").try_cast("int").alias("lon_cell"),
        F.floor("latitude").try_cast("int").alias("lat_cell"),
    )
    return per_group_aircraft(cells, [STAMP, "lon_cell", "lat_cell"], {})


SENSOR_LIST_PATTERN = r"^\s*\[\s*([+-]?[0-9]+\s*(,\s*[+-]?[0-9]+\s*)*)?\]\s*$"


def sensor_serials(text: Column | str) -> Column:
    """The distinct serials of a sensors text '[a, b, ...]'; empty for NULL or malformed text."""
    t = F.col(text) if isinstance(text, str) else text
    inner = F.regexp_replace(F.regexp_replace(t, r"^\s*\[", ""), r"\]\s*$", "")
    parts = F.transform(F.split(inner, ","), lambda p: F.trim(p).try_cast("bigint"))
    ok = t.rlike(SENSOR_LIST_PATTERN) & (F.trim(inner) != "")
    serials = F.when(ok & F.forall(parts, lambda v: v.isNotNull()), F.array_distinct(parts))
    return F.coalesce(serials, F.array().cast("array<bigint>"))


def sensor_coverage(bronze: DataFrame) -> DataFrame:
    """Per receiver serial: reports listing it, distinct aircraft and snapshots."""
    heard = bronze.select(STAMP, "icao24", F.explode(sensor_serials("sensors")).alias("sensor"))
    per_pair = heard.groupBy("sensor", "icao24", STAMP).agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("sensor").agg(
        F.sum("n").cast("bigint").alias("reports"),
        F.count_distinct("icao24").cast("bigint").alias("aircraft"),
        F.count_distinct(STAMP).cast("bigint").alias("snapshots"),
    )


def first_last_seen(typed: DataFrame) -> DataFrame:
    """Per address: first and last stamp, distinct snapshots, reports, greatest last contact."""
    per_snap = typed.groupBy("icao24", STAMP).agg(
        F.count(F.lit(1)).alias("n"), F.max("last_contact").alias("lc")
    )
    return per_snap.groupBy("icao24").agg(
        F.min(STAMP).alias("first_seen"),
        F.max(STAMP).alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
        F.sum("n").cast("bigint").alias("reports"),
        F.max("lc").cast("int").alias("last_contact_max"),
    )


def daily_distinct(sightings: DataFrame, at: str = "at") -> DataFrame:
    """Per UTC day of ``at``: distinct icao24 and rows."""
    from airstate.sources.lake import snapshot_date

    days = sightings.select(snapshot_date(at).alias("day"), "icao24")
    return per_group_aircraft(days, ["day"], {}).select("day", "aircraft", "reports")


def hourly_rollup(summary: DataFrame) -> DataFrame:
    """Roll a per-snapshot summary up to UTC hours: snapshots, reports and
    the least, greatest and mean aircraft count of a snapshot."""
    hour = F.timestamp_micros(
        F.floor(F.unix_micros(F.col(STAMP)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    )
    return summary.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
        F.sum("reports").cast("bigint").alias("reports"),
        F.min("aircraft").cast("bigint").alias("min_aircraft"),
        F.max("aircraft").cast("bigint").alias("max_aircraft"),
        F.avg("aircraft").alias("avg_aircraft"),
    )


# Latitude bands per degree, by which reports meet the edges they may cross.
BANDS_A_DEGREE = 20


def inside_regions(typed: DataFrame, keys: Sequence[str], points: DataFrame) -> DataFrame:
    """Places strictly inside a region's ring: file_id, ``keys``, x, y and ``n`` reports.

    ``points`` holds the closed rings in order.  Reports join the edges in
    their band of latitude, so neither the number of regions nor the size of
    their rings is bounded.  The even-odd rule and its arithmetic are those of
    ``inside_ring``.
    """

    def band(y: str) -> Column:
        last = 90 * BANDS_A_DEGREE
        return F.greatest(F.lit(-last), F.least(F.lit(last), F.floor(F.col(y) * BANDS_A_DEGREE)))

    after = Window.partitionBy("file_id").orderBy("position")
    start = F.struct(F.col("latitude").alias("y"), F.col("longitude").alias("x"))
    edges = points.select("file_id", "position", start.alias("p"))
    edges = edges.withColumn("q", F.lead("p").over(after)).where("q is not null")
    edges = edges.select("file_id", F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"))
    edges = edges.select(
        "file_id",
        F.col("a.x").alias("xa"), F.col("a.y").alias("ya"),
        F.col("b.x").alias("xb"), F.col("b.y").alias("yb"),
    )
    edges = edges.withColumn("band", F.explode(F.sequence(band("ya"), band("yb"))))
    reports = typed.select(
        *keys, F.col("longitude").cast("double").alias("x"), F.col("latitude").cast("double").alias("y")
    ).where("x is not null and y is not null and not isnan(x) and not isnan(y)")
    places = reports.groupBy(*keys, "x", "y").agg(F.count(F.lit(1)).alias("n"))
    cross = F.expr("(xb - xa) * (y - ya) - (yb - ya) * (x - xa)")
    within = F.expr("least(xa, xb) <= x and x <= greatest(xa, xb) and ya <= y and y <= yb")
    tested = places.withColumn("band", band("y")).join(edges, "band").groupBy("file_id", *places.columns)
    tested = tested.agg(
        F.count(F.when((cross > 0) & F.expr("ya <= y and y < yb"), 1)).alias("crossed"),
        F.count(F.when((cross == 0) & within, 1)).alias("touched"),
    )
    return tested.where("crossed % 2 = 1 and touched = 0").drop("crossed", "touched")


def region_traffic(typed: DataFrame, regions: DataFrame, points: DataFrame) -> DataFrame:
    """Per region (file_id, file_name): reports strictly inside its ring, and their aircraft."""
    inside = inside_regions(typed, ["icao24"], points)
    by_aircraft = inside.groupBy("file_id", "icao24").agg(F.sum("n").alias("n"))
    totals = by_aircraft.groupBy("file_id").agg(F.sum("n").alias("reports"), F.count("*").alias("aircraft"))
    return regions.join(totals, "file_id", "left").select(
        "file_id",
        "file_name",
        F.coalesce("reports", F.lit(0)).cast("bigint").alias("inside_reports"),
        F.coalesce("aircraft", F.lit(0)).cast("bigint").alias("inside_aircraft"),
    )


def overflights(typed: DataFrame, points: DataFrame) -> DataFrame:
    """Airborne traffic over each region: distinct aircraft and reports.

    One row per (file_id, UTC day, origin_country) (``level`` 'country'), per
    (file_id, day) ('day') and per file_id ('total').  An aircraft counts once
    in each row.
    """
    from airstate.sources.lake import snapshot_date

    flying = typed.where("on_ground = false").withColumn("day", snapshot_date())
    keys = ["file_id", "day", "origin_country"]
    inside = inside_regions(flying, ["day", "origin_country", "icao24"], points)
    by_aircraft = inside.groupBy(*keys, "icao24").agg(F.sum("n").alias("n"))
    totals = by_aircraft.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.grouping_id().alias("left_out"),
        F.count_distinct("icao24").alias("aircraft"),
        F.sum("n").cast("bigint").alias("reports"),
    )
    level = F.when(F.col("left_out") == 0, "country").when(F.col("left_out") == 1, "day").otherwise("total")
    return totals.select("file_id", level.alias("level"), "day", "origin_country", "aircraft", "reports")


def category_meanings(typed: DataFrame) -> DataFrame:
    """Both labels of every category code, with the reports and aircraft that send it.

    Known codes that nobody sends have zeros.
    """
    known = typed.sparkSession.range(len(CATEGORY_LABELS)).select(
        F.col("id").cast("int").alias("category"), F.lit(0).alias("reports"), F.lit(0).alias("aircraft")
    )
    sent = per_group_aircraft(typed, ["category"], {})
    totals = known.unionByName(sent).groupBy("category").agg(
        F.sum("reports").alias("reports"), F.sum("aircraft").alias("aircraft")
    )
    return totals.select(
        "category",
        decode("category", CATEGORY_LABELS).alias("aircraft_category"),
        decode("category", DICTIONARY_CATEGORY_LABELS).alias("dictionary_category"),
        "reports",
        "aircraft",
    )
