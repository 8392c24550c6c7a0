"""Reports over the summary tables and the call fact table.

These read tables that are already aggregated (one row per day, per tract
and year, or per grid cell), so their windows and small driver-side solves
work on bounded data whatever the number of calls.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenscope.functions.numeric import EXACT, exact_mean, ratio

WEATHER_MEASURES = [
    "avg_temperature_f",
    "avg_relative_humidity_pct",
    "avg_wind_speed_mps",
    "avg_visibility_km",
    "total_precipitation_mm",
]

REGRESSION_TERMS = [
    "avg_temperature_f",
    "total_precipitation_mm",
    "avg_wind_speed_mps",
    "avg_visibility_km",
]


def weather_call_correlation(daily: DataFrame) -> DataFrame:
    """Pearson correlation of daily calls with each daily weather measure.

    One aggregation computes every measure's pair count, variances and
    correlation; ``stack`` turns the columns into one row per measure.
    """
    y = F.col("total_incidents").cast("double")
    aggs = []
    for m in WEATHER_MEASURES:
        both = F.col("total_incidents").isNotNull() & F.col(m).isNotNull()
        x = F.when(both, F.col(m))
        yy = F.when(both, y)
        aggs += [
            F.count(x).alias(f"{m}__n"),
            F.var_pop(x).alias(f"{m}__vx"),
            F.var_pop(yy).alias(f"{m}__vy"),
            # Pearson's r as covariance over the product of deviations;
            # try_divide keeps a zero variance from failing the job.
            F.try_divide(F.covar_pop(yy, x), F.sqrt(F.var_pop(x) * F.var_pop(yy))).alias(f"{m}__r"),
        ]
    wide = daily.agg(*aggs)
    stacked = wide.select(
        F.stack(
            F.lit(len(WEATHER_MEASURES)),
            *[
                item
                for m in WEATHER_MEASURES
                for item in (F.lit(m), F.col(f"{m}__n"), F.col(f"{m}__vx"), F.col(f"{m}__vy"), F.col(f"{m}__r"))
            ],
        ).alias("measure", "days_used", "_vx", "_vy", "_r")
    )
    valid = (F.col("days_used") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stacked.select(
        "measure",
        F.col("days_used").cast("long"),
        F.when(valid, F.least(F.greatest(F.col("_r"), F.lit(-1.0)), F.lit(1.0))).alias("correlation"),
    )


def seasonal_call_profile(daily: DataFrame) -> DataFrame:
    """Per calendar month across years: days, calls, daily mean, weather."""
    return daily.groupBy(F.month("incident_date").cast("long").alias("month_of_year")).agg(
        F.count("*").alias("days"),
        F.sum("total_incidents").cast("long").alias("total_incidents"),
        ratio(F.sum("total_incidents"), F.count("*"), 2).alias("avg_daily_incidents"),
        exact_mean(F.col("avg_temperature_f"), 1).alias("avg_temperature_f"),
        F.count_if(F.col("total_precipitation_mm") > 0).alias("wet_days"),
    )


def income_equity_quintiles(per_capita: DataFrame) -> DataFrame:
    """Call burden by tract income quintile (1 the poorest) within each year."""
    rows = per_capita.filter(
        F.col("median_household_income").isNotNull() & (F.col("median_household_income") >= 0)
    )
    w = Window.partitionBy("census_year").orderBy("median_household_income", "tract_geoid")
    bucketed = rows.withColumn("income_quintile", F.ntile(5).over(w).cast("long"))
    return bucketed.groupBy("census_year", "income_quintile").agg(
        F.count("*").alias("tracts"),
        F.sum("total_incidents").cast("long").alias("total_incidents"),
        F.sum("total_population").cast("long").alias("total_population"),
        ratio(F.sum("total_incidents") * 1000, F.sum("total_population"), 2).alias(
            "incidents_per_1000_residents"
        ),
    )


def tract_rate_change(per_capita: DataFrame) -> DataFrame:
    """Year-over-year change of each tract's rate, for tracts in both years."""
    cur = per_capita.select(
        "tract_geoid", "census_year", F.col("incidents_per_1000_residents").alias("rate")
    )
    prev = per_capita.select(
        F.col("tract_geoid").alias("_g"),
        (F.col("census_year") + 1).alias("_y"),
        F.col("incidents_per_1000_residents").alias("prior_rate"),
    )
    joined = cur.join(
        prev, (F.col("tract_geoid") == F.col("_g")) & (F.col("census_year") == F.col("_y")), "inner"
    )
    change = F.round(F.col("rate").cast(EXACT) - F.col("prior_rate").cast(EXACT), 2).cast("double")
    return joined.select("tract_geoid", "census_year", "rate", "prior_rate", change.alias("change"))


def top_tracts_by_rate(per_capita: DataFrame, k: int = 10) -> DataFrame:
    """Per census year, the ``k`` tracts with the highest rates."""
    rated = per_capita.filter(F.col("incidents_per_1000_residents").isNotNull())
    w = Window.partitionBy("census_year").orderBy(
        F.col("incidents_per_1000_residents").desc(), F.col("tract_geoid").asc()
    )
    return (
        rated.withColumn("position", F.row_number().over(w).cast("long"))
        .filter(F.col("position") <= k)
        .select(
            "census_year",
            "position",
            "tract_geoid",
            "tract_name",
            "incidents_per_1000_residents",
            "total_incidents",
            "total_population",
        )
    )


def type_mix_by_weather(enriched: DataFrame) -> DataFrame:
    """Call-type mix under each present-weather condition (NULL a group)."""
    counts = enriched.groupBy("present_weather", "incident_type").agg(F.count("*").alias("calls"))
    per_condition = Window.partitionBy("present_weather")
    return counts.withColumn("share", F.col("calls") / F.sum("calls").over(per_condition))


def census_coverage_audit(enriched: DataFrame, census_snapshot: DataFrame) -> DataFrame:
    """Per call year: calls with a tract, with census figures, with population."""
    per_year = enriched.groupBy("incident_year").agg(
        F.count("*").alias("calls"),
        F.count("tract_geoid").alias("in_tract"),
        F.count("census_year").alias("with_census"),
        F.count("total_population").alias("with_population"),
    )
    census_years = census_snapshot.groupBy(F.col("year").alias("_year")).agg(
        F.count("*").alias("census_rows_for_year")
    )
    return per_year.join(
        F.broadcast(census_years), F.col("incident_year") == F.col("_year"), "left"
    ).select(
        "incident_year",
        "calls",
        "in_tract",
        "with_census",
        "with_population",
        F.coalesce("census_rows_for_year", F.lit(0)).cast("long").alias("census_rows_for_year"),
    )


def coordinate_quality_audit(located: DataFrame) -> DataFrame:
    """Per call year, where locations came from and how many fall outside.

    ``located`` holds cleaned calls with their raw ``_lat_text``,
    ``_lon_text`` and ``_location`` fields and ``tract_geoid``.
    """
    lat_text = F.col("_lat_text").isNotNull()
    lon_text = F.col("_lon_text").isNotNull()
    coords = F.col("_location")["coordinates"]
    fallback = (~lat_text & F.get(coords, 1).isNotNull()) | (~lon_text & F.get(coords, 0).isNotNull())
    point = F.col("incident_geography").isNotNull()
    return located.groupBy("incident_year").agg(
        F.count("*").alias("calls"),
        F.count_if(lat_text & lon_text).alias("from_text"),
        F.count_if(fallback).alias("used_fallback"),
        F.count_if(~point).alias("without_point"),
        F.count_if(point & (F.col("latitude") == 0) & (F.col("longitude") == 0)).alias("zero_point"),
        F.count_if(point & F.col("tract_geoid").isNull()).alias("outside_tracts"),
    )


def grid_hotspot_gi_star(cells: DataFrame, z_threshold: float = 1.96) -> DataFrame:
    """Getis-Ord Gi* per grid cell with calls, over the cells' bounding area.

    The area's size, mean and spread come from one aggregate of the
    non-empty cells (empty cells add zeros).  Each cell's 3x3 block sum is a
    spread-and-sum: every cell sends its count to its nine neighbours and the
    receivers add them up, an aggregation rather than a pairwise join.
    """
    stats = cells.agg(
        F.min("cell_x").alias("x0"),
        F.max("cell_x").alias("x1"),
        F.min("cell_y").alias("y0"),
        F.max("cell_y").alias("y1"),
        F.sum("calls").alias("s1"),
        F.sum(F.col("calls") * F.col("calls")).alias("s2"),
    ).first()
    spark: SparkSession = cells.sparkSession
    if stats["x0"] is None:
        return spark.createDataFrame([], "cell_x long, cell_y long, calls long, gi_star double, is_hotspot boolean")
    n = (stats["x1"] - stats["x0"] + 1) * (stats["y1"] - stats["y0"] + 1)
    mean = stats["s1"] / n
    s = math.sqrt(max(stats["s2"] / n - mean * mean, 0.0))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    spread = cells.select("cell_x", "cell_y", "calls", F.explode(offsets).alias("_o")).select(
        (F.col("cell_x") + F.col("_o.dx")).alias("cell_x"),
        (F.col("cell_y") + F.col("_o.dy")).alias("cell_y"),
        F.col("calls").alias("_sent"),
        F.when((F.col("_o.dx") == 0) & (F.col("_o.dy") == 0), F.col("calls")).alias("_own"),
    )
    block = spread.groupBy("cell_x", "cell_y").agg(
        F.sum("_sent").alias("_l"), F.max("_own").alias("calls")
    ).filter(F.col("calls").isNotNull())
    x, y = F.col("cell_x"), F.col("cell_y")
    w = (F.least(x + 1, F.lit(stats["x1"])) - F.greatest(x - 1, F.lit(stats["x0"])) + 1) * (
        F.least(y + 1, F.lit(stats["y1"])) - F.greatest(y - 1, F.lit(stats["y0"])) + 1
    )
    w = w.cast("double")
    if s == 0 or n < 2:
        gi = F.lit(None).cast("double")
    else:
        gi = (F.col("_l") - F.lit(mean) * w) / F.nullif(F.lit(s) * F.sqrt((F.lit(float(n)) * w - w * w) / F.lit(n - 1.0)), F.lit(0.0))
    return block.select(
        F.col("cell_x").cast("long"),
        F.col("cell_y").cast("long"),
        F.col("calls").cast("long"),
        gi.alias("gi_star"),
        (gi >= z_threshold).alias("is_hotspot"),
    )


def with_reported_precipitation(daily: DataFrame, reports: DataFrame, station: str) -> DataFrame:
    """``daily`` with ``total_precipitation_mm`` taken from all of a station's reports.

    Six-hour precipitation comes with synoptic reports, which the hourly table
    rarely keeps.  Each report time counts once, with its greatest reading.
    """
    times = (
        reports.filter((F.col("station_id") == station) & F.col("precipitation_6hr_mm").isNotNull())
        .groupBy("observed_at_utc")
        .agg(F.max("precipitation_6hr_mm").alias("_mm"))
    )
    days = times.groupBy(F.to_date("observed_at_utc").alias("incident_date")).agg(F.sum("_mm").alias("total_precipitation_mm"))
    return daily.drop("total_precipitation_mm").join(days, "incident_date", "left")


def weather_volume_regression(daily: DataFrame) -> DataFrame:
    """Least-squares fit of daily calls on four daily weather measures.

    Spark aggregates the means and then the centred sums of products over days;
    the system of four unknowns is solved on the driver.  Coefficients are NULL
    when the days do not determine them.
    """
    spark: SparkSession = daily.sparkSession
    names = [*REGRESSION_TERMS, "total_incidents"]
    rows = daily.select(*[F.col(x).cast("double").alias(x) for x in names]).dropna()
    schema = "term string, coefficient double, days_used long, r_squared double"
    first = rows.agg(F.count("*"), *[F.avg(x) for x in names]).first()
    n, means = first[0], first[1:]
    beta, r2 = None, None
    if n >= 5:
        centred = [F.col(x) - F.lit(mean) for x, mean in zip(names, means)]
        pairs = [(i, j) for i in range(5) for j in range(i, 5)]
        products = rows.agg(*[F.sum(centred[i] * centred[j]).alias(f"_{i}{j}") for i, j in pairs]).first()
        table = np.zeros((5, 5))
        for (i, j), value in zip(pairs, products):
            table[i, j] = table[j, i] = value
        xx, xy, yy = table[:4, :4], table[:4, 4], table[4, 4]
        spread = np.sqrt(np.diag(xx))
        scale = np.abs(means[:4]) * math.sqrt(n) + 1e-300
        # Measures that hardly vary, or that depend on each other, leave more than one best fit.
        if (spread > 1e-9 * scale).all() and np.linalg.matrix_rank(xx / np.outer(spread, spread), tol=1e-9) == 4:
            slopes = np.linalg.solve(xx / np.outer(spread, spread), xy / spread) / spread
            beta = [means[4] - float(slopes @ means[:4]), *map(float, slopes)]
            r2 = float(slopes @ xy / yy) if yy > 1e-12 * n * max(means[4] ** 2, 1e-300) else None
    return spark.createDataFrame(
        [(term, beta and beta[i], n, r2) for i, term in enumerate(["intercept", *REGRESSION_TERMS])], schema
    )


def _refreshed(select_sql: str) -> str:
    """Reference SQL (DuckDB) over the refresh-built (deduplicated) tables.

    ``select_sql`` continues a WITH list that defines ``enriched``,
    ``impact`` (weather_impact) and ``per_capita`` (calls_per_capita).
    """
    from sirenscope.plans import summaries
    from sirenscope.plans.enrich import incident_enriched_sql

    fact = incident_enriched_sql(True)
    impact = summaries._over_enriched(summaries.WEATHER_IMPACT_BODY, fact)
    per_capita = summaries._over_enriched(summaries.CALLS_PER_CAPITA_BODY, fact)
    return f"WITH enriched AS ({fact}),\nimpact AS ({impact}),\nper_capita AS ({per_capita})" + select_sql


TYPE_MIX_BY_WEATHER_SQL = _refreshed("""
, counts AS (SELECT present_weather, incident_type, count(*) AS calls FROM enriched GROUP BY ALL)
SELECT present_weather, incident_type, calls, calls / sum(calls) OVER (PARTITION BY present_weather) AS share
FROM counts
""")


def _census_coverage_sql() -> str:
    from sirenscope.operators.dedup import LATEST_CENSUS_SNAPSHOT_SQL

    return _refreshed(f"""
, per_year AS (
  SELECT incident_year, count(*) AS calls, count(tract_geoid) AS in_tract, count(census_year) AS with_census,
         count(total_population) AS with_population
  FROM enriched GROUP BY incident_year),
census_years AS (SELECT year, count(*) AS n FROM ({LATEST_CENSUS_SNAPSHOT_SQL}) GROUP BY year)
SELECT p.*, coalesce(c.n, 0) AS census_rows_for_year
FROM per_year p LEFT JOIN census_years c ON c.year = p.incident_year
""")


CENSUS_COVERAGE_AUDIT_SQL = _census_coverage_sql()

TRACT_RATE_CHANGE_SQL = _refreshed("""
SELECT c.tract_geoid, c.census_year, c.incidents_per_1000_residents AS rate, p.incidents_per_1000_residents AS prior_rate,
       CAST(round(CAST(CAST(c.incidents_per_1000_residents AS VARCHAR) AS DECIMAL(38, 18))
                  - CAST(CAST(p.incidents_per_1000_residents AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS change
FROM per_capita c JOIN per_capita p ON c.tract_geoid = p.tract_geoid AND c.census_year = p.census_year + 1
""")

TOP_TRACTS_BY_RATE_SQL = _refreshed("""
SELECT census_year, position, tract_geoid, tract_name, incidents_per_1000_residents, total_incidents, total_population
FROM (SELECT *, row_number() OVER (PARTITION BY census_year ORDER BY incidents_per_1000_residents DESC, tract_geoid)
               AS position
      FROM per_capita WHERE incidents_per_1000_residents IS NOT NULL)
WHERE position <= 10
""")

INCOME_EQUITY_QUINTILES_SQL = _refreshed("""
, bucketed AS (
  SELECT *, ntile(5) OVER (PARTITION BY census_year ORDER BY median_household_income, tract_geoid) AS income_quintile
  FROM per_capita WHERE median_household_income IS NOT NULL AND median_household_income >= 0),
grouped AS (
  SELECT census_year, income_quintile, count(*) AS tracts, sum(total_incidents) AS total_incidents,
         sum(total_population) AS total_population
  FROM bucketed GROUP BY ALL)
SELECT census_year, income_quintile, tracts, CAST(total_incidents AS BIGINT) AS total_incidents,
       CAST(total_population AS BIGINT) AS total_population,
       CASE WHEN total_population > 0 THEN
         ((2 * total_incidents * 100000 + total_population) // (2 * total_population)) / 100.0 END
         AS incidents_per_1000_residents
FROM grouped
""")

SEASONAL_CALL_PROFILE_SQL = _refreshed("""
, grouped AS (
  SELECT CAST(month(incident_date) AS BIGINT) AS month_of_year, count(*) AS days,
         sum(total_incidents) AS total_incidents,
         count(avg_temperature_f) AS n_t,
         sum(CAST(round(avg_temperature_f * 1000000) AS HUGEINT)) AS s_t,
         count(*) FILTER (WHERE total_precipitation_mm > 0) AS wet_days
  FROM impact GROUP BY 1)
SELECT month_of_year, days, CAST(total_incidents AS BIGINT) AS total_incidents,
       ((200 * total_incidents + days) // (2 * days)) / 100.0 AS avg_daily_incidents,
       CASE WHEN n_t > 0 THEN CAST(sign(s_t) * ((2 * abs(s_t) + n_t * 100000) // (2 * n_t * 100000)) AS DOUBLE) / 10 END
         AS avg_temperature_f,
       wet_days
FROM grouped
""")

WEATHER_CALL_CORRELATION_SQL = _refreshed(
    "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{m}' AS measure, count({m}) FILTER (WHERE total_incidents IS NOT NULL) AS days_used,
       CASE WHEN count({m}) FILTER (WHERE total_incidents IS NOT NULL) >= 2
                 AND var_pop({m}) FILTER (WHERE total_incidents IS NOT NULL) > 0
                 AND var_pop(total_incidents) FILTER (WHERE {m} IS NOT NULL) > 0
            THEN corr(total_incidents, {m}) END AS correlation
FROM impact"""
        for m in WEATHER_MEASURES
    )
)


def _gi_star_sql() -> str:
    from sirenscope.plans.calls import DEDUPLICATED_CALLS_SQL

    return f"""
WITH calls AS ({DEDUPLICATED_CALLS_SQL}),
cells AS (
  SELECT CAST(floor(lon * 64) AS BIGINT) AS cx, CAST(floor(lat * 64) AS BIGINT) AS cy, count(*) AS calls
  FROM calls WHERE (lat <> 0 OR lon <> 0) AND lat IS NOT NULL AND lon IS NOT NULL AND year(ts) = 2024 GROUP BY 1, 2),
stats AS (
  SELECT min(cx) AS x0, max(cx) AS x1, min(cy) AS y0, max(cy) AS y1, sum(calls) AS s1, sum(calls * calls) AS s2
  FROM cells),
params AS (
  SELECT *, CAST((x1 - x0 + 1) * (y1 - y0 + 1) AS DOUBLE) AS n FROM stats),
moments AS (SELECT *, s1 / n AS m, sqrt(greatest(s2 / n - (s1 / n) * (s1 / n), 0)) AS s FROM params),
block AS (
  SELECT a.cx, a.cy, a.calls, sum(b.calls) AS l
  FROM cells a JOIN cells b ON b.cx BETWEEN a.cx - 1 AND a.cx + 1 AND b.cy BETWEEN a.cy - 1 AND a.cy + 1
  GROUP BY a.cx, a.cy, a.calls),
weighted AS (
  SELECT b.*, m, s, n,
         CAST((least(cx + 1, x1) - greatest(cx - 1, x0) + 1) * (least(cy + 1, y1) - greatest(cy - 1, y0) + 1) AS DOUBLE) AS w
  FROM block b, moments),
scored AS (
  SELECT cx, cy, calls,
         CASE WHEN s > 0 AND n >= 2 THEN (l - m * w) / nullif(s * sqrt((n * w - w * w) / (n - 1)), 0) END AS gi_star
  FROM weighted)
SELECT cx AS cell_x, cy AS cell_y, calls, gi_star, gi_star >= 1.96 AS is_hotspot FROM scored
"""


GRID_HOTSPOT_GI_STAR_SQL = _gi_star_sql()
