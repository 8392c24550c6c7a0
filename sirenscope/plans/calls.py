"""Call-level analytics over cleaned (usually deduplicated) calls.

Inputs are cleaned call tables as built by ``plans.clean.clean_incidents``.
Every aggregation map-side combines before its shuffle; windows run only on
already-aggregated tables whose size is bounded by calendar days, grid cells
or call types, never on raw call rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenscope.functions.text import address_key
from sirenscope.functions.timestamps import truncate
from sirenscope.session import cut_lineage

DEFAULT_CELLS_PER_DEGREE = 64


def grid_cell_counts(calls: DataFrame, cells_per_degree: int = DEFAULT_CELLS_PER_DEGREE) -> DataFrame:
    """Calls per year and square grid cell; cells index by ``floor``."""
    c = float(cells_per_degree)
    return (
        calls.filter(F.col("incident_geography").isNotNull())
        .groupBy(
            "incident_year",
            F.floor(F.col("longitude") * c).cast("long").alias("cell_x"),
            F.floor(F.col("latitude") * c).cast("long").alias("cell_y"),
        )
        .agg(F.count("*").alias("calls"))
    )


def hour_weekday_profile(calls: DataFrame) -> DataFrame:
    """Calls per weekday (1 Monday to 7 Sunday) and hour, with shares.

    The share divides by a total over the at most 168 aggregated cells.
    """
    cells = calls.groupBy(
        (F.weekday("incident_timestamp") + 1).cast("long").alias("day_of_week"),
        F.hour("incident_timestamp").cast("long").alias("hour_of_day"),
    ).agg(F.count("*").alias("calls"))
    total = F.sum("calls").over(Window.partitionBy())
    return cells.withColumn("share", F.col("calls") / total)


def top_types_per_tract(assigned: DataFrame, k: int = 3) -> DataFrame:
    """Each tract's ``k`` most frequent call types with counts and shares.

    ``assigned`` is calls joined to tracts (``tract_geoid``,
    ``incident_type``).  Ties rank by type, compared by code point.
    """
    counts = (
        assigned.filter(F.col("tract_geoid").isNotNull() & F.col("incident_type").isNotNull())
        .groupBy("tract_geoid", "incident_type")
        .agg(F.count("*").alias("calls"))
    )
    per_tract = Window.partitionBy("tract_geoid")
    ranked = counts.select(
        "tract_geoid",
        "incident_type",
        F.row_number()
        .over(per_tract.orderBy(F.col("calls").desc(), F.col("incident_type").asc()))
        .cast("long")
        .alias("type_rank"),
        "calls",
        (F.col("calls") / F.sum("calls").over(per_tract)).alias("share"),
    )
    return ranked.filter(F.col("type_rank") <= k)


def top_call_addresses(calls: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` normalised addresses with the most calls.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so no
    task ever sorts all addresses.
    """
    counts = (
        calls.withColumn("address_key", address_key(F.col("address")))
        .filter(F.col("address_key").isNotNull())
        .groupBy("address_key")
        .agg(
            F.count("*").alias("calls"),
            F.min("incident_timestamp").alias("first_call"),
            F.max("incident_timestamp").alias("last_call"),
        )
    )
    top = counts.orderBy(F.col("calls").desc(), F.col("address_key").asc()).limit(k)
    position = F.row_number().over(
        Window.partitionBy().orderBy(F.col("calls").desc(), F.col("address_key").asc())
    )
    return top.select(
        position.cast("long").alias("position"), "address_key", "calls", "first_call", "last_call"
    )


def tract_monthly_calls(assigned: DataFrame) -> DataFrame:
    """Calls per tract (NULL for none) and month."""
    return assigned.groupBy(
        "tract_geoid", truncate("month", F.col("incident_timestamp")).alias("incident_month")
    ).agg(F.count("*").alias("calls"))


def approx_distinct_addresses(calls: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per month, a HyperLogLog++ estimate of distinct normalised addresses.

    Each month keeps a fixed-size sketch (about 2**14 registers for a 1%
    relative standard deviation), merged across partitions.
    """
    keyed = calls.withColumn("address_key", address_key(F.col("address"))).filter(
        F.col("address_key").isNotNull()
    )
    return keyed.groupBy(truncate("month", F.col("incident_timestamp")).alias("incident_month")).agg(
        F.approx_count_distinct("address_key", relative_sd).cast("double").alias("distinct_addresses"),
        F.count("*").alias("calls"),
    )


def _daily_type_counts(calls: DataFrame) -> DataFrame:
    return calls.groupBy("incident_type", F.to_date("incident_timestamp").alias("_day")).agg(
        F.count("*").alias("_n")
    )


def daily_volume_quantiles(calls: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per call type, quantiles of daily counts over the whole calendar span.

    Days without that type count as zero.  Zero days are not materialised:
    with ``z`` zero days among ``n``, rank ``r = ceil(q * n)`` is zero when
    ``r <= z`` and otherwise the ``(r - z)``-th smallest non-zero count.  The
    ranked rows are the (type, day) counts, bounded by calendar length.
    """
    daily = _daily_type_counts(calls.filter(F.col("incident_type").isNotNull()))
    span = calls.agg(
        F.min(F.to_date("incident_timestamp")).alias("lo"), F.max(F.to_date("incident_timestamp")).alias("hi")
    ).first()
    if span["lo"] is None:
        n_days = 0
    else:
        n_days = (span["hi"] - span["lo"]).days + 1
    per_type = Window.partitionBy("incident_type")
    ranked = daily.select(
        "incident_type",
        "_n",
        F.row_number().over(per_type.orderBy("_n")).alias("_rank"),
        (F.lit(n_days) - F.count("*").over(per_type)).alias("_zeros"),
    )
    agg = ranked.groupBy("incident_type").agg(
        F.first("_zeros").alias("_zeros"),
        *[
            F.max(F.when(F.col("_rank") + F.col("_zeros") == F.ceil(F.lit(q) * F.lit(n_days)), F.col("_n")))
            .cast("double")
            .alias(f"_v{i}")
            for i, q in enumerate(quantiles)
        ],
    )
    names = ["p50", "p90", "p99"] if len(quantiles) == 3 else [f"q{i}" for i in range(len(quantiles))]
    return agg.select(
        "incident_type",
        F.lit(n_days).cast("long").alias("days"),
        *[
            F.when(F.ceil(F.lit(q) * F.lit(n_days)) <= F.col("_zeros"), F.lit(0.0))
            .otherwise(F.col(f"_v{i}"))
            .alias(names[i])
            for i, q in enumerate(quantiles)
        ],
    )


def heavy_hitter_addresses(calls: DataFrame, share: float = 0.01) -> DataFrame:
    """Normalised addresses holding at least ``share`` of all addressed calls.

    One pass with bounded memory: each task keeps a summary of frequent items,
    and summaries are merged.  ``estimated_calls`` is never below the exact count
    and at most a tenth of the threshold above it, so no address that belongs in
    the result is missing, and none with less than nine tenths of the share is in it.
    """
    # The summary's error is at most 3.5 / 0.75 of all calls over the number of items tracked.
    tracked = math.ceil(50 / share)
    addressed = calls.select(address_key(F.col("address")).alias("address_key")).where("address_key is not null")
    frequent = F.call_function("approx_top_k", "address_key", F.lit(math.ceil(1 / (0.9 * share))), F.lit(tracked))
    found = addressed.agg(F.count("*").alias("calls"), frequent.alias("frequent")).select("calls", F.inline("frequent"))
    return found.where(F.col("count") >= share * F.col("calls")).select(
        F.col("item").alias("address_key"), F.col("count").cast("double").alias("estimated_calls")
    )


def stratified_call_sample(calls: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each call with probability ``fraction``, reproducibly.

    The draw is a hash of the seed and the whole row, uniform on [0, 1), so it
    is the same under any partitioning.  A call type of n rows may keep
    ``3 * sqrt(n * fraction * (1 - fraction)) + 1`` rows more or fewer than
    ``n * fraction``; where chance goes further, the type's threshold moves to
    the edge of that band.
    """
    cols = ["incident_number", "incident_timestamp", "incident_type", "address", "latitude", "longitude"]
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(
        float(2**63)
    )
    rows = calls.select(*cols, draw.alias("_draw"))
    sizes = rows.groupBy("incident_type").agg(F.count("*").alias("n"), F.count_if(F.col("_draw") < fraction).alias("kept"))
    thresholds = {}
    for r in sizes.collect():  # one row per call type
        mean, slack = r.n * fraction, 3 * math.sqrt(r.n * fraction * (1 - fraction)) + 1
        if abs(r.kept - mean) > slack:
            edge = math.floor(mean + slack) if r.kept > mean else math.ceil(mean - slack)
            of_type = rows.filter(F.col("incident_type").eqNullSafe(F.lit(r.incident_type)))
            thresholds[r.incident_type] = _draw_of_rank(of_type, edge, fraction)
    threshold = F.lit(fraction)
    for kind, value in thresholds.items():
        threshold = F.when(F.col("incident_type").eqNullSafe(F.lit(kind)), F.lit(value)).otherwise(threshold)
    return rows.filter(F.col("_draw") < threshold).select(*cols)


def _draw_of_rank(rows: DataFrame, count: int, guess: float) -> float:
    """A threshold below which ``count`` of the rows' draws lie (or as near as equal rows allow).

    Bisection over counts, so no task sorts the rows or holds more than a number.
    """
    low, high = 0.0, min(1.0, 4 * guess + 1e-3)
    while rows.filter(F.col("_draw") < high).count() < count and high < 1:
        high = min(1.0, 2 * high)
    while high - low > 1e-15:
        steps = [low + (high - low) * i / 64 for i in range(1, 64)]
        found = rows.agg(*[F.count_if(F.col("_draw") < x).alias(str(i)) for i, x in enumerate(steps)]).first()
        if count in tuple(found):
            return steps[tuple(found).index(count)]
        below = sum(n < count for n in found)
        edges = [low, *steps, high]
        low, high = edges[below], edges[below + 1]
    return low


def daily_volume_anomalies(calls: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose count is far above the preceding ``window_days`` days.

    The calendar of the whole span is generated from its first and last day
    and left-joined to the daily counts, so quiet days count as zero.  The
    trailing window runs over one row per calendar day.
    """
    daily = calls.groupBy(F.to_date("incident_timestamp").alias("incident_date")).agg(
        F.count("*").alias("_n")
    )
    span = daily.agg(F.min("incident_date").alias("lo"), F.max("incident_date").alias("hi"))
    calendar = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("incident_date")
    )
    filled = calendar.join(daily, "incident_date", "left").select(
        "incident_date", F.coalesce("_n", F.lit(0)).cast("long").alias("calls")
    )
    w = Window.orderBy("incident_date")
    trailing = w.rowsBetween(-window_days, -1)
    stats = filled.select(
        "incident_date",
        "calls",
        F.count("*").over(trailing).alias("_k"),
        F.avg("calls").over(trailing).alias("baseline_mean"),
        F.stddev_samp("calls").over(trailing).alias("baseline_stddev"),
    ).filter(F.col("_k") == window_days)
    z = F.when(
        F.col("baseline_stddev") != 0,
        (F.col("calls") - F.col("baseline_mean")) / F.col("baseline_stddev"),
    )
    return stats.select(
        "incident_date",
        "calls",
        "baseline_mean",
        "baseline_stddev",
        z.alias("z_score"),
        (z >= threshold).alias("is_anomaly"),
    )


def ingestion_lag_profile(calls: DataFrame, late_hours: float = 168.0) -> DataFrame:
    """Per call month: numbers, late landings and lag statistics.

    A call's lag is from its earliest call time to its first landing.  The
    median is the lower median (smallest lag whose cumulative share reaches
    one half).  Equal lags are counted before they are ordered, so a month's
    window holds one row per distinct lag and can spill.
    """
    per_call = (
        calls.filter(F.col("incident_number").isNotNull())
        .groupBy("incident_number")
        .agg(F.min("ingested_at_utc").alias("_landed"), F.min("incident_timestamp").alias("_call"))
    )
    lag = (
        F.unix_micros(F.col("_landed").cast("timestamp")) - F.unix_micros(F.col("_call").cast("timestamp"))
    ) / F.lit(3.6e9)
    with_lag = per_call.select(truncate("month", F.col("_call")).alias("incident_month"), lag.alias("lag"))
    counts = with_lag.groupBy("incident_month", "lag").agg(F.count("*").alias("n"))
    month = Window.partitionBy("incident_month")
    upto = F.sum("n").over(month.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumns({"_upto": upto, "_all": F.sum("n").over(month)})
    return ranked.groupBy("incident_month").agg(
        F.sum("n").alias("calls"),
        F.coalesce(F.sum(F.when(F.col("lag") > late_hours, F.col("n"))), F.lit(0)).alias("late_calls"),
        F.min(F.when(2 * F.col("_upto") >= F.col("_all"), F.col("lag"))).alias("median_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
    )


def call_revision_report(landed: DataFrame) -> DataFrame:
    """Call numbers whose type changed between landings.

    First aggregate to (number, landing time), keeping the smallest type and
    the set of types of each landing; then per number count landings and
    distinct types and pick the first and latest landing's type.
    """
    landings = (
        landed.filter(F.col("INCIDENT_NUMBER").isNotNull())
        .groupBy("INCIDENT_NUMBER", "_INGESTED_AT_UTC")
        .agg(F.min("TYPE").alias("_type"), F.collect_set("TYPE").alias("_types"))
    )
    per_call = landings.groupBy("INCIDENT_NUMBER").agg(
        F.count("*").alias("landings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_types")))).cast("long").alias("types"),
        F.min_by(F.struct("_type"), "_INGESTED_AT_UTC")["_type"].alias("first_type"),
        F.max_by(F.struct("_type"), "_INGESTED_AT_UTC")["_type"].alias("latest_type"),
    )
    return per_call.filter(F.col("types") >= 2)


PAGE_COLUMNS = ["incident_number", "incident_timestamp", "incident_type", "address", "latitude", "longitude", "ingested_at_utc"]
# Rows equal in all of these are interchangeable.
PAGE_ORDER = ["incident_timestamp", "incident_number", "ingested_at_utc", "incident_type", "address", "latitude", "longitude"]


#: Buckets of one histogram of call times, and rows that are sorted at once rather than counted more finely.
TIME_BUCKETS, SORTED_ROWS = 1_000, 1_000_000


def _times_around(calls: DataFrame, time: Column, low: int, high: int, position: int) -> tuple[int, int, int]:
    """A short span of times (first, end) that holds the call at a position, and the number of calls before it.

    A histogram tells which bucket the position is in; while that holds many
    calls, it is counted again in finer buckets.
    """
    before, size = 0, None
    while size is None or (size > SORTED_ROWS and high - low > 1):
        width = -(-(high - low) // TIME_BUCKETS)
        bucket = F.call_function("div", time - low, F.lit(width)).alias("bucket")
        counts = sorted(calls.where((time >= low) & (time < high)).groupBy(bucket).count().collect())
        for number, size in counts:
            if before + size >= position:
                break
            before += size
        low, high = low + number * width, min(low + (number + 1) * width, high)
    return low, high, before


def _narrow_to_page(calls: DataFrame, offset: int, limit: int) -> tuple[DataFrame, int]:
    """Calls of the times that can be on a page, and the number of all calls before these."""
    time = F.unix_micros(F.col("incident_timestamp").cast("timestamp"))
    low, high, number = calls.agg(F.min(time), F.max(time) + 1, F.count(time)).first()
    if offset >= number or limit < 1:
        return calls.limit(0), 0
    first, _, before = _times_around(calls, time, low, high, offset + 1)
    _, end, _ = _times_around(calls, time, low, high, min(offset + limit, number))
    return calls.where((time >= first) & (time < end)), before


def ordered_call_page(calls: DataFrame, offset: int = 5000, limit: int = 5000, partitions: int | None = None) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of the calls in time order.

    Rows sort by ``PAGE_ORDER``, ascending with NULLs last; ``position`` is
    1-based over all rows.  Calls are only counted by time, except for those
    around the page, which are sorted.  That sort is range-partitioned, and one
    count per partition gives each partition's first position, so no task holds
    more than its share of rows even where very many calls have one time.  The
    sorted rows are checkpointed once, so both passes see the same order.
    """
    calls, before = _narrow_to_page(calls.select(*PAGE_COLUMNS), offset, limit)
    spark = calls.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_last() for c in PAGE_ORDER]
    rows = calls.repartitionByRange(n, *order).sortWithinPartitions(*order)
    rows = cut_lineage(rows.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), 33)
    starts, wanted, start = {}, [], before
    for r in sorted(rows.groupBy(part.alias("part")).count().collect()):
        starts[r.part] = start
        if start < offset + limit and start + r["count"] > offset:
            wanted.append(r.part)
        start += r["count"]
    start_of = F.element_at(F.create_map(*[F.lit(x) for p in wanted for x in (p, starts[p])]), part) if wanted else F.lit(0)
    position = start_of + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    page = rows.filter(part.isin(wanted)).withColumn("position", position.cast("long"))
    return page.filter(F.col("position").between(offset + 1, offset + limit)).select("position", *PAGE_COLUMNS)


# Reference SQL (DuckDB, tables registered as views under their names).
# Deduplicated, cleaned calls: the latest landing per call number (rows
# without a number kept once each), then the ISO time parse and the
# coordinate fallback (DuckDB lists are 1-based).
DEDUPLICATED_CALLS_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY INCIDENT_NUMBER,
      CASE WHEN INCIDENT_NUMBER IS NULL THEN
        struct_pack(d := DATETIME, t := TYPE, a := ADDRESS, la := LATITUDE, lo := LONGITUDE,
                    r := REPORT_LOCATION, i := _INGESTED_AT_UTC, p := landed_path) END
    ORDER BY _INGESTED_AT_UTC DESC, landed_path DESC, DATETIME ASC NULLS LAST, TYPE ASC NULLS LAST,
             ADDRESS ASC NULLS LAST, LATITUDE ASC NULLS LAST, LONGITUDE ASC NULLS LAST) AS rn
  FROM fire_calls),
latest AS (SELECT * FROM ranked WHERE rn = 1),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(DATETIME, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN try_cast(replace(DATETIME, 'T', ' ') AS TIMESTAMP) END AS ts,
    coalesce(CAST(LATITUDE AS DOUBLE), REPORT_LOCATION.coordinates[2]) AS lat,
    coalesce(CAST(LONGITUDE AS DOUBLE), REPORT_LOCATION.coordinates[1]) AS lon
  FROM latest)
SELECT * FROM timed WHERE ts IS NOT NULL
"""

HOUR_WEEKDAY_PROFILE_SQL = f"""
WITH calls AS ({DEDUPLICATED_CALLS_SQL}),
cells AS (SELECT CAST(isodow(ts) AS BIGINT) AS day_of_week, CAST(hour(ts) AS BIGINT) AS hour_of_day,
                 count(*) AS calls FROM calls GROUP BY 1, 2)
SELECT day_of_week, hour_of_day, calls, calls / sum(calls) OVER () AS share FROM cells
"""

GRID_CELL_COUNTS_SQL = f"""
WITH calls AS ({DEDUPLICATED_CALLS_SQL})
SELECT CAST(year(ts) AS BIGINT) AS incident_year, CAST(floor(lon * 64) AS BIGINT) AS cell_x,
       CAST(floor(lat * 64) AS BIGINT) AS cell_y, count(*) AS calls
FROM calls WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_CALL_ADDRESSES_SQL = rf"""
WITH calls AS ({DEDUPLICATED_CALLS_SQL}),
keyed AS (SELECT NULLIF(upper(trim(regexp_replace(ADDRESS, '\s+', ' ', 'g'))), '') AS address_key, ts FROM calls),
counted AS (SELECT address_key, count(*) AS calls, min(ts) AS first_call, max(ts) AS last_call
            FROM keyed WHERE address_key IS NOT NULL GROUP BY address_key)
SELECT row_number() OVER (ORDER BY calls DESC, address_key ASC) AS position, address_key, calls, first_call, last_call
FROM counted ORDER BY calls DESC, address_key ASC LIMIT 20
"""

CALL_REVISION_REPORT_SQL = """
WITH landings AS (
  SELECT INCIDENT_NUMBER, _INGESTED_AT_UTC, min(TYPE) AS type_
  FROM fire_calls WHERE INCIDENT_NUMBER IS NOT NULL GROUP BY 1, 2),
per_call AS (
  SELECT INCIDENT_NUMBER, count(*) AS landings,
         arg_min(type_, _INGESTED_AT_UTC) AS first_type, arg_max(type_, _INGESTED_AT_UTC) AS latest_type
  FROM landings GROUP BY 1),
types AS (
  SELECT INCIDENT_NUMBER, count(DISTINCT TYPE) AS types
  FROM fire_calls WHERE INCIDENT_NUMBER IS NOT NULL GROUP BY 1)
SELECT p.INCIDENT_NUMBER, p.landings, t.types, p.first_type, p.latest_type
FROM per_call p JOIN types t USING (INCIDENT_NUMBER) WHERE t.types >= 2
"""


def call_location_clusters(calls: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Group call points into ``k`` spatial clusters with Spark's k-means.

    Uses MLlib's distributed k-means (k-means|| initialisation), so each
    iteration is one pass with a map-side combine of per-cluster sums; only
    the ``k`` centres travel to the driver.  Points at latitude and
    longitude 0 are placeholders, not locations, and are left out.  One row
    per cluster: centre, number of calls and the within-cluster sum of
    squared distances (degrees squared).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = calls.filter(
        F.col("incident_geography").isNotNull() & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    ).select("longitude", "latitude")
    features = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    centres = model.clusterCenters()
    spark = calls.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster long, center_lon double, center_lat double",
    )
    assigned = model.transform(features).select(F.col("cluster").cast("long"), "longitude", "latitude")
    joined = assigned.join(F.broadcast(centre_df), "cluster")
    sq = (F.col("longitude") - F.col("center_lon")) ** 2 + (F.col("latitude") - F.col("center_lat")) ** 2
    stats = joined.groupBy("cluster", "center_lon", "center_lat").agg(
        F.count("*").alias("calls"), F.sum(sq).alias("within_sum_of_squares")
    )
    return stats.select(
        F.col("cluster").alias("cluster_id"), "center_lon", "center_lat", "calls", "within_sum_of_squares"
    )

INGESTION_LAG_PROFILE_SQL = r"""
WITH cleaned AS (
  SELECT INCIDENT_NUMBER AS n,
         CASE WHEN regexp_full_match(DATETIME, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN try_cast(replace(DATETIME, 'T', ' ') AS TIMESTAMP) END AS ts,
         CAST(_INGESTED_AT_UTC AS TIMESTAMP) AS landed
  FROM fire_calls),
per_call AS (
  SELECT n, min(landed) AS landed, min(ts) AS call_time FROM cleaned
  WHERE ts IS NOT NULL AND n IS NOT NULL GROUP BY n),
lags AS (
  SELECT date_trunc('month', call_time) AS incident_month,
         (epoch_us(landed) - epoch_us(call_time)) / 3.6e9 AS lag FROM per_call)
SELECT incident_month, count(*) AS calls, count(*) FILTER (WHERE lag > 168) AS late_calls,
       quantile_disc(lag, 0.5) AS median_lag_hours, max(lag) AS max_lag_hours
FROM lags GROUP BY incident_month
"""

DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH calls AS ({DEDUPLICATED_CALLS_SQL}),
daily AS (SELECT CAST(ts AS DATE) AS d, count(*) AS n FROM calls GROUP BY 1),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM daily),
calendar AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
filled AS (SELECT c.d, coalesce(n, 0) AS calls FROM calendar c LEFT JOIN daily USING (d)),
stats AS (
  SELECT d, calls,
         count(*) OVER w AS k, avg(calls) OVER w AS baseline_mean, stddev_samp(calls) OVER w AS baseline_stddev
  FROM filled WINDOW w AS (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT d AS incident_date, calls, baseline_mean, baseline_stddev,
       CASE WHEN baseline_stddev <> 0 THEN (calls - baseline_mean) / baseline_stddev END AS z_score,
       CASE WHEN baseline_stddev <> 0 THEN (calls - baseline_mean) / baseline_stddev END >= 3 AS is_anomaly
FROM stats WHERE k = 28
"""


def _assigned_sql(calls_sql: str) -> str:
    """Calls (``calls_sql`` with ``lat``/``lon``) joined to the latest tracts that contain them."""
    from sirenscope.plans.enrich import CONTAINMENT_SQL, _latest_tracts_cte

    return (
        "WITH "
        + _latest_tracts_cte()
        + f""",
cleaned AS (
  SELECT * EXCLUDE (LATITUDE, LONGITUDE), LATITUDE AS lat_text, LONGITUDE AS lon_text,
         lon AS longitude, lat AS latitude
  FROM ({calls_sql})),
calls AS (SELECT row_number() OVER () AS call_row, * FROM cleaned),
"""
        + CONTAINMENT_SQL
        + """,
assigned AS (
  SELECT c.*, t.tract_geoid FROM calls c
  LEFT JOIN inside i ON i.call_row = c.call_row LEFT JOIN tracts t ON t.tract_row = i.tract_row)
"""
    )


TOP_TYPES_PER_TRACT_SQL = _assigned_sql(DEDUPLICATED_CALLS_SQL) + """,
counts AS (
  SELECT tract_geoid, TYPE AS incident_type, count(*) AS calls FROM assigned
  WHERE tract_geoid IS NOT NULL AND TYPE IS NOT NULL GROUP BY 1, 2)
SELECT tract_geoid, incident_type, type_rank, calls, share FROM (
  SELECT *, row_number() OVER (PARTITION BY tract_geoid ORDER BY calls DESC, incident_type) AS type_rank,
         calls / sum(calls) OVER (PARTITION BY tract_geoid) AS share
  FROM counts)
WHERE type_rank <= 3
"""

TRACT_MONTHLY_CALLS_SQL = _assigned_sql(DEDUPLICATED_CALLS_SQL) + """
SELECT tract_geoid, date_trunc('month', ts) AS incident_month, count(*) AS calls FROM assigned GROUP BY 1, 2
"""

_CLEANED_RAW_CALLS_SQL = r"""
SELECT * FROM (
  SELECT *,
    CASE WHEN regexp_full_match(DATETIME, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN try_cast(replace(DATETIME, 'T', ' ') AS TIMESTAMP) END AS ts,
    coalesce(CAST(LATITUDE AS DOUBLE), REPORT_LOCATION.coordinates[2]) AS lat,
    coalesce(CAST(LONGITUDE AS DOUBLE), REPORT_LOCATION.coordinates[1]) AS lon
  FROM fire_calls)
WHERE ts IS NOT NULL
"""

COORDINATE_QUALITY_AUDIT_SQL = _assigned_sql(_CLEANED_RAW_CALLS_SQL) + """
SELECT CAST(year(ts) AS BIGINT) AS incident_year, count(*) AS calls,
       count(*) FILTER (WHERE lat_text IS NOT NULL AND lon_text IS NOT NULL) AS from_text,
       count(*) FILTER (WHERE (lat_text IS NULL AND REPORT_LOCATION.coordinates[2] IS NOT NULL)
                           OR (lon_text IS NULL AND REPORT_LOCATION.coordinates[1] IS NOT NULL)) AS used_fallback,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS without_point,
       count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_point,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND tract_geoid IS NULL) AS outside_tracts
FROM assigned GROUP BY 1
"""

HEAVY_HITTER_ADDRESSES_SQL = rf"""
WITH calls AS ({DEDUPLICATED_CALLS_SQL}),
keyed AS (SELECT NULLIF(upper(trim(regexp_replace(ADDRESS, '\s+', ' ', 'g'))), '') AS address_key FROM calls),
counts AS (SELECT address_key, count(*) AS calls FROM keyed WHERE address_key IS NOT NULL GROUP BY 1)
SELECT address_key, CAST(calls AS DOUBLE) AS estimated_calls FROM counts
WHERE calls >= 0.01 * (SELECT sum(calls) FROM counts)
"""

DAILY_VOLUME_QUANTILES_SQL = f"""
WITH calls AS ({DEDUPLICATED_CALLS_SQL}),
daily AS (SELECT TYPE AS t, CAST(ts AS DATE) AS d, count(*) AS n FROM calls WHERE TYPE IS NOT NULL GROUP BY 1, 2),
span AS (SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM calls),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
types AS (SELECT DISTINCT t FROM daily),
filled AS (
  SELECT types.t, cal.d, coalesce(daily.n, 0) AS n
  FROM types CROSS JOIN cal LEFT JOIN daily ON daily.t = types.t AND daily.d = cal.d),
ranked AS (
  SELECT t, n, row_number() OVER (PARTITION BY t ORDER BY n) AS r, count(*) OVER (PARTITION BY t) AS cnt FROM filled)
SELECT t AS incident_type, max(cnt) AS days,
       CAST(max(n) FILTER (WHERE r = ceil(0.5 * cnt)) AS DOUBLE) AS p50,
       CAST(max(n) FILTER (WHERE r = ceil(0.9 * cnt)) AS DOUBLE) AS p90,
       CAST(max(n) FILTER (WHERE r = ceil(0.99 * cnt)) AS DOUBLE) AS p99
FROM ranked GROUP BY t
"""


def _ordered_page_sql(offset: int = 5000, limit: int = 5000) -> str:
    from sirenscope.plans.clean import CLEAN_INCIDENTS_SQL

    return f"""
SELECT position, incident_number, incident_timestamp, incident_type, address, latitude, longitude, ingested_at_utc
FROM (
  SELECT *, row_number() OVER (ORDER BY incident_timestamp ASC NULLS LAST, incident_number ASC NULLS LAST,
                                        ingested_at_utc ASC NULLS LAST, incident_type ASC NULLS LAST,
                                        address ASC NULLS LAST) AS position
  FROM ({CLEAN_INCIDENTS_SQL}))
WHERE position > {offset} AND position <= {offset + limit}
"""


ORDERED_CALL_PAGE_SQL = _ordered_page_sql()
