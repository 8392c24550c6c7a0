"""Estimates, samples, geometry and graph reports against exact or brute-force results."""

import math

from pyspark.sql import functions as F

from sirenscope import jobs
from sirenscope.functions import geometry as G
from sirenscope.functions.text import address_key
from sirenscope.functions.timestamps import truncate
from sirenscope.plans import calls as calls_plans
from sirenscope.plans import reports, tracts


def test_distinct_address_estimates_within_bounds(spark, small_dir):
    deduped = jobs._deduplicated_calls(spark, small_dir)
    est = {r["incident_month"]: r["distinct_addresses"] for r in calls_plans.approx_distinct_addresses(deduped).collect()}
    exact = {
        r["m"]: r["n"]
        for r in deduped.withColumn("k", address_key(F.col("address")))
        .filter(F.col("k").isNotNull())
        .groupBy(truncate("month", F.col("incident_timestamp")).alias("m"))
        .agg(F.countDistinct("k").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    errors = [abs(est[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_stratified_sample_is_reproducible_and_balanced(spark, small_dir):
    deduped = jobs._deduplicated_calls(spark, small_dir)
    fraction = 0.2
    a = calls_plans.stratified_call_sample(deduped, fraction, seed=7)
    b = calls_plans.stratified_call_sample(deduped.repartition(5), fraction, seed=7)
    key = ["incident_number", "incident_timestamp", "incident_type", "address", "latitude", "longitude"]
    assert sorted(map(str, a.select(key).collect())) == sorted(map(str, b.select(key).collect()))
    sizes = {r["incident_type"]: r["count"] for r in deduped.groupBy("incident_type").count().collect()}
    kept = {r["incident_type"]: r["count"] for r in a.groupBy("incident_type").count().collect()}
    for t, n in sizes.items():
        k = kept.get(t, 0)
        assert abs(k - n * fraction) <= 3 * math.sqrt(n * fraction * (1 - fraction)) + 1, (t, n, k)
    assert a.exceptAll(deduped.select(key)).count() == 0


def test_neighbors_need_shared_length(spark):
    # Made-up unit squares: a and b share a full edge, c meets b along half
    # of b's edge with its own vertices elsewhere, d touches a at one corner.
    shapes = spark.createDataFrame(
        [
            ("a", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"),
            ("b", "POLYGON ((1 0, 2 0, 2 1, 1 1, 1 0))"),
            ("c", "POLYGON ((2 0.5, 3 0.5, 3 1.5, 2 1.5, 2 0.5))"),
            ("d", "POLYGON ((-1 1, 0 1, 0 2, -1 2, -1 1))"),
        ],
        "tract_geoid string, wkt string",
    ).select("tract_geoid", G.parse_wkt_polygon(F.col("wkt")).alias("tract_geography"))
    got = {(r["tract_a"], r["tract_b"]): round(r["shared_length"], 9) for r in tracts.tract_neighbors(shapes, 4).collect()}
    assert got == {("a", "b"): 1.0, ("b", "c"): 0.5}


def test_hot_clusters_follow_hot_neighbors_only(spark):
    per_capita = spark.createDataFrame(
        [("a", 2024, 1, 5), ("b", 2024, 1, 7), ("c", 2024, 1, 1), ("d", 2024, 1, 4), ("e", 2024, 3, 9), ("a", 2023, 1, 2)],
        "tract_geoid string, census_year long, incident_burden_quintile long, total_incidents long",
    )
    neighbors = spark.createDataFrame(
        [("a", "b", 1.0), ("b", "c", 1.0), ("c", "e", 1.0), ("d", "e", 1.0)], "tract_a string, tract_b string, shared_length double"
    )
    got = {r["tract_geoid"]: (r["cluster_id"], r["cluster_size"], r["cluster_incidents"]) for r in tracts.hot_tract_clusters(per_capita, neighbors, 2024).collect()}
    assert got == {"a": ("a", 3, 13), "b": ("a", 3, 13), "c": ("a", 3, 13), "d": ("d", 1, 4)}


def test_regression_recovers_a_known_plane(spark):
    rows = []
    for i in range(40):
        t, p, w, v = 40.0 + i, float(i % 7), float(i % 5) / 2, 10.0 + (i % 3)
        rows.append((2.0 + 0.5 * t - 1.5 * p + 3.0 * w + 0.25 * v, t, p, w, v))
    daily = spark.createDataFrame(
        rows, "total_incidents double, avg_temperature_f double, total_precipitation_mm double, avg_wind_speed_mps double, avg_visibility_km double"
    )
    got = {r["term"]: r for r in reports.weather_volume_regression(daily).collect()}
    want = {"intercept": 2.0, "avg_temperature_f": 0.5, "total_precipitation_mm": -1.5, "avg_wind_speed_mps": 3.0, "avg_visibility_km": 0.25}
    for term, coef in want.items():
        assert abs(got[term]["coefficient"] - coef) < 1e-6
        assert got[term]["days_used"] == 40 and abs(got[term]["r_squared"] - 1.0) < 1e-9


def test_consecutive_pages_return_every_row_once(spark, data_root):
    cleaned = jobs.clean_incidents(spark, f"{data_root}/odd")
    total = cleaned.count()
    size = total // 3 + 1
    pages = [r for i in range(4) for r in calls_plans.ordered_call_page(cleaned, i * size, size).collect()]
    assert sorted(r.position for r in pages) == list(range(1, total + 1))
    expected = sorted(str(tuple(r)) for r in cleaned.select(*calls_plans.PAGE_COLUMNS).collect())
    assert sorted(str(tuple(r[1:])) for r in pages) == expected


def test_sample_stays_within_its_band_for_every_seed(spark):
    rows = [(f"F{i}", "common" if i % 5 else "rare") for i in range(2000)]
    calls = spark.createDataFrame(rows, "incident_number string, incident_type string").selectExpr(
        "incident_number", "timestamp_ntz '2024-01-01' as incident_timestamp", "incident_type", "'a' as address",
        "1d as latitude", "2d as longitude",
    )
    for seed in range(12):
        kept = {r.incident_type: r["count"] for r in calls_plans.stratified_call_sample(calls, 0.01, seed).groupBy("incident_type").count().collect()}
        for kind, n in (("common", 1600), ("rare", 400)):
            assert abs(kept.get(kind, 0) - n * 0.01) <= 3 * (n * 0.01 * 0.99) ** 0.5 + 1
    edge = calls_plans._draw_of_rank(calls.selectExpr("pmod(xxhash64(incident_number), 1000003) / 1000003 as _draw"), 7, 0.01)
    assert calls.selectExpr("pmod(xxhash64(incident_number), 1000003) / 1000003 as d").filter(F.col("d") < edge).count() == 7


def test_pages_of_finely_counted_times(spark, monkeypatch):
    """Made-up calls, most of them within one second, counted in few buckets."""
    monkeypatch.setattr(calls_plans, "TIME_BUCKETS", 4)
    monkeypatch.setattr(calls_plans, "SORTED_ROWS", 10)
    seconds = [0, 9_000_000.5, *(500 + i / 7e4 for i in range(300)), *[500.25] * 50, *range(600, 650)]
    rows = spark.createDataFrame([(f"F{i:03}", float(x)) for i, x in enumerate(seconds)], "incident_number string, s double")
    others = [F.lit(None).cast(t).alias(c) for c, t in (("incident_type", "string"), ("address", "string"), ("latitude", "double"), ("longitude", "double"))]
    time = F.timestamp_seconds("s").cast("timestamp_ntz")
    calls = rows.select("incident_number", time.alias("incident_timestamp"), *others, time.alias("ingested_at_utc"))
    want = [r.incident_number for r in calls.orderBy("incident_timestamp", "incident_number").collect()]
    for offset, limit in ((0, 7), (150, 40), (160, 1), (390, 100), (0, 1000), (402, 5)):
        page = sorted(calls_plans.ordered_call_page(calls, offset, limit).collect())
        assert [r.position for r in page] == list(range(offset + 1, min(offset + limit, len(want)) + 1))
        assert [r.incident_number for r in page] == want[offset : offset + limit]
    assert calls_plans.ordered_call_page(calls.limit(0)).collect() == []
