"""Weekly search for areas where calls have lately surged.

A space-time permutation scan: an area is a tract with all tracts up to some
distance around it, a period is the last few weeks.  How many calls an area
should have in a period follows from its share of the year and the period's
share of the city, so neither busy places nor busy seasons count as surges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.session import cut_lineage

#: A Monday from which weeks are numbered.
FIRST_MONDAY = "1970-01-05"
#: Scores closer than this are taken as equal.
TIE = 1e-9

_FOUND = "week long, tract_geoids array<string>, weeks long, calls long, expected_calls double, score double"


def _distances(latitude: np.ndarray, longitude: np.ndarray, centre: int) -> np.ndarray:
    """Great-circle distances to one point, as the haversine of the angle (which grows with it)."""
    return (
        np.sin((latitude - latitude[centre]) / 2) ** 2
        + np.cos(latitude) * np.cos(latitude[centre]) * np.sin((longitude - longitude[centre]) / 2) ** 2
    )


def strongest_surge(rows: pd.DataFrame) -> pd.DataFrame:
    """The area and period with the highest score of one week.

    ``rows`` has one row per tract: ``week``, ``tract_geoid``, centroid, ``calls``
    of the whole time span and ``recent``, its calls in the last 1, 2, ... weeks.
    """
    rows = rows.sort_values("tract_geoid")
    names, calls = rows["tract_geoid"].to_numpy(), rows["calls"].to_numpy(np.int64)
    recent = np.stack(rows["recent"].to_numpy()).astype(np.int64)
    latitude, longitude = (np.radians(rows[x].to_numpy(np.float64)) for x in ("latitude", "longitude"))
    every, every_recent = calls.sum(), recent.sum(axis=0)
    best, found = 0.0, []
    for centre in np.flatnonzero(np.isfinite(latitude + longitude)):
        distance = _distances(latitude, longitude, centre)
        order = np.argsort(distance, kind="stable")
        order = order[: np.isfinite(distance).sum()]
        inside, c = calls[order].cumsum(), recent[order].cumsum(axis=0)
        # Tracts at equal distance belong to the same areas.
        whole = np.append(np.diff(distance[order]) > 0, True) & (2 * inside <= every)
        size, weeks = np.nonzero(whole[:, None] & (c * every > inside[:, None] * every_recent))
        if not len(size):
            continue
        c, expected = c[size, weeks], inside[size] * every_recent[weeks] / every
        score = c * np.log(c / expected) + (every - c) * np.log((every - c) / (every - expected))
        best = max(best, score.max())
        for i in np.flatnonzero(score >= best - TIE):
            area = sorted(names[order[: size[i] + 1]])
            found.append((len(area), int(weeks[i]) + 1, area, int(c[i]), float(expected[i]), float(score[i])))
    tied = [x for x in found if x[-1] >= best - TIE]
    columns = ["week", "tract_geoids", "weeks", "calls", "expected_calls", "score"]
    return pd.DataFrame([(rows["week"].iloc[0], *min(tied)[2:3], min(tied)[1], *min(tied)[3:])] if tied else [], columns=columns)


def weekly_hotspot_scan(assigned: DataFrame, tracts: DataFrame, history_weeks: int = 52, longest_weeks: int = 4) -> DataFrame:
    """For each week the area whose calls of the last weeks most exceed what place and season explain.

    ``assigned`` are calls with their tract.  Weeks start on Monday; the first
    one reported is the ``history_weeks``-th with data.  A week without any
    excess has no row.  Ties go to fewer tracts, then fewer weeks, then the
    smaller list of tracts.  A task holds one week's figures per tract, whatever
    the number of calls.
    """
    week = F.floor(F.datediff(F.to_date("incident_timestamp"), F.lit(FIRST_MONDAY)) / 7)
    weekly = cut_lineage(assigned.where("tract_geoid is not null").groupBy("tract_geoid", week.alias("week")).agg(F.count("*").alias("calls")))
    first, last = weekly.agg(F.min("week"), F.max("week")).first()
    reported = range(0) if first is None else range(first + history_weeks - 1, last + 1)
    begin, end = (F.lit(x).cast("long") for x in ((reported[0], reported[-1]) if reported else (None, None)))

    def of_weeks(low, high):
        return F.explode(F.when(low <= high, F.sequence(low, high)))

    # Each week counts towards the reports of the year that follows it.
    spread = weekly.select(
        "tract_geoid", "calls", F.col("week").alias("at"), of_weeks(F.greatest("week", begin), F.least(F.col("week") + history_weeks - 1, end)).alias("week")
    )
    age = F.col("week") - F.col("at")
    recent = F.array(*[F.sum(F.when(age < n, F.col("calls")).otherwise(0)) for n in range(1, longest_weeks + 1)])
    sums = spread.groupBy("tract_geoid", "week").agg(F.sum("calls").alias("calls"), recent.alias("recent"))
    places = tracts.select(
        "tract_geoid", F.col("centroid_latitude").alias("latitude"), F.col("centroid_longitude").alias("longitude"), of_weeks(begin, end).alias("week")
    )
    none = F.array_repeat(F.lit(0).cast("long"), longest_weeks)
    figures = places.join(sums, ["tract_geoid", "week"], "left").select(
        "week", "tract_geoid", "latitude", "longitude", F.coalesce("calls", F.lit(0)).alias("calls"), F.coalesce("recent", none).alias("recent")
    )
    # The rows are few but the search is not, so weeks are spread over tasks by number instead of size.
    found = figures.repartition(len(reported) // 16 + 1, "week").groupBy("week").applyInPandas(strongest_surge, _FOUND)
    start = F.date_add(F.lit(FIRST_MONDAY).cast("date"), (F.col("week") * 7).cast("int"))
    return found.select(start.alias("week_start"), "tract_geoids", "weeks", "calls", "expected_calls", "score")
