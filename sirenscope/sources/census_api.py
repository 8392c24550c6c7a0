"""Yearly census API answers to landed text rows.

An answer is a JSON matrix whose first row is the header.  Values are looked
up by header name, so column order does not matter.  Per year only the latest
valid answer counts; years without one are reported and skipped, and the
scan fails when no year is valid.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from sirenscope.operators.dedup import keep_first

log = logging.getLogger(__name__)

# Census variables requested per tract: total population, median household
# income, then the geography codes.
CENSUS_FIELDS = ["B01003_001E", "B19013_001E", "state", "county", "tract"]
MATRIX = ArrayType(ArrayType(StringType()))


class NoValidCensusYear(RuntimeError):
    """No requested year returned a usable census answer."""


def valid_answers(responses: DataFrame) -> DataFrame:
    """Latest answer per year with status 200, a header and one data row."""
    parsed = responses.select(
        "year", "requested_at", F.from_json(F.col("body"), MATRIX).alias("matrix")
    ).filter((F.col("status") == 200) & (F.size("matrix") >= 2))
    return keep_first(parsed, ["year"], [F.col("requested_at").desc()])


def census_rows_from_answers(answers: DataFrame) -> DataFrame:
    """One text row per data row of each answer, tagged with year and GEOID."""
    rows = answers.select(
        "year",
        F.col("matrix")[0].alias("header"),
        F.explode(F.slice("matrix", 2, F.size("matrix"))).alias("row"),
    )
    values = {
        name: F.when(
            F.array_position("header", name) > 0,
            F.get(F.col("row"), (F.array_position("header", name) - 1).cast("int")),
        )
        for name in CENSUS_FIELDS
    }
    return rows.select(
        *[values[name].alias(name) for name in CENSUS_FIELDS],
        F.col("year").cast("long").alias("year"),
        F.concat(values["state"], values["county"], values["tract"]).alias("geoid"),
    )


def census_response_scan(responses: DataFrame) -> DataFrame:
    """Text census rows from the latest valid answer of each year.

    Reports skipped years in the log and raises ``NoValidCensusYear`` when
    none is valid.  The year lists are a handful of values per survey.
    """
    answers = valid_answers(responses)
    valid_years = {r["year"] for r in answers.select("year").collect()}
    asked_years = {r["year"] for r in responses.select("year").distinct().collect()}
    skipped = sorted(asked_years - valid_years)
    if skipped:
        log.warning("census years skipped, no valid answer: %s", skipped)
    if not valid_years:
        raise NoValidCensusYear("no census year returned a valid answer")
    return census_rows_from_answers(answers)


# Reference SQL (DuckDB) for the scan: the latest valid answer per year,
# values looked up by header name (DuckDB lists are 1-based).
CENSUS_RESPONSE_SCAN_SQL = """
WITH parsed AS (
  SELECT year, requested_at,
         CASE WHEN status = 200 AND json_valid(body) THEN json_transform(body, '[["VARCHAR"]]') END AS m
  FROM census_responses),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY requested_at DESC) AS rn
    FROM parsed WHERE len(m) >= 2)
  WHERE rn = 1),
data AS (SELECT year, m[1] AS header, unnest(m[2:]) AS r FROM latest)
SELECT r[list_position(header, 'B01003_001E')] AS B01003_001E,
       r[list_position(header, 'B19013_001E')] AS B19013_001E,
       r[list_position(header, 'state')] AS state,
       r[list_position(header, 'county')] AS county,
       r[list_position(header, 'tract')] AS tract,
       CAST(year AS BIGINT) AS year,
       r[list_position(header, 'state')] || r[list_position(header, 'county')] || r[list_position(header, 'tract')] AS geoid
FROM data
"""
