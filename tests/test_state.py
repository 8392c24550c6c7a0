"""Current state of each call from a stream of made-up landings."""

import time

from pyspark.sql import functions as F

from sirenscope.operators.dedup import latest_call_snapshot
from sirenscope.streaming.state import STATE_COLUMNS, current_state, track_call_state


def _calls(spark, rows, number, landed, path, kind, address):
    return spark.range(rows).selectExpr(
        f"{number} as INCIDENT_NUMBER", "'2024-01-01T10:00:00' as DATETIME", f"{kind} as TYPE", f"{address} as ADDRESS", "'' as LATITUDE",
        "string(null) as LONGITUDE", f"timestamp '2024-01-02 00:00:00' + make_interval(0, 0, 0, {landed}) as _INGESTED_AT_UTC", f"{path} as landed_path",
    )


def test_many_calls_and_equal_landings_within_two_minutes(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    # Few numbers with many rows of equal landing times and paths that begin alike, then many numbers.
    ties = _calls(
        spark, 3000, "concat('T', id % 50)", "cast(id % 3 as int)", "concat('a', repeat('b', cast(id % 7 % 3 as int)), if(id % 11 < 5, 'é', ''))",
        "if(id % 5 = 0, null, concat('t', id % 13))", "if(id % 17 = 0, null, repeat('x', cast(id % 4 as int)))",
    )
    parts = [ties.where("TYPE is null or TYPE < 't3'"), ties.union(_calls(spark, 200_000, "concat('F', id)", "0", "'a'", "'Aid'", "''"))]
    start = time.monotonic()
    for i, part in enumerate(parts):
        part.write.parquet(f"{landing}/{i}")
        track_call_state(spark, landing, part.schema, table, str(tmp_path / "checkpoint"))
    found, want = current_state(spark, table), latest_call_snapshot(parts[1]).select(STATE_COLUMNS)
    assert found.count() == 200_050
    assert found.exceptAll(want).count() == 0
    assert found.where(F.col("TYPE").isNull()).count() == want.where(F.col("TYPE").isNull()).count()
    assert time.monotonic() - start < 120
