"""Landing rows under their load dates."""

from pyspark.sql import functions as F

from sirenscope.sinks.landing import append_by_load_date, read_landing


def test_a_load_date_gets_one_file_and_not_one_from_every_task(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).withColumn("day", F.date_add(F.lit("2024-01-30").cast("date"), (F.col("id") % 5).cast("int")))
    for times in (1, 2):
        append_by_load_date(rows, str(tmp_path), F.col("day").cast("timestamp"))
        landed = read_landing(spark, str(tmp_path), rows.schema)
        assert landed.count() == 400 * times and landed.where("load_month = '01' and load_day = '30'").count() == 80 * times
        assert len(landed.inputFiles()) == 5 * times
