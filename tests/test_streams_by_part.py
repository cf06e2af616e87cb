"""Streams that read only the months they need, and alerts for doctors without visits."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from fieldforce.plans.upsert import merge_deliveries, read_keyed
from fieldforce.streaming.keyed import parts_of_batch, write_batch_rows
from tests.helpers import frame, rx


def test_a_batch_reads_only_its_own_months(spark, tmp_path):
    table = str(tmp_path / "current")
    merge_deliveries(spark, frame(spark, "prescriptions", [rx("H1", "P1", "2025-01", 5), rx("H1", "P1", "2025-02", 6)]), table)
    merge_deliveries(spark, frame(spark, "prescriptions", [rx("H2", "P1", "2025-02", 7), rx("H2", "P1", "?", 1)]), table)
    assert sorted(parts_of_batch(spark, table, 1)) == [0, 202502]
    rows = read_keyed(spark, table, [202502])
    assert {(r.hcp_id, r.month, r.rx_count) for r in rows.collect()} == {("H1", "2025-02", 6), ("H2", "2025-02", 7)}
    for folder in tmp_path.glob("current/*/part=202501/*.parquet"):
        folder.write_bytes(b"")  # a job that read this month would fail
    assert rows.count() == 2


def test_a_batch_writes_few_files_for_a_part(spark, tmp_path):
    rows = spark.range(1200, numPartitions=8).withColumn("month_no", F.col("id") % 12)
    write_batch_rows(rows, 0, str(tmp_path / "table"), part=F.col("month_no").cast("int"))
    assert spark.read.parquet(str(tmp_path / "table")).count() == 1200
    assert len(list((tmp_path / "table").rglob("*.parquet"))) == 12
