"""Repair of days whose log came late, and erasure of devices."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from mobilog.plans import erasure, jobs, repair
from mobilog.sources.tables import read_table
from tests.compare import diff, spark_rows
from tests.conftest import data_dir

START, LATE, END = dt.date(2026, 3, 1), dt.date(2026, 3, 20), dt.date(2026, 3, 31)


def files(folder) -> dict[str, int]:
    return {str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_repair_ends_as_if_the_day_had_been_there(spark, tmp_path):
    root = data_dir("sf0.001")
    log, registry, ranges = (read_table(spark, root, name) for name in ("app_event_log", "device_registry", "active_range_snapshot"))
    tables = str(tmp_path / "tables")
    repair.update_activity_tables(log.where(F.col("dt") != LATE), registry, ranges, tables, START, END)
    before = files(tables)
    changes = repair.update_activity_tables(log, registry, ranges, tables, LATE, END).collect()
    assert {"active_day", "active_range"} <= {r.table_name for r in changes}
    assert all(r.dt >= LATE and r.rows_added + r.rows_removed > 0 for r in changes)

    changed = {(r.table_name, str(r.dt)) for r in changes}
    after = files(tables)
    for path, time in before.items():
        table, day = Path(path).parts[-3], Path(path).parts[-2].removeprefix("dt=")
        assert (table, day) in changed or after.get(path) == time

    within = F.col("dt").between(START, END)
    wanted = {
        "active_day": jobs.daily_active_devices(spark, root).where(within),
        "active_range": jobs.active_range_rolling_snapshots(spark, root, START, END),
        "new_device": jobs.new_device_registration(spark, root).where(F.col("create_date") <= END),
        "retention": jobs.device_retention_detail(spark, root).where(F.date_add("create_date", F.col("retention_day")) <= END),
    }
    for name, rows in wanted.items():
        got, want = spark_rows(spark.read.parquet(f"{tables}/{name}").select(*rows.columns)), spark_rows(rows)
        assert got == want, name + diff(got, want)

    assert repair.update_activity_tables(log, registry, ranges, tables, LATE, END).count() == 0
    assert files(tables) == after


def test_erased_devices_leave_no_rows_and_other_days_stay(spark, tmp_path):
    # Invented rows; one id has spaces around it, one is missing, one differs in case.
    day = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    rows = [("a", 1, day[0]), (" a ", 2, day[0]), ("A", 3, day[0]), (None, 4, day[1]), ("b", 5, day[1]), ("b", 5, day[1]), ("c", 6, day[2])]
    table = spark.createDataFrame(rows, "deviceid string, n int, dt date")
    path = str(tmp_path / "table")

    def request(*ids):
        return spark.createDataFrame([(i,) for i in ids], "deviceid string")

    assert erasure.erase_rows(table, path, request("a ", "a", None)) == (2, 5)
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [3, 4, 5, 5, 6]
    before = files(path)
    assert erasure.erase_rows(table, path, request("a")) == (0, 5)
    assert files(path) == before
    assert erasure.erase_rows(table, path, request("c")) == (1, 4)
    assert {p: t for p, t in files(path).items() if "03-03" not in p} == {p: t for p, t in before.items() if "03-03" not in p}
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [3, 4, 5, 5]


def test_tables_without_days_are_erased_too(spark, tmp_path):
    table = spark.createDataFrame([("a",), ("b",)], "deviceid string")
    path = str(tmp_path / "registry")
    assert erasure.erase_rows(table, path, table.where("deviceid = 'a'"), None) == (1, 1)
    assert erasure.erase_rows(table, path, table.where("deviceid = 'b'"), None) == (1, 0)
    assert spark.read.schema("deviceid string").parquet(path).count() == 0


def test_rows_that_stay_are_written_once(spark, tmp_path, monkeypatch):
    rows = [("a", dt.date(2026, 3, 1)), ("b", dt.date(2026, 3, 1)), ("a", dt.date(2026, 3, 2)), ("b", dt.date(2026, 3, 3))]
    path = str(tmp_path / "table")
    table = spark.createDataFrame(rows, "deviceid string, dt date")
    table.write.partitionBy("dt").parquet(path)
    monkeypatch.setattr(erasure, "stored", None)  # nothing is written aside
    assert erasure.erase_rows(table, path, table.where("deviceid = 'a'")) == (2, 2)
    assert sorted(tuple(r) for r in spark.read.schema(table.schema).parquet(path).collect()) == [rows[1], rows[3]]
