"""Jobs that keep tables: what they return is stored, and a rerun leaves the tables as they were."""

import pytest

from mobilog.plans import jobs
from mobilog.sources.sinks import append_rows, overwrite_partitions, replace_partitions
from tests.compare import spark_rows
from tests.conftest import data_dir

KEEPING = """wash_event_log split_event_sessions quarantine_rejected_events enrich_event_detail enrich_event_detail_without_dimension
    grow_geo_dimension validate_area_tree session_aggregation_daily visit_count_by_province session_traffic_cube daily_active_devices
    active_range_daily_update active_range_backfill max_active_streak_report active_streak_band_report silent_device_report
    new_device_registration new_device_daily_count device_retention_detail buy_funnel_progress funnel_daily_all_definitions
    first_touch_attribution first_touch_attribution_on_detail quarantine_rejected_funnels""".split()


@pytest.mark.parametrize("name", KEEPING)
def test_a_rerun_leaves_the_table_equal(spark, tmp_path, name):
    job = getattr(jobs, name)
    first = spark_rows(job(spark, data_dir("sf0.001"), tables=str(tmp_path)))
    assert len(list(tmp_path.iterdir())) >= 1
    assert spark_rows(job(spark, data_dir("sf0.001"), tables=str(tmp_path))) == first


def test_models_of_attribution_share_a_table(spark, tmp_path):
    root = data_dir("sf0.001")
    first = spark_rows(jobs.first_touch_attribution(spark, root, tables=str(tmp_path)))
    both = spark_rows(jobs.attribution_last_touch(spark, root, tables=str(tmp_path)))
    assert both - first == spark_rows(jobs.attribution_last_touch(spark, root))
    assert max(both.values()) > 1  # equal rows are all kept


def test_the_area_dimension_is_never_replaced(spark, tmp_path):
    jobs.build_area_geo_dimension(spark, data_dir("sf0.001"), tables=str(tmp_path))
    with pytest.raises(FileExistsError):
        jobs.build_area_geo_dimension(spark, data_dir("sf0.001"), tables=str(tmp_path))


def test_repeated_rows_survive_and_reruns_add_none(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "day int, name string")
    more = spark.createDataFrame([(3, "a"), (3, "a"), (3, "b")], "day int, name string")
    for _ in range(2):
        append_rows(rows, f"{tmp_path}/appended")
        append_rows(more, f"{tmp_path}/appended")
        replace_partitions(rows, f"{tmp_path}/replaced", ["day"])
        replace_partitions(more, f"{tmp_path}/replaced", ["day"])
    for table in ("appended", "replaced"):
        assert spark_rows(spark.read.parquet(f"{tmp_path}/{table}").select("day", "name")) == spark_rows(rows.union(more))


def test_overwriting_many_partitions_computes_one_figure_a_row(spark, tmp_path, monkeypatch):
    kind, figures = type(spark.range(1)), []
    observe = kind.observe

    def counted(df, observation, *exprs):
        figures.append(len(exprs))
        return observe(df, observation, *exprs)

    monkeypatch.setattr(kind, "observe", counted)
    rows = spark.createDataFrame([(i, i % 7) for i in range(70)], "n int, part int")
    overwrite_partitions(rows, str(tmp_path), range(7), "part")
    overwrite_partitions(rows.where("part > 2"), str(tmp_path), range(6), "part")
    assert figures == [1, 1]
    left = spark.read.schema("n int, part int").parquet(str(tmp_path))
    assert sorted(r.part for r in left.select("part").distinct().collect()) == [3, 4, 5, 6]
