"""Every job with expected-result SQL returns exactly what the SQL returns."""

import pytest

from mobilog.plans import jobs
from mobilog.plans.expected_sql import EXPECTED_SQL
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, name, scale):
    root = data_dir(scale)
    df = getattr(jobs, name)(spark, root)
    got = spark_rows(df)
    want = duckdb_rows(EXPECTED_SQL[name], root, df.columns)
    assert got == want, diff(got, want)
