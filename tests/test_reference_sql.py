"""Every job that has reference SQL returns the same rows as DuckDB running it over the same tables."""

import pytest

from driftway import jobs
from driftway.oracle import reference_sql, reference_sql_files
from tests.compare import assert_same

JSON_COLUMNS = ("items", "tags")
ORDERED = {"processing_ids", "sample_staging", "table_census"}


@pytest.mark.parametrize("name", sorted(reference_sql_files()))
@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, reference_sql(name), folder, json_cols=JSON_COLUMNS, ordered=name in ORDERED)
