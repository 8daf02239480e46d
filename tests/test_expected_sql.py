"""Every job that has a DuckDB statement of its result matches it on the test tables."""

import pytest

from rentgauge.plans import expected_sql, expected_sql_names
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tests.jobs import JOBS


@pytest.mark.parametrize("name", expected_sql_names())
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, name, sf):
    root = data_dir(sf)
    assert_same_rows(JOBS[name](spark, root), duck(root), expected_sql(name))
