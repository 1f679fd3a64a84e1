"""Jobs that fetch from a recorded archive against their reference SQL, and its odd replies."""


import pytest
from compare import assert_same_rows, data_dir

from obsmart.jobs import archive


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", ["fetch_responses", "backfill_last_days"])
def test_archive_job_matches_sql(spark, name, scale):
    sql = getattr(archive, name.upper() + "_SQL")
    assert assert_same_rows(getattr(archive, name)(spark, data_dir(scale)), sql, data_dir(scale)) > 0
