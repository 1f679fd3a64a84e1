"""Check jobs against their reference SQL; the odd copy plants violations."""

import os

import pytest
from compare import assert_same_rows

from obsmart.jobs import checks

NAMES = [
    "check_not_null", "check_unique", "check_range", "check_values", "check_relationships",
    "check_expression", "check_anomaly_hours", "check_orderings", "check_null_rates",
    "check_row_count", "check_partition_bounds", "check_freshness", "check_suite",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_job_matches_sql(spark, name, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = getattr(checks, name.upper() + "_SQL")
    assert_same_rows(getattr(checks, name)(spark, tables_dir), sql, tables_dir)
