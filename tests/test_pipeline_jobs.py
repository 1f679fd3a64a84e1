"""Writing pipeline jobs against their reference SQL."""

import os

import pytest
from compare import assert_same_rows

from obsmart.jobs import pipeline

NAMES = [
    "fact_upsert", "reconcile_trailing_days", "backfill_range", "backfill_resume", "full_rebuild",
    "bootstrap_warehouse", "rebuild_equivalence", "land_snapshots", "ingest_day",
    "verified_load", "revise_marts",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pipeline_job_matches_sql(spark, name, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = getattr(pipeline, name.upper() + "_SQL")
    assert_same_rows(getattr(pipeline, name)(spark, tables_dir), sql, tables_dir)
