"""Landing and raw jobs against their reference SQL."""

import os

import pytest
from compare import assert_same_rows

from obsmart.jobs import landing

CASES = [
    ("scan_snapshots", landing.SCAN_SNAPSHOTS_SQL),
    ("latest_snapshot", landing.LATEST_SNAPSHOT_SQL),
    ("derive_raw", landing.DERIVE_RAW_SQL),
    ("replay_counts", landing.REPLAY_COUNTS_SQL),
    ("raw_as_of", landing.RAW_AS_OF_SQL),
    ("replace_partition", landing.REPLACE_PARTITION_SQL),
    ("slice_stats", landing.SLICE_STATS_SQL),
    ("ingest_profile", landing.INGEST_PROFILE_SQL),
    ("feed_coverage", landing.FEED_COVERAGE_SQL),
    ("revision_profile", landing.REVISION_PROFILE_SQL),
    ("snapshot_revisions", landing.SNAPSHOT_REVISIONS_SQL),
    ("feed_summary", landing.FEED_SUMMARY_SQL),
    ("prune_snapshots", landing.PRUNE_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_job_matches_sql(spark, name, sql, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(landing, name)(spark, tables_dir), sql, tables_dir)


def test_revisions_are_profiled_with_one_shuffle_of_the_rows(spark, sf001, monkeypatch):
    from obsmart.plans import raw

    monkeypatch.setattr(raw, "ROWS_PER_TASK", 1000)
    plan = landing.revision_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") - plan.count("hashpartitioning(age_days") == 1
    assert "Join" not in plan
