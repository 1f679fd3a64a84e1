"""Ingest jobs against SQL where it can state them, and against the
plain-Python payload reference elsewhere."""

import datetime as dt
import math
import os
from collections import Counter

import pytest
from payload_rules import flattened

SCALES = ["sf0.01", "sf0.1", "odd"]


def _norm(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append(None if math.isnan(x) else round(x, 9))
        elif isinstance(x, dt.datetime) and x.tzinfo is not None:
            out.append(x.astimezone(dt.timezone.utc).replace(tzinfo=None))
        else:
            out.append(x)
    return tuple(out)


def _snapshot_counts(rows):
    counts = Counter()
    for r in rows:
        counts[(r[0], r[1], r[2])] += 1
    return counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_land_snapshots_reports_each_new_snapshot(spark, scale):
    import pyarrow.parquet as pq

    from obsmart.jobs import pipeline

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    new = _snapshot_counts(flattened(os.path.join(tables_dir, "api_responses.parquet")))
    landed = [r for r in pq.read_table(os.path.join(tables_dir, "landed_observations.parquet")).to_pylist()
              if not r["file_name"].endswith(".tmp")]
    old = Counter((r["feed_id"], r["partition_date"], r["file_name"]) for r in landed)
    want = {k: (n, old.get(k) == n, k in old and old[k] != n) for k, n in new.items()}
    got = {(r["feed_id"], r["partition_date"], r["file_name"]): (r["row_count"], r["reused"], r["conflict"])
           for r in pipeline.land_snapshots(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_day_publishes_only_passing_newest_snapshots(spark, scale):
    import pyarrow.parquet as pq

    from obsmart.jobs import pipeline

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    new_rows = flattened(os.path.join(tables_dir, "api_responses.parquet"))
    landed = [r for r in pq.read_table(os.path.join(tables_dir, "landed_observations.parquet")).to_pylist()
              if not r["file_name"].endswith(".tmp")]
    cols = list(landed[0].keys())
    old_ids = {(r["feed_id"], r["partition_date"], r["file_name"]) for r in landed}
    after = [tuple(r[c] for c in cols) for r in landed] + [r for r in new_rows if (r[0], r[1], r[2]) not in old_ids]
    touched = {(r[0], r[1]) for r in new_rows}
    per_snapshot = {}
    for r in after:
        per_snapshot.setdefault((r[0], r[1], r[2]), set()).add(r[3])
    feed_locations = {}
    for (feed, _, _), ids in per_snapshot.items():
        feed_locations[feed] = max(feed_locations.get(feed, 0), len(ids))
    want = Counter()
    for fd in touched:
        rows = [r for r in after if (r[0], r[1]) == fd]
        newest = max(r[2] for r in rows)
        chosen = [r for r in rows if r[2] == newest]
        start = dt.datetime.combine(fd[1], dt.time())
        inside = all(start <= r[4] < start + dt.timedelta(days=1) for r in chosen)
        if len(chosen) == 24 * feed_locations[fd[0]] and inside:
            want.update(_norm(r) for r in chosen)
    got = Counter(_norm(tuple(r)) for r in pipeline.ingest_day(spark, tables_dir).collect())
    assert got == want
