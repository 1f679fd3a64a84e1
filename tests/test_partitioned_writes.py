"""Replacing partitions takes a task no more memory for more rows."""

import json
import os
import subprocess
import sys

# A session of its own: only a new one can log the memory of its tasks.
WRITE = """
import sys
from pyspark.sql import SparkSession
from obsmart.operators.merge import replace_partitions

folder = sys.argv[1]
spark = (
    SparkSession.builder.master("local[2]")
    .config("spark.ui.enabled", "false")
    .config("spark.eventLog.enabled", "true")
    .config("spark.eventLog.dir", f"file://{folder}/events")
    .config("spark.eventLog.rolling.enabled", "false")
    .config("spark.eventLog.compress", "false")
    .config("spark.sql.shuffle.partitions", "600")
    .getOrCreate()
)
rows = spark.range(0, 20000, 1, 2).selectExpr("id", "repeat('x', 400) AS url", "date_add(DATE '2026-05-01', int(id % 9)) AS day")
replace_partitions(rows, f"{folder}/days", "day")
spark.stop()
"""


def test_tasks_write_partitions_without_gathering_their_rows(spark, tmp_path):
    (tmp_path / "events").mkdir()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    subprocess.run([sys.executable, "-c", WRITE, str(tmp_path)], env=env, check=True, timeout=300)
    (log,) = (tmp_path / "events").iterdir()
    tasks = [e for e in map(json.loads, log.read_text().splitlines()) if e["Event"] == "SparkListenerTaskEnd"]
    assert len(tasks) > 2 and {task["Task Metrics"]["Peak Execution Memory"] for task in tasks} == {0}
    days = spark.read.parquet(f"{tmp_path}/days").groupBy("day").agg({"id": "sum"}).collect()
    assert sorted(total for _, total in days) == sorted(sum(range(first, 20000, 9)) for first in range(9))
