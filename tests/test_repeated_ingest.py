"""Ingesting the same responses again leaves every table as it was."""

import os

from pyspark.sql import functions as F

from compare import data_dir
from obsmart.jobs.inputs import Inputs
from obsmart.plans import pipeline
from obsmart.session import fresh_dir
from obsmart.sources import landing


def test_a_second_ingest_changes_nothing(spark):
    inputs, root = Inputs(spark, data_dir("sf0.001")), fresh_dir(spark, "twice")
    landing_root = os.path.join(root, "landing")
    states = []
    for _ in range(2):
        published = pipeline.ingest(spark, root, inputs.responses, inputs.committed, landing_root)
        failures = spark.read.parquet(f"{root}/checks/ingest_failures")
        states.append((
            landing.read_landing(spark, landing_root).count(),
            published.agg(F.count("*"), F.sum(F.xxhash64(*published.columns).cast("decimal(38,0)"))).first(),
            failures.count(),
        ))
    assert states[0][0] > 0 and states[0] == states[1]
