"""Model jobs against their reference SQL, on the sf0.01 tables and the odd copy."""

import pytest
from compare import assert_same_rows

from obsmart.jobs import models

CASES = [
    ("dedupe_latest", models.DEDUPE_LATEST_SQL),
    ("staged_observations", models.STAGED_OBSERVATIONS_SQL),
    ("daylight_flag", models.DAYLIGHT_FLAG_SQL),
    ("fact_lineage", models.FACT_LINEAGE_SQL),
    ("daily_conditions", models.DAILY_CONDITIONS_SQL),
    ("dim_location", models.DIM_LOCATION_SQL),
    ("unpivot_measures", models.UNPIVOT_MEASURES_SQL),
    ("seasonal_baseline", models.SEASONAL_BASELINE_SQL),
    ("anomalies", models.ANOMALIES_SQL),
    ("anomalies_short_lookback", models.ANOMALIES_SHORT_LOOKBACK_SQL),
    ("heavy_precipitation", models.HEAVY_PRECIPITATION_SQL),
    ("anomaly_counts", models.ANOMALY_COUNTS_SQL),
    ("daily_rollup", models.DAILY_ROLLUP_SQL),
    ("dominant_values", models.DOMINANT_VALUES_SQL),
    ("daily_summary", models.DAILY_SUMMARY_SQL),
    ("condition_labels", models.CONDITION_LABELS_SQL),
    ("dim_date", models.DIM_DATE_SQL),
    ("weekend_summary", models.WEEKEND_SUMMARY_SQL),
    ("local_day_summary", models.LOCAL_DAY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_matches_sql(spark, name, sql, scale):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job = getattr(models, name)
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)
