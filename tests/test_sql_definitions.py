"""Tests that each job with a plain SQL definition returns the same result as that query."""

import pytest

from riskloom.plans.catalog import JOBS
from riskloom.plans.definitions import sql_definitions
from riskloom.session import temporary_settings
from tests.support import assert_same_result, run_sql

DEFINITIONS = sql_definitions()


@pytest.mark.parametrize(
    "name",
    [
        "feature_drift",
        "fact_upsert",
        "scaling_cost_report",
        "roc_curve",
        "run_summary_json",
    ],
)
def test_result_does_not_depend_on_session_settings(spark, odd_tables, name):
    settings = {
        "spark.sql.session.timeZone": "Pacific/Honolulu",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "13",
    }
    with temporary_settings(spark, settings):
        assert_same_result(
            JOBS[name](spark, odd_tables), run_sql(DEFINITIONS[name], odd_tables)
        )
