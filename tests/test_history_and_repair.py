"""Tests for the application audit trail and load recovery after an outage."""

import gzip
import random
from datetime import timedelta

from riskloom.operators.facts import facts_from_text
from riskloom.operators.history import TRACKED_COLUMNS, application_versions
from riskloom.plans.ingest.jobs import application_history
from riskloom.plans.inputs import APPLICATION_KEY
from riskloom.session import temporary_settings
from tests.made_up import HEADER, START, make_csv_line, make_message
from tests.support import make_facts, collect_sorted_rows, make_table, write_tables


def test_creates_version_only_when_tracked_columns_change(spark, tmp_path):
    application = {
        APPLICATION_KEY: 1,
        "submitted_at": START + timedelta(days=9),
        "a2": 0.0,
        "a1": "b",
    }
    approval = make_message(3, 1, 2, a2="7", a1="b", a16="+") | {"branch_id": 5}
    feed = [
        approval,
        approval,
        make_message(8, 1, None, a2="-0", a1=" b"),
        make_message(9, 1, 1, a2="007"),
    ]
    data_dir = write_tables(
        spark, tmp_path, applications=[application], application_feed=feed
    )
    days = [START + timedelta(days=offset) for offset in range(10)]
    assert collect_sorted_rows(application_history(spark, data_dir)) == [
        (1, 1, None, days[9], days[1], False, [], None),
        (1, 2, 9, days[1], days[2], False, ["a1", "a2"], None),
        (1, 3, 3, days[2], None, True, ["branch_id", "a1", "a16"], 1),
    ]


def test_skewed_key_history_is_unchanged_when_split_across_partitions(spark):
    rng = random.Random(3)
    feed = [make_message(i, 1, i // 3 or None, a1=rng.choice("ab")) for i in range(100)]
    feed += [
        make_message(i, 1, i, a1="unchanged for whole slices") for i in range(100, 300)
    ]
    feed += [make_message(i, i % 3, i, a2=rng.choice("12")) for i in range(300, 450)]
    feed += [make_message(500, 7, 1)]
    existing_df = make_facts(spark, [{APPLICATION_KEY: 1}, {APPLICATION_KEY: 8}])
    messages = facts_from_text(make_table(spark, "application_feed", feed))
    expected = collect_sorted_rows(
        application_versions(existing_df, messages, APPLICATION_KEY).drop(
            *TRACKED_COLUMNS
        )
    )
    multi_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "9",
    }
    with temporary_settings(spark, multi_partition_conf):
        partitioned_df = application_versions(
            existing_df, messages, APPLICATION_KEY, states_per_task=20
        )
        assert collect_sorted_rows(partitioned_df.drop(*TRACKED_COLUMNS)) == expected
