"""Tests for upserts and restarts: on-disk state after reruns, task failures and crashes."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskloom.operators import joins
from riskloom.plans.catalog import JOBS, run_job
from riskloom.plans.ingest import jobs, table_build
from riskloom.plans.ingest.table_build import (
    FACTS,
    FEATURES,
    IncompleteTableError,
    TableBuild,
)
from riskloom.sources.keyed_table import FILE, KeyedTable
from riskloom.sources.sinks import write_by_target
from riskloom.sources.storage import Journal, output_folder, shared_folder
from riskloom.sources.tables import load_table, create_local_df
from tests import made_up
from tests.support import collect_sorted_rows, make_table


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_versioned_rows(spark, rows):
    return create_local_df(spark, rows, "id bigint, version int, target int")


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), "id", ["version"])


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_merge_keeps_latest_version_regardless_of_order(
    spark, table, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(2)
    changes = [
        (rng.choice([0, rng.randrange(40)]), version, rng.choice([0, 1, None]))
        for version in range(150)
    ]
    expected = sorted({change[0]: change for change in changes}.values())
    rng.shuffle(changes)
    for batch in ([], changes[:70], [], changes[50:], changes[:10]):
        table.merge(make_versioned_rows(spark, batch))
    for stored in (table.read(), spark.read.parquet(f"{tmp_path}/data")):
        assert (
            collect_sorted_rows(stored.select("id", "version", "target_bucket"))
            == expected
        )


def test_merge_rewrites_only_affected_files(spark, table, tmp_path):
    table.replace(
        make_versioned_rows(
            spark, [(1, 1, 0), (2, 1, 0), (3, 1, 1), (4, None, None)]
        ).coalesce(1)
    )
    rejected_file, approved_file, unlabelled_file = table.files()
    changes = make_versioned_rows(spark, [(4, 0, 1), (1, 0, 1)])
    table.merge(changes)

    merged_files = table.files()
    assert {rejected_file, approved_file} < set(merged_files)
    assert unlabelled_file not in merged_files
    assert sorted(tmp_path.rglob("*.parquet")) == [
        tmp_path / "data" / file for file in merged_files
    ]
    assert "target_bucket=1/" in table.read().filter("id = 4").first()[FILE]
    table.merge(changes)
    assert table.files() == merged_files

    rows_before = collect_sorted_rows(table.read().drop(FILE))
    table.compact()
    assert (len(table.files()), collect_sorted_rows(table.read().drop(FILE))) == (
        2,
        rows_before,
    )


def test_interrupted_merge_leaves_table_unchanged(spark, table, monkeypatch):
    def crash(*_):
        raise SimulatedCrash

    table.replace(make_versioned_rows(spark, [(1, 1, 0)]))
    changes = make_versioned_rows(spark, [(1, 2, 1), (2, 1, 1)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Journal, "append", crash)
        table.merge(changes)
    assert collect_sorted_rows(table.read().select("id", "version")) == [(1, 1)]
    table.merge(changes)
    assert collect_sorted_rows(table.read().select("id", "version")) == [(1, 2), (2, 1)]


def test_restart_retires_stale_files_without_deleting_them(
    spark, table, tmp_path, monkeypatch
):
    table.replace(make_versioned_rows(spark, [(1, 1, 0), (2, 1, None)]))
    changes = make_versioned_rows(spark, [(1, 2, 1)])
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_retire_all_but", lambda *_: None)
        table.merge(changes)
    assert spark.read.parquet(f"{tmp_path}/data").count() == 3

    monkeypatch.setattr("riskloom.sources.storage._made_here", set())
    table.merge(changes)
    stored = spark.read.parquet(f"{tmp_path}/data").select(changes.columns)
    assert collect_sorted_rows(stored) == [(1, 2, 1), (2, 1, None)]
    retired = spark.read.parquet(f"{tmp_path}/retired", recursiveFileLookup=True)
    assert collect_sorted_rows(retired) == [(1, 1, 0)]


def test_restart_rebuilds_facts_when_input_changes(spark, tmp_path):
    build = TableBuild(spark, str(tmp_path))
    build.write_facts(
        make_table(spark, "applications", [{"application_id": 1, "a4": "u"}])
    )
    build.run(make_table(spark, "applications", [{"application_id": 1, "a5": "u"}]))
    assert collect_sorted_rows(build.read(FEATURES).select("a4", "a5")) == [(None, "u")]


@pytest.mark.parametrize("stopped_in", [FACTS, FEATURES])
def test_restarted_build_matches_uninterrupted_build(
    spark, tmp_path, monkeypatch, stopped_in
):
    applications = make_table(
        spark, "applications", made_up.make_applications(60, odd_share=0.2)
    )
    build = TableBuild(spark, str(tmp_path))
    build.run(applications)
    expected_audit = collect_sorted_rows(build.audit())

    def write_partial_and_crash(df, path):
        if not path.endswith(stopped_in):
            return write_by_target(df, path)
        write_by_target(df.filter("target = 1"), path)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table_build, "write_by_target", write_partial_and_crash)
        build.run(applications)
    with pytest.raises(IncompleteTableError):
        build.read(FEATURES)
    fact_files = sorted(tmp_path.glob("facts/*/*.parquet"))

    restarted = TableBuild(spark, str(tmp_path))
    restarted.run(applications)
    assert collect_sorted_rows(restarted.audit()) == expected_audit
    assert (
        restarted.read(FACTS).first().run_id == restarted.read(FEATURES).first().run_id
    )
    facts_reused = sorted(tmp_path.glob("facts/*/*.parquet")) == fact_files
    assert facts_reused == (stopped_in == FEATURES)


def test_compaction_skips_large_files(spark, table, monkeypatch):
    monkeypatch.setattr("riskloom.sources.keyed_table.SMALL_FILE_BYTES", 4000)
    table.compact()
    table.replace(
        make_versioned_rows(spark, [(key, 1, 0) for key in range(5000)]).coalesce(1)
    )
    (large_file,) = table.files()
    for key in (-1, -2, -3):
        table.merge(make_versioned_rows(spark, [(key, 1, None)]))
    rows_before = collect_sorted_rows(table.read().drop(FILE))

    table.compact()
    assert large_file in table.files()
    assert len(table.files()) == 2
    assert collect_sorted_rows(table.read().drop(FILE)) == rows_before


def test_journal_returns_latest_entry_after_each_append(spark, tmp_path):
    journal = Journal(spark, f"{tmp_path}/run [1]/journal")
    assert journal.latest() is None
    for number in range(20):
        journal.append({"number": number})
        assert journal.latest() == {"number": number}
    assert len(list(tmp_path.rglob("*.json"))) == 2


def test_task_retry_does_not_lose_or_duplicate_rows(spark, table, tmp_path):
    marker = tmp_path / "has_failed"

    def fail_once(batches):
        for batch in batches:
            yield batch
            if 0 in batch["id"].to_pylist() and not marker.exists():
                marker.touch()
                raise OSError("The executor was lost.")

    df = make_versioned_rows(spark, [(key, 1, key % 2) for key in range(50)])
    table.replace(df.mapInArrow(fail_once, df.schema))
    assert marker.exists()
    assert collect_sorted_rows(table.read().select(df.columns)) == collect_sorted_rows(
        df
    )


def test_each_message_is_either_accepted_or_quarantined(spark, odd_tables, tmp_path):
    jobs.invalid_record_quarantine(spark, odd_tables, str(tmp_path))
    feed = load_table(spark, odd_tables, "application_feed")
    stored = spark.read.parquet(f"{tmp_path}/checked_messages")
    assert collect_sorted_rows(stored.select(feed.columns)) == collect_sorted_rows(
        feed.distinct()
    )
    verdicts = stored.select("verdict", F.size("bad_fields") > 0).distinct()
    assert collect_sorted_rows(verdicts) == [("accepted", False), ("quarantined", True)]


def test_feed_facts_include_source_file_and_run_lineage(spark, odd_tables, tmp_path):
    jobs.feed_fact_ingest(spark, odd_tables, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/feed_facts")
    (lineage,) = (
        stored.select("source_file", "run_id", "ingest_ts").distinct().collect()
    )
    assert lineage.source_file.endswith("application_feed.parquet")
    assert stored.filter("NOT target <=> target_bucket").isEmpty()


@pytest.mark.parametrize("name", ["quality_summary", "fact_upsert"])
def test_output_path_is_not_treated_as_glob(spark, odd_tables, tmp_path, name):
    stored = run_job(spark, name, odd_tables, f"{tmp_path}/run [1]")
    assert collect_sorted_rows(stored) == collect_sorted_rows(
        JOBS[name](spark, odd_tables)
    )


def test_output_defaults_to_unique_path_in_shared_folder(spark):
    assert output_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert output_folder(spark) != output_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_large_batch_merge_does_not_shuffle_existing_rows(spark, table, monkeypatch):
    def write_spy(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_by_target(df, path)

    table.replace(
        make_versioned_rows(spark, [(key, 1, 0) for key in range(3000)]).coalesce(1)
    )
    plans = []
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    monkeypatch.setattr("riskloom.sources.keyed_table.write_by_target", write_spy)
    table.merge(
        make_versioned_rows(
            spark, [(key, 2 * (key % 2), 1) for key in range(0, 3000, 3)]
        )
    )
    expected = [
        (key, 2, 1, 1) if key % 6 == 3 else (key, 1, 0, 0) for key in range(3000)
    ]
    assert collect_sorted_rows(table.read().drop(FILE)) == expected
    above_union, _, branches = plans[0].partition("Union")
    assert "Exchange" not in above_union
    assert "BroadcastHashJoin [_file_no" in branches
