"""Tests that streaming results match batch results regardless of batching, crashes and replays."""

import gzip
import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom.models.scorecard import Scorecard
from riskloom.operators.facts import facts_from_text, with_features
from riskloom.operators.messages import deduplicate_within_window
from riskloom.operators.quality import summarise_quality, summarise_segments
from riskloom.operators.selection import RUN_MODEL
from riskloom.operators.thresholds import confusion_matrix
from riskloom.plans.evaluation.jobs import approx_auc
from riskloom.plans.inputs import load_test_scores
from riskloom.plans.scoring.jobs import saved_logistic_scoring
from riskloom.sources.tables import load_table, stream_table
from riskloom.streaming.csv_ingest import CsvIngest
from riskloom.streaming.feed import DailyQuality, FeatureUpsert, SegmentReport
from riskloom.streaming.scores import AucMonitor, DailyBusinessMetrics, Decisions
from tests import made_up
from tests.support import assert_same_result, collect_sorted_rows, make_table


def run_with_a_crash(job, input_dir):
    """Crash after a micro-batch is written but before Spark commits it, so the restart replays it."""
    write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise OSError("The job was killed.")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "write_batch", write_and_crash)
        with pytest.raises(StreamingQueryException, match="killed"):
            job.run(input_dir)
    job.run(input_dir)


def backdate_files(files, days):
    timestamp = time.time() - days * 24 * 3600
    for file in files:
        os.utime(file, (timestamp, timestamp))


def write_input_files(job, rows, days_old=0):
    input_dir = f"{job.output_dir}/inbox"
    existing_files = set(Path(input_dir).glob("*"))
    make_table(job.spark, job.source_table, rows).coalesce(2).write.parquet(
        input_dir, mode="append"
    )
    backdate_files(set(Path(input_dir).glob("*")) - existing_files, days_old)
    return input_dir


def assert_stream_result(job, data_dir, expected):
    """Check the job's result when half the rows arrive late, in files backdated by a month."""
    rows = [
        row.asDict()
        for row in load_table(job.spark, data_dir, job.source_table).collect()
    ]
    random.Random(4).shuffle(rows)
    job.run(write_input_files(job, rows[::2]))
    run_with_a_crash(job, write_input_files(job, rows[1::2], days_old=30))
    assert_same_result(job.result(), expected.select(job.result().columns).toArrow())


@pytest.fixture
def latest_facts(spark, odd_tables):
    feed = load_table(spark, odd_tables, "application_feed").orderBy(
        "sent_at", "message_id"
    )
    latest_messages = {
        message.application_id: message.asDict() for message in feed.collect()
    }
    return facts_from_text(
        make_table(spark, "application_feed", latest_messages.values())
    )


def test_feature_upsert(spark, odd_tables, latest_facts, tmp_path):
    expected = with_features(latest_facts)
    assert_stream_result(FeatureUpsert(spark, str(tmp_path)), odd_tables, expected)


def test_segment_report(spark, odd_tables, latest_facts, tmp_path):
    expected = summarise_segments(latest_facts)
    assert_stream_result(SegmentReport(spark, str(tmp_path)), odd_tables, expected)


def test_compaction_does_not_change_streaming_report(
    spark, odd_tables, latest_facts, tmp_path, monkeypatch
):
    monkeypatch.setattr("riskloom.streaming.feed.BATCHES_PER_COMPACTION", 2)
    job = SegmentReport(spark, str(tmp_path))
    assert_stream_result(job, odd_tables, summarise_segments(latest_facts))
    write_dirs = {file.split("/")[0] for file in job.table(spark).files()}
    assert len(write_dirs) == 1


def test_segment_report_applies_corrections_and_ignores_stale_messages(spark, tmp_path):
    job = SegmentReport(spark, str(tmp_path))
    steps = [
        (
            made_up.make_message(1, 7, day=1, a13="core", a15="1e18"),
            [("core", None, 1, 1e18)],
        ),
        (
            made_up.make_message(3, 7, day=3, a13="edge", a15="2", a16="+"),
            [("edge", 1, 1, 2.0)],
        ),
        (made_up.make_message(4, 7, day=2, a13="core"), [("edge", 1, 1, 2.0)]),
        (
            made_up.make_message(5, 8, day=1, a13="edge", a15="5", a16="+"),
            [("edge", 1, 2, 3.5)],
        ),
    ]
    for message, expected in steps:
        job.run(write_input_files(job, [message]))
        assert (
            collect_sorted_rows(
                job.result().drop("avg_missing_fields", "avg_debt_proxy")
            )
            == expected
        )


@pytest.mark.parametrize("redelivered_within", [None, "1 hour"])
def test_daily_quality(spark, odd_tables, tmp_path, redelivered_within):
    facts = facts_from_text(
        load_table(spark, odd_tables, "application_feed").distinct()
    )
    sent_date = F.to_date(F.coalesce("sent_at", "received_at")).alias("sent_date")
    job = DailyQuality(spark, str(tmp_path), redelivered_within)
    original_conf = spark.conf.getAll
    assert_stream_result(job, odd_tables, summarise_quality(facts, sent_date))
    assert spark.conf.getAll == original_conf


def test_deduplication_evicts_expired_state_and_keeps_late_messages(spark, tmp_path):
    for i in range(5):
        late_message = made_up.make_message(i, i, day=100 - 20 * i)
        input_dir = write_input_files(
            DailyQuality(spark, str(tmp_path)), [late_message]
        )
    stream = stream_table(spark, input_dir, "application_feed", files_per_batch=1)
    query = (
        deduplicate_within_window(stream, "1 millisecond")
        .writeStream.trigger(availableNow=True)
        .start(f"{tmp_path}/passed", checkpointLocation=f"{tmp_path}/checkpoint")
    )
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/passed").count() == 5
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_decisions(spark, odd_tables, tmp_path):
    job = Decisions(
        spark, str(tmp_path), Scorecard(load_table(spark, odd_tables, "model_terms"))
    )
    assert_stream_result(job, odd_tables, saved_logistic_scoring(spark, odd_tables))


def test_daily_business_metrics(spark, odd_tables, tmp_path):
    score_date = F.to_date("scored_at").alias("score_date")
    expected = confusion_matrix(
        load_test_scores(spark, odd_tables), [*RUN_MODEL, score_date]
    )
    assert_stream_result(
        DailyBusinessMetrics(spark, str(tmp_path)), odd_tables, expected
    )


def test_auc_monitor(spark, odd_tables, tmp_path):
    expected = approx_auc(spark, odd_tables).filter("holdout = 'test'")
    assert_stream_result(AucMonitor(spark, str(tmp_path)), odd_tables, expected)


def test_failed_batch_preserves_previous_report(spark, tmp_path, monkeypatch):
    job = DailyQuality(spark, str(tmp_path), state_partitions=11)
    job.run(write_input_files(job, [made_up.make_message(1, 1, day=1)]))
    previous_report = collect_sorted_rows(job.result())
    monkeypatch.setattr(
        job, "finish", lambda df: df.filter("raise_error('broken') IS NULL")
    )
    with pytest.raises(StreamingQueryException, match="broken"):
        job.run(write_input_files(job, [made_up.make_message(2, 2, day=2)]))
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report"))
        == previous_report
        != []
    )
    assert (tmp_path / "checkpoint/state/0/10").is_dir()


@pytest.mark.parametrize("kind", [CsvIngest, FeatureUpsert, SegmentReport, AucMonitor])
def test_stream_without_input_returns_empty_result(spark, tmp_path, kind):
    job = kind(spark, f"{tmp_path}/out")
    (tmp_path / "inbox").mkdir()
    job.run(f"{tmp_path}/inbox")
    assert job.result().collect() == []


def test_corrupt_file_does_not_stop_csv_stream(spark, tmp_path):
    # Both input files are deliberately corrupted, and only one has a valid backup.
    valid_gzip = gzip.compress(f"{made_up.HEADER}\n{made_up.make_csv_line()}".encode())
    files = {
        "inbox/a b": valid_gzip[:-9],
        "inbox/c": valid_gzip[:-9],
        "spare/a b": valid_gzip,
        "spare/d": valid_gzip,
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.csv.gz").write_bytes(content)
    CsvIngest(spark, f"{tmp_path}/out", f"{tmp_path}/spare").run(f"{tmp_path}/inbox")
    (fact,) = spark.read.parquet(f"{tmp_path}/out/facts").collect()
    (rejected_file,) = spark.read.parquet(
        f"{tmp_path}/out/refused_deliveries"
    ).collect()
    assert (
        fact.source_file.endswith("spare/a%20b.csv.gz")
        and rejected_file.status == "unreadable"
    )
