"""Tests for dashboard report files and load-testing jobs."""

import pytest

from riskloom.functions.decisions import Payoffs
from riskloom.operators.thresholds import confusion_matrix
from riskloom.plans.inputs import load_facts
from riskloom.plans.quality.jobs import quality_summary, segment_quality_report
from riskloom.plans.reports import jobs
from riskloom.sources.sinks import read_report
from tests.support import (
    read_csv_rows,
    read_json_documents,
    collect_sorted_rows,
    make_table,
)


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (segment_quality_report, "segment_quality"),
        (jobs.model_comparison_report, "model_comparison"),
        (jobs.business_metrics_report, "business_metrics"),
        (jobs.scaling_cost_report, "scaling_cost"),
        (jobs.predictions_export, "test_predictions"),
    ],
)
def test_report_is_overwritten_with_returned_rows(
    spark, odd_tables, tmp_path, job, folder
):
    path = tmp_path / "reports" / folder
    path.mkdir(parents=True)
    (path / "from_an_earlier_run.csv").write_text("stale\nstale\n")
    report = job(spark, odd_tables, str(tmp_path))
    assert collect_sorted_rows(
        read_report(spark, str(path), report.schema.toDDL())
    ) == collect_sorted_rows(report)
    assert list(read_csv_rows(path)[0]) == report.columns


def test_segment_report_is_sorted(spark, odd_tables, tmp_path):
    segment_quality_report(spark, odd_tables, str(tmp_path))
    keys = [
        (row["a13"], row["target"])
        for row in read_csv_rows(tmp_path / "reports/segment_quality")
    ]
    keys_with_segment = [key for key in keys if key[0]]
    assert keys[-len(keys_with_segment) :] == sorted(keys_with_segment)


def test_empty_table_summary_preserves_null_average(spark, empty_tables, tmp_path):
    quality_summary(spark, empty_tables, str(tmp_path))
    (summary,) = read_json_documents(tmp_path / "quality_summary")
    assert summary.pop("avg_missing_fields_per_row") is None
    assert set(summary.values()) == {0}


def test_business_metrics_match_known_confusion_matrix(spark):
    cases = [(1, 0.5)] * 6 + [(0, 0.9)] * 2 + [(0, 0.1)] * 8 + [(1, 0.49)] * 4
    scores = make_table(
        spark, "score_log", [{"target": t, "probability": p} for t, p in cases]
    )
    metrics = confusion_matrix(scores, []).first()
    assert (metrics.accuracy, metrics.precision, metrics.recall, metrics.f1) == (
        0.7,
        0.75,
        0.6,
        2 / 3,
    )
    assert metrics.expected_profit == 6 * 3000 - 2 * 5000 - 4 * 1000
    assert (
        confusion_matrix(scores, [], 0.2, Payoffs(1, 2, 3)).first().expected_profit
        == 10 - 4
    )


def test_scaling_experiment_uses_fixed_loads_on_large_cluster_and_feeds_cost_report(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 64)
    row_count = load_facts(spark, odd_tables).count()
    timings = jobs.scaling_experiment(spark, odd_tables, str(tmp_path))
    expected = [("strong", level, 200 * row_count) for level in (2, 4, 8, 16)]
    expected += [("weak", level, 60 * level * row_count) for level in (2, 4, 8, 16)]
    assert (
        collect_sorted_rows(
            timings.select("scaling_type", "resource_level", "rows_processed")
        )
        == expected
    )
    assert all(timing.elapsed_seconds > 0 for timing in timings.collect())
    assert collect_sorted_rows(
        jobs.scaling_cost_report(spark, str(tmp_path))
    ) == collect_sorted_rows(timings)
