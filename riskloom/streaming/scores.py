"""Streaming jobs that score applications and monitor logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.fields import TEST
from riskloom.functions.decisions import CONFUSION_COUNTS
from riskloom.models.scorecard import Scorecard
from riskloom.operators.ranking import histogram_auc, score_histogram
from riskloom.operators.selection import RUN_MODEL, filter_holdout, filter_valid_scores
from riskloom.operators.thresholds import confusion_matrix
from riskloom.streaming.base import BATCH_ID, RunningReport, StreamJob, append_batch


class Decisions(StreamJob):
    """Scores typed applications as they arrive and writes each decision exactly once."""

    source_table = "applications"

    def __init__(self, spark: SparkSession, output_dir: str, scorecard: Scorecard):
        super().__init__(spark, output_dir)
        self._scorecard = scorecard

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self._scorecard.score(batch_df).select(
            "application_id", "probability", "prediction"
        )
        append_batch(scored_df, f"{self.output_dir}/decisions", batch_id)

    def result(self) -> DataFrame:
        schema = "application_id bigint, probability double, prediction int"
        return self.stored("decisions", schema).drop(BATCH_ID)


class DailyBusinessMetrics(RunningReport):
    """Reports daily test errors, accuracy and profit per model. State is four counts per row."""

    source_table = "score_log"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        score_date = F.to_date("scored_at").alias("score_date")
        return confusion_matrix(
            filter_holdout(filter_valid_scores(stream_df), TEST),
            [*RUN_MODEL, score_date],
        ).select(
            *RUN_MODEL, "score_date", *CONFUSION_COUNTS, "accuracy", "expected_profit"
        )


class AucMonitor(RunningReport):
    """Tracks each model's running test AUC. State is a fixed-size histogram, not the raw scores."""

    source_table = "score_log"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return score_histogram(
            filter_holdout(filter_valid_scores(stream_df), TEST), RUN_MODEL
        )

    def finish(self, aggregated_df: DataFrame) -> DataFrame:
        return histogram_auc(aggregated_df, RUN_MODEL)
