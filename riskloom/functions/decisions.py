"""Convert probabilities to lending decisions and compute their metrics and expected profit."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.literals import sql_literal

DEFAULT_THRESHOLD = 0.5
NUM_PROBABILITY_BANDS = 10
CONFUSION_COUNTS = ("tp", "fp", "tn", "fn")


@dataclass(frozen=True)
class Payoffs:
    """The gain per correct approval and the cost per false approval and false rejection."""

    right_approval: float = 3000.0
    wrong_approval: float = 5000.0
    wrong_rejection: float = 1000.0

    def profit(self, tp, fp, fn):
        """Compute expected profit from confusion counts given as columns, arrays or scalars."""
        return (
            tp * self.right_approval
            - fp * self.wrong_approval
            - fn * self.wrong_rejection
        )


DEFAULT_PAYOFFS = Payoffs()


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def prediction(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 where the ``probability`` column is at or above the threshold, else 0."""
    return F.expr(f"int({_is_approved_sql(threshold)})")


def confusion_flags(threshold: float = DEFAULT_THRESHOLD) -> dict[str, Column]:
    """Return a 0/1 flag per confusion matrix cell, based on ``target`` and ``probability``."""
    is_approved = _is_approved_sql(threshold)
    return {
        "tp": F.expr(f"int({is_approved} AND target = 1)"),
        "fp": F.expr(f"int({is_approved} AND target = 0)"),
        "tn": F.expr(f"int(NOT {is_approved} AND target = 0)"),
        "fn": F.expr(f"int(NOT {is_approved} AND target = 1)"),
    }


def confusion_metrics(payoffs: Payoffs = DEFAULT_PAYOFFS) -> dict[str, Column]:
    """Return the metrics derived from the ``tp``, ``fp``, ``tn`` and ``fn`` columns.

    Precision, recall and F1 are 0 when their denominator is 0.
    """
    return {
        "records": F.expr("tp + fp + tn + fn"),
        "accuracy": F.expr("try_divide(tp + tn, tp + fp + tn + fn)"),
        "approval_rate": F.expr("try_divide(tp + fp, tp + fp + tn + fn)"),
        "precision": F.expr("coalesce(try_divide(tp, tp + fp), 0)"),
        "recall": F.expr("coalesce(try_divide(tp, tp + fn), 0)"),
        "f1": F.expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)"),
        "expected_profit": payoffs.profit(F.col("tp"), F.col("fp"), F.col("fn")),
    }


def row_profit(payoffs: Payoffs = DEFAULT_PAYOFFS) -> Column:
    """Return the profit of each row's decision at the default threshold."""
    flags = confusion_flags()
    return payoffs.profit(flags["tp"], flags["fp"], flags["fn"])


def threshold_index(probability: Column, num_steps: int) -> Column:
    """Return the largest k such that ``probability >= k / num_steps`` in double precision.

    Flooring the product would misplace boundary values: ``0.57 * 100`` is 56.99999999999999.
    """
    nearest = F.rint(probability * num_steps).cast("int")
    return nearest - (probability < nearest / num_steps).cast("int")


def probability_band() -> Column:
    """Bin the ``probability`` column into ten equal-width bands, numbered 0 to 9."""
    return F.least(
        threshold_index(F.col("probability"), NUM_PROBABILITY_BANDS),
        F.lit(NUM_PROBABILITY_BANDS - 1),
    )


def _is_approved_sql(threshold: float) -> str:
    return f"(probability >= {sql_literal(threshold)})"
