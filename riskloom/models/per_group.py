"""Fit a small ridge logistic regression per group, for many groups with heavily skewed sizes.

Rows are split into shards of bounded size and each shard is fitted inside a task. For a
single-shard group, that fit is final. A larger group starts from the mean of its shards' weights
and takes exact Newton steps, each a plain aggregation of loss, gradient and Hessian over its rows.
All large groups are updated together, so the number of passes is independent of the group count.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.decisions import sigmoid
from riskloom.functions.randomness import keyed_uniform
from riskloom.operators.joins import join_lookup
from riskloom.sources.storage import cut_lineage
from riskloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_SHARD = 50_000
MAX_STEPS = 200

# A fit has converged when a Newton step's predicted loss reduction is below this.
CONVERGENCE_TOLERANCE = 1e-20

# A loss increase below this is treated as rounding error rather than an overshoot.
LOSS_TOLERANCE = 1e-12

# Per-group solver state: the next candidate weights, and the best weights and loss so far.
_SOLVER_STATE_SCHEMA = (
    "weights array<double>, best array<double>, best_loss double, done boolean"
)
_SOLVER_STATE_COLUMNS = ("weights", "best", "best_loss", "done")


def fit_per_group(
    labelled_df: DataFrame,
    group_col: str,
    key: str,
    feature_cols: Sequence[str],
    penalty: float = 0.1,
) -> DataFrame:
    """Return ``records`` and ``weights`` (intercept first) per non-null group with both classes.

    The weights minimise the group's mean log loss plus ``penalty / 2`` times the squared weights,
    excluding the intercept. Features are not scaled, and nulls are treated as 0.
    """
    df = labelled_df.where(F.isnotnull(group_col)).select(
        group_col,
        key,
        "target",
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in feature_cols),
    )
    group_stats_df = (
        df.groupBy(group_col)
        .agg(F.count("*").alias("records"), F.avg("target").alias("rate"))
        .where((F.col("rate") > 0) & (F.col("rate") < 1))
    )
    with_stats_df = join_lookup(df, group_stats_df, [group_col])
    converged_dfs = []
    state_df = cut_lineage(
        _fit_shards(with_stats_df, group_col, key, feature_cols, penalty)
    )
    for _ in range(MAX_STEPS):
        converged_dfs.append(
            state_df.where("done").select(group_col, "records", "weights")
        )
        state_df = state_df.where(~F.col("done"))
        if state_df.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)
        state_df = cut_lineage(
            _step_groups(df, state_df, group_col, feature_cols, penalty)
        )
    raise RuntimeError(f"Some groups did not converge in {MAX_STEPS} steps.")


def _fit_shards(
    df: DataFrame, group_col: str, key: str, feature_cols: Sequence[str], penalty: float
) -> DataFrame:
    """Fit each shard and initialise each group's solver state with its mean shard weights."""
    num_shards = F.ceil(F.col("records") / ROWS_PER_SHARD)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(key)
        design = np.column_stack(
            [np.ones(len(shard)), *(shard[name].to_numpy() for name in feature_cols)]
        )
        target = shard["target"].to_numpy()
        positive_rate = shard["rate"][0].as_py()
        weights = _fit_locally(design, target, positive_rate, penalty)
        return (
            shard.select([group_col, "records"])
            .slice(0, 1)
            .append_column("weights", [[weights]])
        )

    schema = df.select(
        group_col, "records", F.array(F.col("rate")).alias("weights")
    ).schema
    mean_weights = F.array(
        *(F.avg(F.col("weights")[index]) for index in range(len(feature_cols) + 1))
    )
    return (
        df.withColumn("shard", F.floor(keyed_uniform("shard", 0, key) * num_shards))
        .groupBy(group_col, "shard")
        .applyInArrow(fit_shard, schema)
        .groupBy(group_col, "records")
        .agg(mean_weights.alias("weights"), (F.count("*") == 1).alias("done"))
        .withColumns({"best": F.col("weights"), "best_loss": F.lit(np.inf)})
    )


def _step_groups(
    df: DataFrame,
    state_df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    penalty: float,
) -> DataFrame:
    """Run one solver step for every unconverged group, in a single pass over the rows."""
    with_weights_df = join_lookup(
        df, state_df.select(group_col, "weights"), [group_col]
    )
    aggregates_df = with_weights_df.groupBy(group_col).agg(
        *_loss_aggregates(feature_cols)
    )

    def update_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            states = [
                _newton_step(
                    row.weights,
                    row.best,
                    row.best_loss,
                    row.loss,
                    row.slope,
                    row.curve,
                    penalty,
                )
                for row in batch.itertuples()
            ]
            yield batch[[group_col, "records"]].join(
                pd.DataFrame(states, columns=_SOLVER_STATE_COLUMNS)
            )

    schema = f"{state_df.select(group_col, 'records').schema.toDDL()}, {_SOLVER_STATE_SCHEMA}"
    return aggregates_df.join(state_df, group_col).mapInPandas(update_states, schema)


def _loss_aggregates(feature_cols: Sequence[str]) -> list[Column]:
    """Aggregate mean log ``loss``, gradient (``slope``) and Hessian (``curve``) at ``weights``."""
    design = [F.lit(1.0), *map(F.col, feature_cols)]
    margin = sum(value * F.col("weights")[index] for index, value in enumerate(design))
    probability = sigmoid(margin)
    error_logit = (1 - 2 * F.col("target")) * margin
    residual = probability - F.col("target")
    variance = probability * sigmoid(-margin)
    return [
        F.avg(
            F.greatest(error_logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
        ).alias("loss"),
        F.array(*(F.avg(residual * value) for value in design)).alias("slope"),
        F.array(*(F.avg(variance * a * b) for a in design for b in design)).alias(
            "curve"
        ),
    ]


def _fit_locally(
    design: np.ndarray, target: np.ndarray, positive_rate: float, penalty: float
) -> np.ndarray:
    weights = np.zeros(design.shape[1])
    weights[0] = np.log(positive_rate / (1 - positive_rate))
    if target.min() == target.max():
        return weights
    # Centring only shifts the intercept, and stops large constant features being collinear with it.
    centre = np.append(0.0, np.median(design[:, 1:], axis=0))
    design, sign = design - centre, 1.0 - 2 * target
    best_weights, best_loss = weights, np.inf
    for _ in range(MAX_STEPS):
        error_logits = sign * (design @ weights)
        losses = np.logaddexp(0, error_logits)
        error_probs = np.exp(error_logits - losses)
        gradient = design.T @ (sign * error_probs) / len(target)
        hessian = design.T * (error_probs * np.exp(-losses)) @ design / len(target)
        weights, best_weights, best_loss, converged = _newton_step(
            weights, best_weights, best_loss, losses.mean(), gradient, hessian, penalty
        )
        if converged:
            return np.append(weights[0] - centre @ weights, weights[1:])
    raise RuntimeError(f"A shard did not converge in {MAX_STEPS} steps.")


def _newton_step(
    weights: np.ndarray,
    best_weights: np.ndarray,
    best_loss: float,
    loss: float,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, float, bool]:
    """Take a Newton step from ``weights``, or backtrack halfway if the loss increased."""
    ridge = np.append(0.0, np.full(len(weights) - 1, penalty))
    loss += ridge @ weights**2 / 2
    if not loss <= best_loss + LOSS_TOLERANCE:
        return (weights + best_weights) / 2, best_weights, best_loss, False
    penalised_gradient = gradient + ridge * weights
    step = np.linalg.solve(
        hessian.reshape(len(weights), -1) + np.diag(ridge), penalised_gradient
    )
    return (
        weights - step,
        weights,
        loss,
        bool(penalised_gradient @ step < CONVERGENCE_TOLERANCE),
    )
