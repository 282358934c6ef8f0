"""Model families, estimators and their hyperparameters."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressor

MODEL_SEED = 42

# Caching node IDs gives the same forest without traversing every tree at every level.
_FOREST_SETTINGS = {"seed": MODEL_SEED, "cacheNodeIds": True}

GridPoint = tuple[float, float]

# Much deeper than the tuned forest, so the baseline shows how deep trees would perform.
# MLlib does not support unlimited depth, and each extra level can double fit time and model size.
BASELINE_FOREST_DEPTH = 10
BASELINE_FOREST_TREES = 120

RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ModelFamily:
    """An algorithm with its fixed parameters and two tuned hyperparameters.

    ``usual`` is the default grid point for jobs that fit one model without a grid search.
    """

    name: str
    algorithm: type[Estimator]
    fixed: Mapping[str, int]
    tuned: Mapping[str, tuple[float, ...]]
    usual: GridPoint

    @property
    def grid(self) -> list[GridPoint]:
        """All combinations of the tuned hyperparameters, in ascending order."""
        return sorted(product(*self.tuned.values()))

    @property
    def is_sequential(self) -> bool:
        """Whether trees must be trained sequentially."""
        return self.algorithm is GBTClassifier

    @property
    def draws_at_random(self) -> bool:
        """Whether training is stochastic, and so depends on row order and partitioning."""
        return "seed" in self.fixed

    @property
    def distinct_points(self) -> list[GridPoint]:
        """The grid points that produce distinct models."""
        return sorted({self.same_as(point) for point in self.grid})

    def same_as(self, point: GridPoint) -> GridPoint:
        """Return the first equivalent grid point; the L1/L2 mix has no effect if regParam is 0."""
        return self.grid[0] if self._settings(point).get("regParam") == 0 else point

    def estimator(self, point: GridPoint | None = None) -> Estimator:
        """Create an estimator for a grid point."""
        return self.algorithm(**self._settings(point or self.usual))

    def _settings(self, point: GridPoint) -> dict[str, float]:
        return {**self.fixed, **dict(zip(self.tuned, point, strict=True))}


# The three tuned models with their search grids.
LOGISTIC = ModelFamily(
    "logistic_regression",
    LogisticRegression,
    fixed={"maxIter": 120},
    tuned={"regParam": (0.0, 0.1), "elasticNetParam": (0.0, 0.5)},
    usual=(0.1, 0.5),
)
FOREST = ModelFamily(
    "random_forest",
    RandomForestClassifier,
    fixed=_FOREST_SETTINGS,
    tuned={"numTrees": (40, 80), "maxDepth": (4, 7)},
    usual=(80, 4),
)
BOOSTING = ModelFamily(
    "gbt_classifier",
    GBTClassifier,
    fixed={"maxIter": 40, "seed": MODEL_SEED},
    tuned={"maxDepth": (2, 3), "stepSize": (0.05, 0.1)},
    usual=(2, 0.1),
)
FAMILIES = (LOGISTIC, FOREST, BOOSTING)


def build_baseline_estimators(
    training_rows: int, forest_depth: int = BASELINE_FOREST_DEPTH
) -> dict[str, Estimator]:
    """Build the untuned baseline estimators, keyed by name.

    MLlib regularises the mean loss, so ``regParam = 1 / training_rows`` is equivalent to minimising
    the summed loss plus half the squared L2 norm of the weights.
    """
    return {
        "baseline_logistic": LogisticRegression(
            maxIter=300, regParam=1 / training_rows, standardization=False
        ),
        "baseline_forest": RandomForestClassifier(
            numTrees=BASELINE_FOREST_TREES, maxDepth=forest_depth, **_FOREST_SETTINGS
        ),
        "baseline_boosting": GBTClassifier(
            maxIter=100, maxDepth=3, stepSize=0.1, seed=MODEL_SEED
        ),
    }


def build_ridge_estimator(penalty: float = RIDGE_PENALTY) -> Estimator:
    """Build a logistic regression with an L2 penalty on standardised weights, run to convergence."""
    return LogisticRegression(regParam=penalty, maxIter=1000, tol=1e-12)


def build_unpruned_forest(max_depth: int) -> Estimator:
    """Build an unpruned baseline forest that writes its predictions to ``probability``.

    MLlib's classifier prunes sibling leaves that predict the same class. Regression on the 0/1
    label keeps them and ranks splits identically, since its variance is half its Gini impurity.
    """
    return RandomForestRegressor(
        numTrees=BASELINE_FOREST_TREES,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        predictionCol="probability",
        **_FOREST_SETTINGS,
    )
