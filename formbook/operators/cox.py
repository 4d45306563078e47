"""Proportional-hazards regression (Cox, 1972) with Breslow's (1974) method for ties.

The partial likelihood depends on the subjects only through sums per duration. Each Newton step is
therefore one Spark aggregation that returns a row per distinct duration, regardless of the number
of subjects. Durations must be discrete periods, such as seasons.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    exp,
    expm1,
    lit,
    stddev_pop,
)

from formbook.session import create_small_df

log = logging.getLogger(__name__)

MAX_STEPS = 50

# Both are in units of standardised covariates. When no finite maximum exists, steps stay large
# while the information per event shrinks, so the second threshold is reached instead of the first.
_STEP_TOLERANCE = 1e-9
_MIN_INFORMATION = 1e-10


@dataclass(frozen=True)
class CoxModel:
    """A fitted Cox model. Estimates are None unless it converged to a unique finite maximum."""

    covariates: Sequence[str]
    steps: int = 0
    means: Sequence[float] | None = None
    coefficients: Sequence[float] | None = None
    std_errors: Sequence[float] | None = None

    @property
    def converged(self) -> bool:
        """Whether the fit converged and produced estimates."""
        return self.coefficients is not None

    def risk_score(self) -> Column:
        """Return the hazard relative to the average subject, or null if there are no estimates."""
        if not self.converged:
            return lit(None).cast("double")
        terms = zip(self.covariates, self.means, self.coefficients)
        return exp(sum((col(name) - mean) * weight for name, mean, weight in terms))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per covariate with its estimates, convergence status and step count."""
        nulls = [None] * len(self.covariates)
        rows = zip(
            self.covariates, self.coefficients or nulls, self.std_errors or nulls
        )
        estimates = create_small_df(
            spark, rows, "covariate string, coefficient double, std_error double"
        )
        return estimates.select(
            "covariate",
            "coefficient",
            exp("coefficient").alias("hazard_ratio"),
            "std_error",
            lit(self.converged).alias("converged"),
            lit(self.steps).alias("steps"),
        )


class Likelihood(NamedTuple):
    """The log partial likelihood, its derivatives and risk set statistics per duration."""

    value: float
    gradient: np.ndarray
    information: np.ndarray
    durations: np.ndarray
    exits: np.ndarray
    total_risks: np.ndarray
    means: np.ndarray


def fit_cox(subjects: DataFrame, covariates: Sequence[str]) -> CoxModel:
    """Fit on `duration`, `observed` and non-null covariates. Scans `subjects` every iteration."""
    stats = subjects.agg(
        F.sum("observed").alias("exits"),
        array(*map(avg, covariates)).alias("means"),
        array(*map(stddev_pop, covariates)).alias("scales"),
    ).first()
    if not stats.exits or not all(stats.scales):
        log.warning("hazard model has no estimate: no exits, or a constant covariate")
        return CoxModel(covariates)

    standardized = subjects.select(
        "duration",
        "observed",
        *(
            ((col(name) - mean) / scale).alias(name)
            for name, mean, scale in zip(covariates, stats.means, stats.scales)
        ),
    )
    aggregates = duration_aggregates(covariates)

    def evaluate_likelihood(weights: np.ndarray) -> Likelihood:
        risk = exp(sum(col(name) * w for name, w in zip(covariates, weights.tolist())))
        per_duration = (
            standardized.withColumn("_risk", risk).groupBy("duration").agg(*aggregates)
        )
        return partial_likelihood(per_duration.collect(), weights)

    weights = np.zeros(len(covariates))
    best = evaluate_likelihood(weights)
    damping = 1.0
    for iteration in range(1, MAX_STEPS + 1):
        if np.linalg.eigvalsh(best.information)[0] < _MIN_INFORMATION * stats.exits:
            break
        covariance = np.linalg.inv(best.information)
        step = covariance @ best.gradient
        if np.abs(step).max() < _STEP_TOLERANCE:
            log.info("hazard model converged in %d steps", iteration)
            coefficients = (weights + step) / stats.scales
            std_errors = np.sqrt(np.diag(covariance)) / stats.scales
            return CoxModel(
                covariates,
                iteration,
                stats.means,
                coefficients.tolist(),
                std_errors.tolist(),
            )
        trial = evaluate_likelihood(weights + damping * step)
        if np.isfinite(trial.value) and trial.value >= best.value - 1e-10 * abs(
            best.value
        ):
            weights, best, damping = weights + damping * step, trial, 1.0
        else:
            damping /= 2
    log.warning("hazard model found no single finite maximum in %d steps", iteration)
    return CoxModel(covariates, iteration)


def with_exit_probability(subjects: DataFrame, model: CoxModel) -> DataFrame:
    """Add `risk_score` and `exit_chance`, the event probability at a subject's current duration."""
    scored = subjects.withColumn("risk_score", model.risk_score())
    risk_set_total = F.sum(F.sum("risk_score")).over(Window.orderBy(desc("duration")))
    # One row per distinct duration.
    baseline = scored.groupBy("duration").agg(
        (F.sum("observed") / risk_set_total).alias("hazard")
    )
    exit_probability = -expm1(-col("hazard") * col("risk_score"))
    return scored.join(broadcast(baseline), "duration").select(
        *scored.columns, exit_probability.alias("exit_chance")
    )


def duration_aggregates(covariates: Sequence[str]) -> list[Column]:
    """Build aggregates for event count, event covariate sums and risk-weighted moments 0 to 2."""
    values = [col(name) for name in covariates]
    risk = col("_risk")
    return [
        F.sum("observed"),
        array(*(F.sum(col("observed") * x) for x in values)),
        F.sum(risk),
        array(*(F.sum(risk * x) for x in values)),
        array(*(array(*(F.sum(risk * (x * y)) for y in values)) for x in values)),
    ]


def partial_likelihood(per_duration: list[Row], weights: np.ndarray) -> Likelihood:
    """Compute the log partial likelihood and its derivatives from `duration_aggregates` rows.

    Cumulative sums in descending duration order give the totals for each risk set.
    """
    longest_first = sorted(per_duration, reverse=True)
    durations, event_counts, event_sums, *moments = map(np.array, zip(*longest_first))
    with np.errstate(all="ignore"):
        total_risk, first_moment, second_moment = (
            np.cumsum(moment, axis=0) for moment in moments
        )
        mean = first_moment / total_risk[:, None]
        covariance = (
            second_moment / total_risk[:, None, None]
            - mean[:, :, None] * mean[:, None, :]
        )
        return Likelihood(
            value=event_sums.sum(axis=0) @ weights - event_counts @ np.log(total_risk),
            gradient=event_sums.sum(axis=0) - event_counts @ mean,
            information=np.tensordot(event_counts, covariance, axes=1),
            durations=durations,
            exits=event_counts,
            total_risks=total_risk,
            means=mean,
        )
