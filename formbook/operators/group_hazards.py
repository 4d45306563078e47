"""Ridge-penalised Cox proportional hazards model with high-cardinality group effects.

Group effects stay in a DataFrame. Their block of the information matrix is a diagonal matrix minus
one outer product per duration, so each Newton step eliminates them in a Spark aggregation. The
driver only solves a reduced system with one row per covariate and one per duration.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    posexplode,
    sqrt,
    transform,
    zip_with,
)

from formbook.operators.cox import (
    MAX_STEPS,
    Likelihood,
    duration_aggregates,
    partial_likelihood,
)
from formbook.operators.skew import prepare_lookup_table
from formbook.session import materialize, create_small_df

log = logging.getLogger(__name__)

# Convergence threshold on the squared Newton decrement (squared step length in standard errors).
_TOLERANCE = 1e-17


class _FitState(NamedTuple):
    """Current coefficients, the subjects scored with them, and the penalised log likelihood."""

    weights: np.ndarray
    scored: DataFrame
    likelihood: Likelihood
    value: float


def fit_group_hazards(
    subjects: DataFrame, covariates: Sequence[str], group_col: str
) -> DataFrame:
    """Maximise the Cox log partial likelihood minus half the sum of all squared coefficients.

    `subjects` must have `duration`, `observed`, non-null `covariates`, and a nullable string
    `group_col`. Returns one row per covariate and per group: `is_group`, `covariate`, `n_subjects`,
    `n_exits`, `hazard_ratio`, `std_error`, `converged` and `steps` (the iteration count).
    """
    n_subjects, n_exits, *means = subjects.agg(
        count("*"), F.sum("observed"), *map(avg, covariates)
    ).first()
    schema = (
        "is_group boolean, covariate string, n_subjects long, n_exits long, "
        "hazard_ratio double, std_error double"
    )
    if n_subjects == 0:
        return create_small_df(
            subjects.sparkSession, [], f"{schema}, converged boolean, steps int"
        )
    centred_cols = (
        (col(name) - mean).alias(name) for name, mean in zip(covariates, means)
    )
    centred_df = materialize(
        subjects.select(
            "duration", "observed", col(group_col).alias("group"), *centred_cols
        )
    )

    initial_effects = (
        centred_df.select("group", lit(0.0).alias("effect")).dropna().distinct()
    )
    state = _evaluate(
        centred_df, covariates, np.zeros(len(covariates)), initial_effects
    )
    for iteration in range(1, MAX_STEPS + 1):
        groups, step, covariance, decrement_sq = _newton_step(state, covariates)
        if decrement_sq < _TOLERANCE:
            break
        for damping in (0.5**halvings for halvings in range(MAX_STEPS)):
            effects = groups.select(
                "group", (col("effect") + damping * col("step")).alias("effect")
            )
            trial = _evaluate(
                centred_df, covariates, state.weights + damping * step, effects
            )
            if np.isfinite(trial.value) and trial.value >= state.value - 1e-10 * abs(
                state.value
            ):
                state = trial
                break
    converged = bool(decrement_sq < _TOLERANCE)
    log.log(
        logging.INFO if converged else logging.WARNING,
        "group hazards converged: %s",
        converged,
    )

    cov_dot_coupling = transform(
        lit(covariance.tolist()), lambda row: _dot(row, col("coupling"))
    )
    variance = (1 + _dot(cov_dot_coupling, col("coupling")) / col("curvature")) / col(
        "curvature"
    )
    estimates = zip(covariates, np.exp(state.weights), np.sqrt(np.diag(covariance)))
    covariate_rows = [
        (False, name, n_subjects, n_exits, *estimate) for name, *estimate in estimates
    ]
    group_estimates = groups.select(
        lit(True), "group", "n_subjects", "n_exits", exp("effect"), sqrt(variance)
    )
    summary = create_small_df(subjects.sparkSession, covariate_rows, schema).union(
        group_estimates
    )
    return summary.withColumns({"converged": lit(converged), "steps": lit(iteration)})


def _evaluate(
    subjects: DataFrame,
    covariates: Sequence[str],
    weights: np.ndarray,
    effects: DataFrame,
) -> _FitState:
    effects = prepare_lookup_table(effects)
    effect = coalesce("effect", lit(0.0))
    risk = exp(
        sum((col(name) * w for name, w in zip(covariates, weights.tolist())), effect)
    )
    scored = subjects.join(effects, "group", "left").withColumn("_risk", risk)
    sums = (
        scored.groupBy("duration")
        .agg(*duration_aggregates(covariates), F.sum(col("observed") * effect))
        .collect()
    )
    likelihood = partial_likelihood([row[:-1] for row in sums], weights)
    squared_norm = weights @ weights + (
        effects.agg(F.sum(effect * effect)).first()[0] or 0
    )
    return _FitState(
        weights,
        scored,
        likelihood,
        likelihood.value + sum(row[-1] for row in sums) - squared_norm / 2,
    )


def _newton_step(
    state: _FitState, covariates: Sequence[str]
) -> tuple[DataFrame, np.ndarray, np.ndarray, float]:
    """Compute one Newton step, eliminating the group effects with a Schur complement.

    Returns the groups with their `step`, the covariate step, the inverse of the Schur complement,
    and the squared Newton decrement.
    """
    groups = materialize(_compute_group_derivatives(state, covariates))
    n_covariates = len(covariates)
    size = n_covariates + len(state.likelihood.durations)
    augmented = array_append("coupling", col("slope"))
    outer_products = (
        groups.select("*", posexplode(augmented).alias("i", "left"))
        .select("*", posexplode(augmented).alias("j", "right"))
        .groupBy("i", "j")
        .agg(F.sum(col("left") * col("right") / col("curvature")))
    )
    correction = np.zeros((size + 1, size + 1))
    for i, j, value in outer_products.collect():
        correction[i, j] = value
    schur_complement = np.eye(size) - correction[:-1, :-1]
    gradient = -correction[-1, :-1]
    schur_complement[:n_covariates, :n_covariates] += state.likelihood.information
    gradient[:n_covariates] += state.likelihood.gradient - state.weights
    covariance = np.linalg.inv(schur_complement)
    step = covariance @ gradient
    group_step = (col("slope") - _dot(lit(step.tolist()), col("coupling"))) / col(
        "curvature"
    )
    decrement_sq = step @ gradient + correction[-1, -1]
    return (
        groups.withColumn("step", group_step),
        step[:n_covariates],
        covariance,
        decrement_sq,
    )


def _compute_group_derivatives(
    state: _FitState, covariates: Sequence[str]
) -> DataFrame:
    """Compute each group's gradient, diagonal entry, and coupling to covariates and durations."""
    risk_sets, risk = state.likelihood, col("_risk")
    hazards = risk_sets.exits / risk_sets.total_risks
    at_risk_flags = [
        (col("duration") >= duration).cast("double")
        for duration in risk_sets.durations.tolist()
    ]

    def accumulate_hazard(rates: np.ndarray) -> Column:
        return risk * sum(
            flag * rate for flag, rate in zip(at_risk_flags, rates.tolist())
        )

    expected_exits = accumulate_hazard(hazards)
    coupling = [
        *(
            expected_exits * col(name) - accumulate_hazard(hazards * means)
            for name, means in zip(covariates, risk_sets.means.T)
        ),
        *(
            risk * flag * scale
            for flag, scale in zip(
                at_risk_flags, (risk_sets.exits**0.5 / risk_sets.total_risks).tolist()
            )
        ),
    ]
    return (
        state.scored.dropna(subset="group")
        .groupBy("group", "effect")
        .agg(
            count("*").alias("n_subjects"),
            F.sum("observed").alias("n_exits"),
            (F.sum(col("observed") - expected_exits) - col("effect")).alias("slope"),
            (F.sum(expected_exits) + 1).alias("curvature"),
            array(*map(F.sum, coupling)).alias("coupling"),
        )
    )


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
