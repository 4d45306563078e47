"""Test survival curves against known counts and the Cox hazard model against its definition."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import ceil, col, exp, log, rand, randn

from formbook.domain import PLAYER_KEY
from formbook.operators.cox import fit_cox, with_exit_probability
from formbook.operators.elite import ENTRY_SIGNALS
from formbook.queries import folder, longevity
from formbook.queries.common_sql import VALID_RESULTS
from formbook.queries.longevity_sql import ELITE_CAREER_SPANS
from formbook.session import materialize
from tests.compare import assert_same_rows, run_sql

ENTRANTS_SQL = f"""
SELECT circuit_id, player_id, duration, observed, max(total_seasonal_points) / 100 AS entry_total,
    count(*) AS entry_results,
    sum(if(tournament_name LIKE '%Senior%', points_earned, 0)) / 100 AS entry_senior_points,
    min_by(state_institution, result_id) AS institution
FROM ({ELITE_CAREER_SPANS}) JOIN {VALID_RESULTS} USING (circuit_id, player_id)
WHERE season_year = start_year GROUP BY ALL
"""


@pytest.fixture(scope="module")
def entrants(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, ENTRANTS_SQL).to_pandas()


@pytest.fixture(scope="module")
def fit(spark, data_dir) -> pd.DataFrame:
    hazards_pdf = longevity.elite_dropout_hazards(spark, data_dir).toPandas()
    return hazards_pdf.set_index("covariate").loc[ENTRY_SIGNALS]


def test_coefficients_maximise_partial_likelihood(entrants, fit):
    covariates = entrants[ENTRY_SIGNALS].to_numpy()
    duration = entrants.duration.to_numpy()

    def compute_gradient(coefficients: np.ndarray) -> np.ndarray:
        risk = np.exp(covariates @ coefficients)
        return sum(
            covariates[i]
            - np.average(covariates, axis=0, weights=risk * (duration >= duration[i]))
            for i in np.flatnonzero(entrants.observed)
        )

    beta = fit.coefficient.to_numpy()
    np.testing.assert_allclose(compute_gradient(beta), 0, atol=1e-7)
    information = [
        (compute_gradient(beta - step) - compute_gradient(beta + step)) / 2e-5
        for step in 1e-5 * np.eye(3)
    ]
    np.testing.assert_allclose(
        fit.std_error**2, np.diag(np.linalg.inv(information)), rtol=1e-5
    )
    np.testing.assert_allclose(fit.hazard_ratio, np.exp(beta))


def test_dropout_risk_matches_breslow_estimate(spark, data_dir, entrants, fit):
    centred = entrants[ENTRY_SIGNALS] - entrants[ENTRY_SIGNALS].mean()
    risk = np.exp(centred @ fit.coefficient)
    duration = entrants.duration
    exit_counts = entrants.observed.groupby(duration).sum()
    baseline_hazard = {
        t: exit_counts[t] / risk[duration >= t].sum() for t in exit_counts.index
    }
    scored_pdf = entrants.assign(
        risk=risk, chance=1 - np.exp(-duration.map(baseline_hazard) * risk)
    )
    expected = scored_pdf[scored_pdf.observed == 0][
        [*PLAYER_KEY, "duration", "risk", "chance"]
    ]
    risks_df = longevity.elite_dropout_risk(spark, data_dir)
    assert_same_rows(risks_df, expected.itertuples(index=False))


def test_institution_effects_maximise_penalised_likelihood(spark, data_dir, entrants):
    design = pd.get_dummies(
        entrants[[*ENTRY_SIGNALS, "institution"]], prefix="", prefix_sep=""
    )
    fit = longevity.institution_dropout_hazards(spark, data_dir).toPandas()
    assert len(fit) == design.shape[1]
    fit = fit.set_index("covariate").loc[design.columns]
    covariates = design.to_numpy(float)
    beta = np.log(fit.hazard_ratio.to_numpy())
    gradient, information = -beta, np.eye(len(beta))
    for i in np.flatnonzero(entrants.observed):
        risk = np.exp(covariates @ beta) * (entrants.duration >= entrants.duration[i])
        gradient = (
            gradient + covariates[i] - np.average(covariates, axis=0, weights=risk)
        )
        information += np.cov(covariates.T, aweights=risk, bias=True)
    np.testing.assert_allclose(gradient, 0, atol=1e-6)
    np.testing.assert_allclose(
        fit.std_error**2, np.diag(np.linalg.inv(information)), rtol=1e-7
    )
    membership = design.assign(**dict.fromkeys(ENTRY_SIGNALS, True))
    assert fit.kind.tolist() == ["entry"] * 3 + ["institution"] * (len(fit) - 3)
    assert fit.n_subjects.tolist() == membership.sum().tolist()
    assert fit.n_dropouts.tolist() == membership[entrants.observed == 1].sum().tolist()


@pytest.mark.parametrize(
    "query", [longevity.institution_dropout_hazards, longevity.dropout_risk_backtest]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_recovers_known_coefficient_from_simulated_data(spark):
    lifetime = ceil(-log(rand(2)) / (0.02 * exp(0.7 * col("x"))))
    subjects_df = spark.range(0, 20_000, numPartitions=4).select(randn(1).alias("x"))
    subjects_df = subjects_df.withColumn("life", lifetime).selectExpr(
        "x", "least(life, 40) AS duration", "int(life <= 40) AS observed"
    )
    assert fit_cox(materialize(subjects_df), ["x"]).coefficients == pytest.approx(
        [0.7], abs=0.04
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(1, 0, 1, 2), (2, 0, 3, 1)], id="no exits"),
        pytest.param([(1, 1, 1, 2), (2, 1, 3, 2), (3, 0, 2, 2)], id="constant"),
        pytest.param([(1, 1, 1, 2), (2, 1, 3, 6), (3, 0, 2, 4)], id="collinear"),
        pytest.param(
            [(1, 1, 9, 2), (2, 1, 7, 5), (3, 1, 4, 1), (4, 0, 1, 3)], id="separated"
        ),
        pytest.param(
            [(1, 1, 1, 2), (2, 1, 1, 5), (2, 0, 1, 3), (3, 0, 0, 4)],
            id="half separated",
        ),
    ],
)
def test_estimates_are_null_without_unique_finite_maximum(spark, rows):
    columns = ["duration", "observed", "x", "y"]
    subjects_df = materialize(spark.createDataFrame(rows, columns).coalesce(1))
    model = fit_cox(subjects_df, ["x", "y"])
    expected = [(name, None, None, None, False) for name in "xy"]
    assert_same_rows(model.to_frame(spark).drop("steps"), expected)
    assert (
        with_exit_probability(subjects_df, model).dropna(subset="exit_chance").isEmpty()
    )
