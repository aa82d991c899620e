from collections import Counter
from dataclasses import astuple
from datetime import datetime

import numpy as np
import pytest

from patronage.models import repeat_buying
from patronage.plans import forecasts
from patronage.plans.common_sql import CLEANED_LINES, customer_metrics_sql
from patronage.sources.workspace import Workspace
from tests import brute_force
from tests.shop import write_input_tables, make_line, make_edge_case_lines
from tests.support import assert_matches_sql, assert_rows_equal, rows, to_pandas

HISTORIES_SQL = f"""
    SELECT customer_id, count(DISTINCT invoice_date)::INT - 1 AS repeat_days,
           (max(invoice_date) - min(invoice_date))::INT AS active_days,
           (DATE '2011-12-10' - min(invoice_date))::INT AS age_days,
           sum(line_revenue)::DOUBLE / count(DISTINCT invoice_date) AS spend_per_day
    FROM ({CLEANED_LINES}) WHERE invoice_date < '2011-12-10' GROUP BY customer_id"""

CHURNED_SQL = f"""
    SELECT *, customer_id NOT IN (
        SELECT customer_id FROM ({CLEANED_LINES}) WHERE invoice_date BETWEEN '2011-09-11' AND '2011-12-09') AS churned
    FROM ({customer_metrics_sql(f"FROM ({CLEANED_LINES}) WHERE invoice_date < '2011-09-11'", "DATE '2011-09-11'")})"""


def simulate_histories(parameters, num_customers: int) -> list[tuple[int, int, int]]:
    r, alpha, a, b = parameters
    rng, histories = np.random.default_rng(2), []
    for age in rng.choice([200, 400, 700], num_customers):
        repeats = min(rng.geometric(rng.beta(a, b)), 700)
        purchase_days = np.ceil(rng.exponential(alpha / rng.gamma(r), repeats).cumsum())
        purchase_days = np.unique(purchase_days[purchase_days < age])
        histories.append(
            (len(purchase_days), int(purchase_days.max(initial=0)), int(age))
        )
    return histories


def mean_log_likelihood(parameters, histories) -> float:
    counts = Counter(histories)
    total = sum(
        count * np.logaddexp(*brute_force.log_likelihood_terms(parameters, *history))
        for history, count in counts.items()
    )
    return total / len(histories)


def best_by_random_search(histories, steps: int) -> float:
    rng = np.random.default_rng(0)
    log_params = np.log([1, 50, 1, 3])
    best_score = mean_log_likelihood(np.exp(log_params), histories)
    for _ in range(steps):
        candidate = np.clip(
            log_params + rng.normal(0, 10 ** rng.uniform(-2, 0), 4), -12, 12
        )
        if (score := mean_log_likelihood(np.exp(candidate), histories)) > best_score:
            log_params, best_score = candidate, score
    return best_score


def fit_purchase_model(spark, histories) -> repeat_buying.PurchaseModel:
    return repeat_buying.fit(
        spark.createDataFrame(
            histories, "repeat_days int, active_days int, age_days int"
        )
    )


def test_fit_recovers_parameters_from_simulated_customers(spark):
    true_parameters = (0.8, 60.0, 0.9, 3.0)
    histories = simulate_histories(true_parameters, 20_000)
    model = fit_purchase_model(spark, histories)
    assert astuple(model)[2:6] == pytest.approx(true_parameters, rel=0.25)
    assert model.mean_log_likelihood >= mean_log_likelihood(true_parameters, histories)


@pytest.mark.parametrize(
    ("histories", "higher_peak"),
    [
        ([(2, 2, 3), (17, 250, 281)], -35.19346),
        ([(1, 1, 3), (2, 203, 248)], -8.14027),
        ([(1, 27, 77), (1, 1, 27)], -3.6391),
    ],
)
def test_fit_finds_higher_of_two_local_maxima(spark, histories, higher_peak):
    assert (
        fit_purchase_model(spark, histories).mean_log_likelihood > higher_peak - 0.001
    )


@pytest.mark.parametrize(
    "histories",
    [
        [(1, 5, 30)],
        [(0, 0, 300)] * 50 + [(1, 1, 300)],
        [(6, 170 + offset, 180) for offset in range(10)],
        [(0, 0, 20), (0, 0, 370), (2, 30, 360), (3, 290, 300), (372, 372, 373)],
        [(4, 268, 292), (12, 230, 232), (8, 329, 366), (1, 7, 91), (5, 119, 158)],
    ],
    ids=["one customer", "one repeat", "nobody leaves", "a daily buyer", "two peaks"],
)
def test_fit_maximizes_likelihood_even_without_finite_optimum(spark, histories):
    model = fit_purchase_model(spark, histories)
    assert model.mean_log_likelihood == pytest.approx(
        mean_log_likelihood(astuple(model)[2:6], histories), abs=1e-6
    )
    assert model.mean_log_likelihood >= best_by_random_search(histories, 20_000) - 1e-4


@pytest.mark.parametrize("name", ["sample_source", "odd_source"])
def test_forecast_matches_published_formulas(spark, request, name):
    source = request.getfixturevalue(name)
    forecast = forecasts.lifetime_value_forecast(spark, source).toArrow()
    assert_matches_sql(forecast.select(range(5)), HISTORIES_SQL, source)
    actual = sorted(rows(forecast), key=lambda row: -row[1])
    histories = [row[1:4] for row in actual]
    parameters = actual[0][5:9]
    log_likelihood = mean_log_likelihood(parameters, histories)
    expected_summary = (
        len(actual),
        sum(x > 0 for x, _, _ in histories),
        *parameters,
        log_likelihood,
    )
    assert rows(forecasts.purchase_model_fit(spark, source))[0] == pytest.approx(
        expected_summary, rel=1e-3
    )
    assert log_likelihood >= best_by_random_search(histories, 600) - 1e-4
    for _, x, t, age, spend, *_, p_alive, predicted_purchases, lifetime_value in (
        actual[:5] + actual[::40]
    ):
        log_alive, log_churned = brute_force.log_likelihood_terms(parameters, x, t, age)
        assert p_alive == pytest.approx(
            np.exp(log_alive - np.logaddexp(log_alive, log_churned)), rel=1e-5
        )
        assert predicted_purchases == pytest.approx(
            p_alive * brute_force.expected_purchases_if_active(parameters, x, age),
            rel=1e-5,
        )
        assert lifetime_value == pytest.approx(predicted_purchases * spend)


@pytest.mark.parametrize(
    "parameters", [(0.24, 4.4, 0.79, 2.4), (3.0, 0.2, 5.0, 0.3), (0.5, 30.0, 0.1, 0.2)]
)
@pytest.mark.parametrize(
    ("x", "age"), [(0, 1), (0, 370), (3, 40), (372, 373), (3000, 3650)]
)
def test_expected_purchases_match_closed_form(parameters, x, age):
    expected = brute_force.expected_purchases_if_active(parameters, x, age)
    assert repeat_buying.expected_purchases_if_alive(
        parameters, x, age, 365
    ) == pytest.approx(expected, rel=1e-7)


def test_expected_purchases_are_continuous_at_closed_form_singularity():
    nearby_value = brute_force.expected_purchases_if_active(
        (0.5, 30.0, 1.000001, 2.0), 4, 100
    )
    assert repeat_buying.expected_purchases_if_alive(
        (0.5, 30.0, 1.0, 2.0), 4, 100, 365
    ) == pytest.approx(nearby_value, rel=1e-5)


def test_forecast_is_null_without_repeat_customers(spark, tmp_path, empty_source):
    source = write_input_tables(
        tmp_path,
        raw_transactions=[
            make_line(),
            make_line(),
            make_line(day="2011-12-10"),
            make_line("2", None),
        ],
    )
    assert rows(forecasts.purchase_model_fit(spark, source)) == [(1, 0, *[None] * 5)]
    assert rows(forecasts.purchase_model_fit(spark, empty_source)) == [
        (0, 0, *[None] * 5)
    ]
    assert rows(forecasts.lifetime_value_forecast(spark, source)) == [
        ("1", 0, 0, 192, 5.0, *[None] * 7)
    ]


def test_churn_model_outperforms_recency_baseline_on_holdout_period(
    spark, sample_source
):
    workspace = Workspace(spark)
    predictions_df = forecasts.churn_prediction(spark, sample_source, workspace)
    assert_matches_sql(
        predictions_df.drop("churn_probability"), CHURNED_SQL, sample_source
    )
    predictions = to_pandas(predictions_df)
    probabilities = predictions["churn_probability"].to_numpy()
    churned = predictions["churned"].to_numpy()
    auc = brute_force.area_under_roc(probabilities, churned)
    brier_score = ((probabilities - churned) ** 2).mean()
    assert auc > brute_force.area_under_roc(
        predictions["recency_days"].to_numpy(), churned
    )
    assert brier_score < churned.var()
    (evaluation,) = rows(workspace.reports.read("churn_evaluation"))
    assert evaluation == pytest.approx(
        (len(predictions), churned.sum(), brier_score, auc)
    )


def test_future_lines_do_not_leak_into_churn_probability(spark, tmp_path):
    lines = make_edge_case_lines(900, "2010-12-01", 380, seed=0)
    pre_cutoff_lines = [
        line
        for line in lines
        if line["invoice_date"] and line["invoice_date"] < datetime(2011, 9, 11)
    ]
    full_source, pre_cutoff_source = (
        write_input_tables(tmp_path / name, raw_transactions=records)
        for name, records in (("a", lines), ("b", pre_cutoff_lines))
    )
    full_df, pre_cutoff_df = (
        forecasts.churn_prediction(spark, source)
        for source in (full_source, pre_cutoff_source)
    )
    assert_matches_sql(full_df.drop("churn_probability"), CHURNED_SQL, full_source)
    assert_rows_equal(full_df.drop("churned"), pre_cutoff_df.drop("churned"))


@pytest.mark.parametrize(
    ("day", "expected"), [("2011-01-05", 2 / 3), ("2011-08-01", 1 / 2)]
)
def test_churn_prediction_handles_single_class_or_empty_training_set(
    spark, tmp_path, day, expected
):
    source = write_input_tables(tmp_path, raw_transactions=[make_line(day=day)])
    assert rows(
        forecasts.churn_prediction(spark, source).select("churned", "churn_probability")
    ) == [(True, expected)]
