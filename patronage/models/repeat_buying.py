"""The BG/NBD repeat-purchase model (Fader, Hardie and Lee, 2005) and customer lifetime value forecasts.

While active, a customer buys at a constant rate drawn from Gamma(r, alpha). After each repeat purchase
they churn permanently with a probability drawn from Beta(a, b). Time is measured in days.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.models.passes import as_matrix, checkpoint_and_cache, sum_kernel
from patronage.operators.joins import join_lookup_table
from patronage.schemas import DOUBLE, LONG, table

HISTORY_COLUMNS = ("repeat_days", "active_days", "age_days")
PARAMETERS = ("r", "alpha", "a", "b")
FORECAST_COLUMNS = ("p_alive", "expected_purchases", "expected_value")
FIT_SCHEMA = table(
    customers=LONG,
    repeat_customers=LONG,
    **dict.fromkeys(PARAMETERS, DOUBLE),
    mean_log_likelihood=DOUBLE
)

MAX_ITERATIONS = 200

# Fitting stops when a step improves the mean log-likelihood by less than this.
TOLERANCE = 1e-7

# Parameters are fitted in log space, clipped to this bound and differentiated with this step size.
_LOG_BOUND = 20.0
_FINITE_DIFFERENCE_STEP = 1e-3

# Maps sets of log-parameters to their mean log-likelihoods, in one pass over the customers.
Objective = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PurchaseModel:
    """A fitted BG/NBD model. The last five fields are None if there are no repeat customers to fit on."""

    customers: int
    repeat_customers: int
    r: float | None = None
    alpha: float | None = None
    a: float | None = None
    b: float | None = None
    mean_log_likelihood: float | None = None


def build_purchase_histories(lines: DataFrame, snapshot_date: date) -> DataFrame:
    """Aggregate the lines before the snapshot date into one row of model inputs per customer.

    ``repeat_days`` counts purchase days after the first, ``active_days`` runs from first to last
    purchase, ``age_days`` from first purchase to the snapshot, and ``spend_per_day`` is per purchase day.
    """
    day = F.col("day")
    return (
        lines.filter(F.col("invoice_date") < snapshot_date)
        .groupBy("customer_id", F.to_date("invoice_date").alias("day"))
        .agg(F.sum("line_revenue").alias("spend"))
        .groupBy("customer_id")
        .agg(
            (F.count("*") - 1).cast("int").alias("repeat_days"),
            F.datediff(F.max(day), F.min(day)).alias("active_days"),
            F.datediff(F.lit(snapshot_date), F.min(day)).alias("age_days"),
            (F.sum("spend").cast("double") / F.count("*")).alias("spend_per_day"),
        )
    )


def fit(histories: DataFrame) -> PurchaseModel:
    """Fit the model by maximum likelihood. Identical histories are evaluated once and weighted by count."""
    with checkpoint_and_cache(
        histories.groupBy(*HISTORY_COLUMNS).agg(F.count("*").alias("weight"))
    ) as history_counts:
        repeat_weight = F.when(F.col("repeat_days") > 0, F.col("weight"))
        num_customers, num_repeat_customers = history_counts.agg(
            F.sum("weight"), F.sum(repeat_weight)
        ).first()
        if not num_repeat_customers:
            return PurchaseModel(num_customers or 0, 0)

        def objective(log_params: np.ndarray) -> np.ndarray:
            trials = np.exp(log_params.reshape(-1, 4))
            means = sum_kernel(
                history_counts,
                lambda rows: log_likelihood(trials, rows)
                @ (rows[:, 3] / num_customers),
            )
            return means.reshape(log_params.shape[:-1])

        log_params, best_log_likelihood = _maximise(objective)
    return PurchaseModel(
        num_customers,
        num_repeat_customers,
        *np.exp(log_params).tolist(),
        float(best_log_likelihood)
    )


def forecast(
    histories: DataFrame, model: PurchaseModel, horizon_days: int = 365
) -> DataFrame:
    """Add the model parameters, ``p_alive``, and the purchases and revenue expected within the horizon."""
    with_params = histories.withColumns(
        {name: F.lit(getattr(model, name)).cast(DOUBLE) for name in PARAMETERS}
    )
    if model.r is None:
        return with_params.withColumns(
            dict.fromkeys(FORECAST_COLUMNS, F.lit(None).cast(DOUBLE))
        )
    params = (model.r, model.alpha, model.a, model.b)

    def forecast_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = [
                expected_purchases_if_alive(params, *pair, horizon_days)
                for pair in as_matrix(batch)
            ]
            yield batch.append_column("if_alive", pa.array(expected, pa.float64()))

    # The conditional expectation is expensive but depends only on these keys, so compute it once per distinct pair.
    keys = ["repeat_days", "age_days"]
    lookup = (
        histories.select(*keys)
        .distinct()
        .mapInArrow(forecast_batches, "repeat_days int, age_days int, if_alive double")
    )
    return (
        join_lookup_table(with_params, lookup, keys)
        .withColumn("p_alive", _probability_alive(model))
        .withColumn("expected_purchases", F.col("p_alive") * F.col("if_alive"))
        .withColumn(
            "expected_value", F.col("expected_purchases") * F.col("spend_per_day")
        )
        .select(*with_params.columns, *FORECAST_COLUMNS)
    )


def log_likelihood(trials: np.ndarray, histories: np.ndarray) -> np.ndarray:
    """Return a log-likelihood matrix with one row per trial parameter set and one column per history.

    Ratios of gamma functions are computed as cumulative sums of logarithms, which are numerically stable for
    very large parameters.
    """
    r, alpha, a, b = trials.T[:, :, None]
    x = histories[:, 0].astype(int)
    t = histories[:, 1]
    age = histories[:, 2]
    k = np.arange(x.max())
    log_ratios = np.log((r + k) / alpha) - np.log1p(a / (b + k))
    purchase_term = np.pad(log_ratios.cumsum(axis=1), ((0, 0), (1, 0)))[:, x]
    alive_term = -(r + x) * np.log1p(age / alpha)
    churn_term = np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log1p(t / alpha)
    return purchase_term + np.where(
        x > 0, np.logaddexp(alive_term, churn_term), alive_term
    )


def expected_purchases_if_alive(
    params: tuple[float, ...], x: float, age: float, horizon: float
) -> float:
    """Return the expected number of purchases within the horizon, given that the customer is still active.

    The k-th purchase requires at least k purchase opportunities, whose count is negative binomial, and
    no churn after the previous k - 1 purchases. Every term of this sum is positive, so it is numerically
    stable for very frequent buyers and for ``a`` near 1, where the usual closed form breaks down.
    """
    r, alpha, a, b = params
    shape, scale = r + x, horizon / (alpha + age)
    k = np.arange(
        int(
            shape * scale + 12 * np.sqrt(shape * scale * (1 + scale)) + 30 * (1 + scale)
        )
    )
    log_ratios = np.log((shape + k) / (k + 1)) - np.log1p(1 / scale)
    opportunity_pmf = np.exp(log_ratios.cumsum() - shape * np.log1p(scale))
    survival_probs = np.cumprod(
        np.concatenate([[1.0], (b + x + k[:-1]) / (a + b + x + k[:-1])])
    )
    return float(opportunity_pmf @ survival_probs.cumsum())


def _probability_alive(model: PurchaseModel) -> Column:
    x, t, age = map(F.col, HISTORY_COLUMNS)
    churn_log_odds = F.log(model.a / (model.b + (x - 1))) + (model.r + x) * F.log1p(
        (age - t) / (model.alpha + t)
    )
    return F.when(x > 0, 1 / (1 + F.exp(churn_log_odds))).otherwise(1.0)


def _maximise(objective: Objective) -> tuple[np.ndarray, float]:
    """Maximise the objective by Newton's method from six starting points at once, with a batched line search.

    The likelihood can have one local maximum where customers have similar churn probabilities, and another
    where they churn either immediately or never; likewise for similar versus widely varying purchase rates.
    Each starting point is the best grid point for one such combination.
    """
    interval_odds_pairs = list(
        product((3, 10, 30, 100, 300, 3000), (0.1, 1, 3, 10, 100))
    )
    grid = np.log(
        [
            [
                (r, r * days_between, a, a * odds)
                for r in shapes
                for days_between, odds in interval_odds_pairs
            ]
            for a, shapes in product((0.003, 0.5, 10), ((0.1, 1), (10, 100)))
        ]
    )
    points, values = _select_best_trials(grid, objective(grid))
    step_sizes = np.append(2.0 ** np.arange(2, -10, -1), 0)
    for _ in range(MAX_ITERATIONS):
        steps = (
            step_sizes[:, None]
            * _compute_newton_steps(objective, points, values)[:, None]
        )
        trials = np.clip(points[:, None] + steps, -_LOG_BOUND, _LOG_BOUND)
        previous_values = values
        points, values = _select_best_trials(trials, objective(trials))
        if (values - previous_values).max() < TOLERANCE:
            break
    return points[values.argmax()], values.max()


def _select_best_trials(
    trials: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return trials[np.arange(len(trials)), values.argmax(axis=1)], values.max(axis=1)


def _compute_newton_steps(
    objective: Objective, points: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the Newton step at each point, estimating the gradient and Hessian by finite differences in one pass."""
    axes, (rows, columns) = np.eye(4), np.triu_indices(4, 1)
    offsets = np.vstack([axes, axes[rows] + axes[columns]]) * _FINITE_DIFFERENCE_STEP
    steps = []
    for value, (forward, backward) in zip(
        values, objective(points[:, None, None] + [offsets, -offsets]), strict=True
    ):
        gradient = (forward - backward)[:4] / (2 * _FINITE_DIFFERENCE_STEP)
        curvatures = (forward + backward - 2 * value) / _FINITE_DIFFERENCE_STEP**2
        hessian = np.diag(curvatures[:4])
        hessian[rows, columns] = hessian[columns, rows] = (
            curvatures[4:] - curvatures[rows] - curvatures[columns]
        ) / 2
        # Using absolute eigenvalues keeps the step in an ascent direction at saddle points and on plateaus.
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        steps.append(
            eigenvectors
            @ np.clip(
                gradient @ eigenvectors / np.maximum(np.abs(eigenvalues), 1e-8), -2, 2
            )
        )
    return np.array(steps)
