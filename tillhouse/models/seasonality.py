"""Separate store size from seasonality, accounting for store openings and closures.

Expected sales are a store level times a month factor, fitted to match the observed totals of every store and
every month, over the months in which each store was open. Store levels have a closed form given the month
factors, so the factors are the only parameters and per-store data is never collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    exp,
    lit,
    unix_date,
)

from tillhouse.analytics.calendar import with_sale_day
from tillhouse.functions.dates import month_start
from tillhouse.operators.versions import drop_null_keys
from tillhouse.sources.scratch import materialize

_TOLERANCE = 1e-12
_MAX_PASSES = 200
# Maximum change in any log factor per step, which keeps early steps where the quadratic approximation holds.
_MAX_STEP = 4.0


def expected_store_months(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return `n_sales`, `expected_sales` and their ratio `performance` for every store and month with a sale."""
    dated_sales = with_sale_day(drop_null_keys(sales, "storeid"), calendar)
    by_store_month = dated_sales.groupBy(
        "storeid", month_start(col("sale_day")).alias("month_start")
    )
    store_months = materialize(by_store_month.agg(count("*").alias("n_sales")))

    month = unix_date("month_start")
    totals = dict(sorted(store_months.groupBy(month).agg(F.sum("n_sales")).collect()))
    months = lit(np.array(list(totals), dtype=np.int32))
    indexed = store_months.withColumn(
        "month_no", array_position(months, month).cast("int") - 1
    )
    log_factors = (
        _fit_log_factors(indexed, np.array(list(totals.values()), dtype=float))
        if totals
        else np.zeros(0)
    )

    store_window = Window.partitionBy("storeid")
    log_factor = lit(log_factors)[col("month_no")]
    weight = col("weight")
    expected = F.sum("n_sales").over(store_window) * (
        weight / F.sum(weight).over(store_window)
    )
    return (
        indexed.withColumn(
            "weight", exp(log_factor - F.max(log_factor).over(store_window))
        )
        .select(*store_months.columns, expected.alias("expected_sales"))
        .withColumn("performance", col("n_sales") / col("expected_sales"))
    )


@dataclass(frozen=True)
class _FitState:
    """The negative log-likelihood at `log_factors`, with its gradient (`surplus`) and Hessian (`curvature`)."""

    log_factors: np.ndarray
    loss: float
    surplus: np.ndarray
    curvature: np.ndarray


def _fit_log_factors(store_months: DataFrame, totals: np.ndarray) -> np.ndarray:
    """Fit the log month factors with Newton's method, running one Spark job per iteration.

    This converges in a few iterations even when few stores span two periods, where iterative proportional
    fitting would need hundreds. The step size is halved whenever a step increases the loss.
    """
    stores = materialize(
        store_months.groupBy("storeid").agg(
            collect_list("month_no").alias("open"), F.sum("n_sales").alias("n_sales")
        )
    )
    best = _evaluate_likelihood(stores, totals, np.log(totals))
    step_size = 1.0
    scale = np.sqrt(totals)
    for _ in range(_MAX_PASSES):
        if np.max(np.abs(best.surplus) / totals) < _TOLERANCE:
            return best.log_factors
        # Factors are identifiable only up to a constant per group of connected months; the ridge term picks one solution.
        scaled_hessian = best.curvature / np.outer(scale, scale) + _TOLERANCE * np.eye(
            len(totals)
        )
        step = np.linalg.solve(scaled_hessian, best.surplus / scale) / scale
        step *= step_size * min(1.0, _MAX_STEP / np.max(np.abs(step)))
        trial = _evaluate_likelihood(stores, totals, best.log_factors - step)
        improved = trial.loss <= best.loss + _TOLERANCE * totals.sum()
        best, step_size = (trial, 1.0) if improved else (best, step_size / 2)
    raise ArithmeticError(f"the month factors did not settle in {_MAX_PASSES} passes")


def _evaluate_likelihood(
    stores: DataFrame, totals: np.ndarray, log_factors: np.ndarray
) -> _FitState:
    n_months = len(totals)

    def compute_partial_sums(batches):
        for batch in batches:
            n_sales = batch["n_sales"].to_numpy(dtype=float)
            store_indices = np.repeat(np.arange(len(batch)), batch["open"].map(len))
            month_indices = np.concatenate(batch["open"].to_list())
            logits = np.full((len(batch), n_months), -np.inf)
            logits[store_indices, month_indices] = log_factors[month_indices]
            log_norms = np.logaddexp.reduce(logits, axis=1)
            shares = np.exp(logits - log_norms[:, None])
            expected = shares * n_sales[:, None]
            sums = np.concatenate(
                [
                    [n_sales @ log_norms],
                    expected.sum(axis=0),
                    (shares.T @ expected).ravel(),
                ]
            )
            yield pd.DataFrame({"position": np.arange(len(sums)), "value": sums})

    partial_sums = stores.mapInPandas(
        compute_partial_sums, "position long, value double"
    )
    sums = (
        partial_sums.groupBy("position")
        .sum("value")
        .toArrow()
        .sort_by("position")
        .column(1)
        .to_numpy()
    )
    expected = sums[1 : n_months + 1]
    cross_products = sums[n_months + 1 :].reshape(n_months, n_months)
    return _FitState(
        log_factors,
        sums[0] - totals @ log_factors,
        expected - totals,
        np.diag(expected) - cross_products,
    )
