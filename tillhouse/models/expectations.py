"""Estimate each sale's expected values from all other sales, to impute missing revenue and detect data entry errors.

The model consists of log-scale means per product, store and day. Each sale's own contribution is subtracted,
so every prediction is a leave-one-out estimate. Sums are stored as fixed-point integers, which makes the
subtraction exact and the result independent of partitioning.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    grouping,
    lit,
    log,
    rint,
    sqrt,
    try_divide,
    when,
)

from tillhouse.functions.money import safe_divide
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize, materialize_each

_LEVELS = ("productid", "storeid", "dateid")
_SIGNALS = ("log_quantity", "log_unit_price", "log_price_paid")
_SUM_COLUMNS = [f"{stat}_{signal}" for signal in _SIGNALS for stat in ("sum", "n")]
_FIXED_POINT_SCALE = 10_000
# Shrinkage strength: at this many sales, a product, store or day mean has the same weight as the overall mean.
_PRIOR_SALES = 5
# Prices below a tenth of the list price or above ten times it are errors, and are excluded from discount estimates.
_MAX_LOG_RATIO = math.log(10)
# Lower bound on the spread, so that deviations of a few percent are never flagged, even in very uniform sales.
_MIN_SPREAD = 0.05


def with_expected_values(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add finite `expected_quantity` and `expected_revenue` columns; the revenue is 0 if it can't be estimated.

    The expected unit price is the list price adjusted for the day's discount level. Without a list price it falls
    back to the mean unit price of the product's other sales, then to that of the store's other sales.
    """
    sums = _compute_level_sums(
        _with_signals(
            lookup_join(sales, products.select("productid", "saleprice"), "productid")
        )
    )
    enriched = _with_signals(_with_level_sums(sales, sums))
    enriched = enriched.withColumns(
        {
            f"overall_{signal}": _leave_one_out_mean("overall", signal)
            for signal in _SIGNALS
        }
    )
    overall_means = {signal: col(f"overall_{signal}") for signal in _SIGNALS}

    def estimate_effect(level: str, signal: str) -> Column:
        total, n = _leave_one_out_sums(level, signal)
        return coalesce(
            (total - overall_means[signal] * n) / (n + _PRIOR_SALES), lit(0.0)
        )

    log_quantity = overall_means["log_quantity"] + sum(
        estimate_effect(level, "log_quantity") for level in _LEVELS
    )
    log_unit_price = coalesce(
        log("saleprice")
        + overall_means["log_price_paid"]
        + estimate_effect("dateid", "log_price_paid"),
        _leave_one_out_mean("productid", "log_unit_price"),
        overall_means["log_unit_price"] + estimate_effect("storeid", "log_unit_price"),
    )
    revenue = coalesce("qtysold", "expected_quantity") * exp(log_unit_price)
    return enriched.withColumn(
        "expected_quantity", coalesce(exp(log_quantity), lit(1.0))
    ).select(
        *sales.columns,
        "expected_quantity",
        coalesce(revenue, lit(0.0)).alias("expected_revenue"),
    )


def impute_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sale's leave-one-out `predicted` revenue, with `imputed` set where the actual revenue is null."""
    return with_expected_values(sales, products).select(
        "salesid",
        "revenue",
        col("expected_revenue").alias("predicted"),
        col("revenue").isNull().alias("imputed"),
    )


def anomaly_scores(
    sales: DataFrame, products: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Add anomaly scores for each sale's quantity and for its revenue given that quantity.

    Each score is the absolute log-scale residual divided by the typical residual, or null if the value is missing.
    `score` is the larger of the two, and `suspect` names the anomalous column when `score` is at least
    `threshold`. Returned items are scored on absolute quantity, but revenue with the wrong sign scores high.
    """
    residuals = {
        "quantity_score": F.abs(
            asinh(F.abs(col("qtysold").cast("double"))) - asinh("expected_quantity")
        ),
        "revenue_score": F.abs(asinh("revenue") - asinh("expected_revenue")),
    }
    with_residuals = materialize(with_expected_values(sales, products)).withColumns(
        residuals
    )
    # Clip the residuals so that outliers don't inflate the scale used to detect them.
    clipped = [when(col(name) > 1, 1).otherwise(col(name)) for name in residuals]
    spreads = with_residuals.agg(
        *(sqrt(avg(residual * residual)) for residual in clipped)
    ).first()
    scores = {
        name: col(name) / max(round(spread or 0, 6), _MIN_SPREAD)
        for name, spread in zip(residuals, spreads)
    }

    score = greatest(*residuals, lit(0.0))
    suspect = when(
        score >= threshold,
        when(col("revenue_score") == score, "revenue").otherwise("qtysold"),
    )
    return with_residuals.withColumns(scores).withColumns(
        {"score": score, "suspect": suspect}
    )


def _with_signals(sales: DataFrame) -> DataFrame:
    """Add the log-transformed signals as fixed-point integers; each is null unless its input is positive."""
    log_unit_price = log(safe_divide(col("revenue"), col("qtysold")))
    log_price_ratio = log_unit_price - log("saleprice")
    signals = {
        "log_quantity": log("qtysold"),
        "log_unit_price": log_unit_price,
        "log_price_paid": when(
            F.abs(log_price_ratio) <= _MAX_LOG_RATIO, log_price_ratio
        ),
    }
    return sales.withColumns(
        {
            name: rint(value * _FIXED_POINT_SCALE).cast("long")
            for name, value in signals.items()
        }
    )


def _compute_level_sums(signals: DataFrame) -> dict[str, DataFrame]:
    """Fit the model in one scan, returning a table of signal sums and counts for each of product, store and day."""
    level = coalesce(*(when(grouping(key) == 0, key) for key in _LEVELS))
    sums = signals.groupingSets([(key,) for key in _LEVELS], *_LEVELS).agg(
        level.alias("level"),
        F.max("saleprice").alias("saleprice"),
        *(F.sum(name).alias(f"sum_{name}") for name in _SIGNALS),
        *(count(name).alias(f"n_{name}") for name in _SIGNALS),
    )
    return materialize_each(sums, "level", _LEVELS)


def _with_level_sums(sales: DataFrame, sums: dict[str, DataFrame]) -> DataFrame:
    """Add the product, store, day and overall sums to each sale.

    The list price is included with the product sums to avoid a second join against a table of that size.
    """
    for key, level_sums in sums.items():
        price_cols = ["saleprice"] if key == "productid" else []
        sales = lookup_join(
            sales,
            level_sums.selectExpr(
                key, *price_cols, *(f"{name} AS {name}_{key}" for name in _SUM_COLUMNS)
            ),
            key,
        )
    totals = sums["storeid"].agg(*map(F.sum, _SUM_COLUMNS)).first()
    return sales.withColumns(
        {
            f"{name}_overall": lit(value).cast("long")
            for name, value in zip(_SUM_COLUMNS, totals)
        }
    )


def _leave_one_out_sums(level: str, signal: str) -> tuple[Column, Column]:
    """Return the sum and count of a signal over the other sales of the same product, store or day."""
    return (
        expr(f"(sum_{signal}_{level} - coalesce({signal}, 0)) / {_FIXED_POINT_SCALE}"),
        expr(f"n_{signal}_{level} - int({signal} IS NOT NULL)"),
    )


def _leave_one_out_mean(level: str, signal: str) -> Column:
    return try_divide(*_leave_one_out_sums(level, signal))
