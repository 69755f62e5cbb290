"""Forecast weekly revenue per category from its recent level and chain-wide seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tillhouse.analytics.calendar import with_sale_day
from tillhouse.analytics.subtotals import aggregate_sales_by_category
from tillhouse.functions.dates import week_start
from tillhouse.functions.money import zero_if_null
from tillhouse.sources.scratch import materialize

_WEEKS_PER_YEAR = 52


def weekly_revenue(
    sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate `revenue` by `category` and `week_start`, excluding sales without a date or a matching product."""
    dated_sales = with_sale_day(sales, calendar).withColumn(
        "week_start", week_start(col("sale_day"))
    )
    weekly = aggregate_sales_by_category(dated_sales, products, "week_start")
    return weekly.select(
        "category", "week_start", zero_if_null("revenue").alias("revenue")
    )


def forecast_weeks(weekly: DataFrame, horizon: int = 8, held_out: int = 0) -> DataFrame:
    """Return `forecast` and `actual` revenue for the next `horizon` weeks, for each category in the training data.

    The last `held_out` weeks are excluded from training, so `held_out=horizon` backtests on the latest weeks.
    A forecast is the category's mean over the last 52 weeks times the chain-wide factor for the target week.
    """
    weekly = materialize(weekly)
    first_week, last_week = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    origin = date_add(lit(last_week).cast("date"), 7 * (1 - held_out))
    n_history_weeks = datediff(origin, lit(first_week).cast("date")) / 7
    indexed = weekly.withColumn(
        "week_no", (datediff("week_start", origin) / 7).cast("int")
    )

    week_no = col("week_no")
    revenue = col("revenue")
    category_stats = indexed.groupBy("category").agg(
        F.sum(when(week_no.between(-_WEEKS_PER_YEAR, -1), revenue))
        .cast("double")
        .alias("last_year"),
        map_from_entries(
            collect_list(when(week_no >= 0, struct(week_no, revenue)))
        ).alias("held_out"),
        bool_or(week_no < 0).alias("known"),
    )
    level = try_divide("last_year", least(n_history_weeks, lit(_WEEKS_PER_YEAR)))
    return (
        category_stats.filter("known")
        .withColumn("week_no", _explode_horizon(horizon))
        .join(
            _compute_week_factors(
                indexed.filter(week_no < 0), n_history_weeks, horizon
            ),
            "week_no",
            "left",
        )
        .select(
            "category",
            date_add(origin, week_no * 7).alias("week_start"),
            zero_if_null(try_element_at("held_out", week_no)).alias("actual"),
            greatest(level * coalesce("factor", lit(1.0)), lit(0.0)).alias("forecast"),
        )
    )


def _compute_week_factors(
    history: DataFrame, n_history_weeks: Column, horizon: int
) -> DataFrame:
    """Compute each forecast week's chain-wide revenue in prior years, relative to the preceding 52-week mean.

    The factors capture both seasonality and trend. None are returned without a prior year to compare against.
    """
    week_no = col("week_no")
    years_back = col("years_back")
    history = history.withColumn("years_back", ceil(-week_no / _WEEKS_PER_YEAR))
    weeks_in_year = least(
        n_history_weeks - (years_back - 1) * _WEEKS_PER_YEAR, lit(_WEEKS_PER_YEAR)
    )
    prior_year_levels = history.groupBy((years_back - 1).alias("years_back")).agg(
        (F.sum("revenue").cast("double") / F.max(weeks_in_year)).alias("level")
    )
    weekly_totals = history.groupBy(
        years_back, pmod(week_no, _WEEKS_PER_YEAR).alias("week_no")
    ).agg(F.sum("revenue").alias("revenue"))
    return (
        prior_year_levels.filter((years_back > 0) & (col("level") > 0))
        .withColumn("week_no", _explode_horizon(horizon))
        .join(weekly_totals, ["years_back", "week_no"], "left")
        .groupBy(week_no)
        .agg((F.sum(zero_if_null("revenue")) / F.sum("level")).alias("factor"))
    )


def _explode_horizon(horizon: int) -> Column:
    return explode(sequence(lit(0), lit(horizon - 1)))
