"""Revenue trends. Windows run over daily or monthly aggregates, so the calendar bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    last_day,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from tillhouse.analytics.calendar import get_valid_dates, with_sale_day
from tillhouse.analytics.subtotals import (
    aggregate_sales_by_category,
    roll_up_subtotals,
    aggregate_sales,
)
from tillhouse.functions.dates import is_weekend, month_index, month_start
from tillhouse.functions.money import (
    TOTAL_TYPE,
    from_cents,
    zero_if_null,
    safe_divide,
    sum_money_or_zero,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import drop_null_keys
from tillhouse.sources.scratch import materialize

# A gap is unlikely to be random if the store would normally have made at least this many sales during it.
MIN_MISSED_SALES = 15


def with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's `category` to each sale, dropping sales with no matching product."""
    return lookup_join(
        sales, products.select("productid", "category"), "productid", "inner"
    )


def monthly_growth_by_category(
    sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with month-over-month and year-over-year growth.

    Growth is null if the comparison month has no sales or no positive total. Missing months are not forward-filled.
    """
    dated_sales = with_sale_day(sales, calendar).withColumn(
        "month_start", month_start(col("sale_day"))
    )
    monthly_sales = aggregate_sales_by_category(dated_sales, products, "month_start")
    revenue = zero_if_null("revenue")
    month = col("month_start")
    category_window = Window.partitionBy("category").orderBy(month_index(month))
    ytd_window = Window.partitionBy("category", F.year(month)).orderBy(month)

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = F.max(revenue).over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return when(
            prior_revenue > 0, safe_divide(revenue - prior_revenue, prior_revenue)
        )

    return monthly_sales.select(
        "category",
        month,
        revenue.alias("total_revenue"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        F.sum(revenue).over(ytd_window).cast(TOTAL_TYPE).alias("year_to_date"),
    )


def store_daily_revenue(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute `day_revenue` per non-null `storeid` and `sale_day` with sales, including stores not in the dimension."""
    daily_sales = aggregate_sales(
        with_sale_day(drop_null_keys(sales, "storeid"), calendar), "storeid", "sale_day"
    )
    return daily_sales.select(
        "storeid", "sale_day", zero_if_null("revenue").alias("day_revenue")
    )


def store_rolling_revenue(
    sales: DataFrame, calendar: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute daily revenue and rolling totals per store. Days without sales still count toward the window length."""
    window = Window.partitionBy("storeid").orderBy(unix_date("sale_day"))
    total_cents = F.sum((col("day_revenue") * 100).cast("long"))
    rolling_totals = {
        f"revenue_{days}d": from_cents(
            total_cents.over(window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return store_daily_revenue(sales, calendar).withColumns(rolling_totals)


def weekend_uplift_by_store(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each store's average daily revenue on weekends and weekdays, counting only days with sales."""
    weekend = is_weekend(col("sale_day"))
    day_types = {"weekend": weekend, "other": ~weekend}
    store_averages = (
        store_daily_revenue(sales, calendar)
        .groupBy("storeid")
        .agg(
            *(
                count_if(condition).alias(f"{label}_days")
                for label, condition in day_types.items()
            ),
            *(
                safe_divide(
                    F.sum(when(condition, col("day_revenue"))), count_if(condition)
                ).alias(f"{label}_average")
                for label, condition in day_types.items()
            ),
        )
    )
    weekday_avg = col("other_average")
    return store_averages.withColumn(
        "uplift",
        when(weekday_avg > 0, safe_divide(col("weekend_average"), weekday_avg)),
    )


def like_for_like_growth(
    sales: DataFrame, calendar: DataFrame, stores: DataFrame, min_closed_days: int = 7
) -> DataFrame:
    """Compute year-over-year growth per region and month, using only stores that traded throughout both months.

    A store traded throughout a month if it has a sale on or before the first day, a sale on or after the last day,
    and no overlapping gap of at least `min_closed_days` (see `find_trading_gaps`). This excludes openings and
    closures, which change total revenue without reflecting underlying performance.
    """
    daily_sales = _materialize_store_daily_sales(sales, calendar)
    month = col("month_start")
    day = col("sale_day")
    active_periods = daily_sales.groupBy("storeid").agg(
        F.min(day).alias("opened"), F.max(day).alias("closed")
    )
    closures = _find_gaps(daily_sales, calendar, MIN_MISSED_SALES).filter(
        col("n_days") >= min_closed_days
    )
    gap_months = sequence(
        month_start(col("first_day")), col("last_day"), expr("INTERVAL 1 MONTH")
    )
    closure_flags = closures.select(
        "storeid", explode(gap_months).alias("month_start"), lit(True).alias("paused")
    ).distinct()
    monthly_sales = roll_up_subtotals(
        daily_sales, "storeid", month_start(day).alias("month_start")
    ).join(active_periods, "storeid")
    is_full_month = (
        (col("opened") <= month)
        & (col("closed") >= last_day(month))
        & col("paused").isNull()
    )

    yoy_window = (
        Window.partitionBy("storeid").orderBy(month_index(month)).rangeBetween(-12, -12)
    )
    prior_revenue = col("earlier")
    current_total = col("comparable_revenue")
    prior_total = col("year_before_revenue")
    return (
        monthly_sales.join(closure_flags, ["storeid", "month_start"], "left")
        .withColumn(
            "earlier",
            when(
                is_full_month,
                F.max(when(is_full_month, zero_if_null("revenue"))).over(yoy_window),
            ),
        )
        .join(stores, "storeid")
        .groupBy("region", "month_start")
        .agg(
            count("*").alias("n_stores"),
            count(prior_revenue).alias("n_comparable"),
            sum_money_or_zero("revenue").alias("total_revenue"),
            sum_money_or_zero(when(prior_revenue.isNotNull(), col("revenue"))).alias(
                "comparable_revenue"
            ),
            sum_money_or_zero(prior_revenue).alias("year_before_revenue"),
        )
        .withColumn(
            "growth",
            when(
                prior_total > 0, safe_divide(current_total - prior_total, prior_total)
            ),
        )
    )


def find_trading_gaps(
    sales: DataFrame, calendar: DataFrame, min_missed_sales: int = MIN_MISSED_SALES
) -> DataFrame:
    """Find unusually long gaps in each store's sales, which indicate closures or missing point-of-sale data.

    A gap is reported if the store's daily average, from its first sale to its last, predicts at least
    `min_missed_sales` sales during it. One day can be enough for a large store, while a small one may need weeks.
    Only valid calendar dates are counted. A gap that extends to the latest sale across all stores is `ongoing`.
    """
    return _find_gaps(
        _materialize_store_daily_sales(sales, calendar), calendar, min_missed_sales
    )


def _materialize_store_daily_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    return materialize(
        aggregate_sales(
            with_sale_day(drop_null_keys(sales, "storeid"), calendar),
            "storeid",
            "sale_day",
        )
    )


def _find_gaps(
    daily_sales: DataFrame, calendar: DataFrame, min_missed_sales: int
) -> DataFrame:
    day = col("sale_day")
    day_no = col("day_no")
    n_days = col("n_days")
    date_window = Window.orderBy(day)
    store_window = Window.partitionBy("storeid")
    (last_sale_day,) = daily_sales.agg(F.max(day)).first()
    valid_dates = (
        get_valid_dates(calendar)
        .filter(day <= lit(last_sale_day))
        .select(day)
        .distinct()
    )
    date_index = valid_dates.select(
        day,
        row_number().over(date_window).alias("day_no"),
        lag(day).over(date_window).alias("day_before"),
        lead(day).over(date_window).alias("day_after"),
        count("*").over(Window.partitionBy()).cast("int").alias("n_known"),
    )
    next_sale_day_no = lead(day_no).over(store_window.orderBy(day))
    gaps = lookup_join(daily_sales, date_index, "sale_day", "inner").select(
        "storeid",
        col("day_after").alias("first_day"),
        coalesce(
            lead("day_before").over(store_window.orderBy(day)), lit(last_sale_day)
        ).alias("last_day"),
        (coalesce(next_sale_day_no - 1, "n_known") - day_no).alias("n_days"),
        next_sale_day_no.isNull().alias("ongoing"),
        F.sum("n_sales").over(store_window).alias("store_sales"),
        (F.max(day_no).over(store_window) - F.min(day_no).over(store_window) + 1).alias(
            "store_days"
        ),
    )
    missed_sales = n_days * col("store_sales") / col("store_days")
    long_gaps = gaps.filter(missed_sales >= min_missed_sales)
    return long_gaps.select(
        "storeid",
        "first_day",
        "last_day",
        n_days,
        missed_sales.alias("missed_sales"),
        "ongoing",
    )


def revenue_bridge(
    sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Break down each category's revenue change between consecutive calendar years.

    `total_revenue` equals `revenue_before`, minus `lost` (products that stopped selling), plus `gained` (products
    that started selling), plus `volume_effect` and `price_effect` (continuing products), plus `other_change`
    (returns and sales without a quantity). Volume is valued at the prior year's average price. Every category
    with any sales has a row for each year from the dataset's second through its last.
    """
    dated_sales = with_sale_day(sales.dropna(subset="revenue"), calendar)
    is_sale = coalesce(col("qtysold") > 0, lit(False)).alias("is_sale")
    yearly_sales = materialize(
        aggregate_sales(
            dated_sales, "productid", F.year("sale_day").alias("year"), is_sale
        )
    )
    min_year, max_year = yearly_sales.agg(
        coalesce(F.min("year"), lit(0)), coalesce(F.max("year"), lit(0))
    ).first()

    with_year_offsets = yearly_sales.withColumn(
        "years_later", explode(array(lit(0), lit(1)))
    )
    year = (col("year") + col("years_later")).alias("year")
    yoy_sales = with_year_offsets.groupBy("productid", "is_sale", year).agg(
        *(
            F.max(when(col("years_later") == year_offset, col(metric))).alias(
                f"{metric}_{suffix}"
            )
            for year_offset, suffix in enumerate(("now", "before"))
            for metric in ("revenue", "qtysold")
        )
    )
    categories = (
        products.join(yearly_sales, "productid", "left_semi")
        .select("category")
        .distinct()
    )
    year_spine = categories.withColumn(
        "year", explode(sequence(lit(min_year), lit(max_year)))
    )

    revenue = col("revenue_now")
    prior_revenue = col("revenue_before")
    is_sale = col("is_sale")
    volume_effect = when(
        is_sale,
        (col("qtysold_now") - col("qtysold_before"))
        * safe_divide(prior_revenue, col("qtysold_before")),
    )
    return (
        union_all(
            [
                yoy_sales.join(products.select("productid", "category"), "productid"),
                year_spine,
            ]
        )
        .filter(col("year").between(min_year + 1, max_year))
        .groupBy("category", "year")
        .agg(
            sum_money_or_zero(prior_revenue).alias("revenue_before"),
            sum_money_or_zero(when(is_sale & revenue.isNull(), prior_revenue)).alias(
                "lost"
            ),
            sum_money_or_zero(when(is_sale & prior_revenue.isNull(), revenue)).alias(
                "gained"
            ),
            F.sum(volume_effect).alias("volume_effect"),
            F.sum(revenue - prior_revenue - volume_effect).alias("price_effect"),
            sum_money_or_zero(
                when(~is_sale, zero_if_null(revenue) - zero_if_null(prior_revenue))
            ).alias("other_change"),
            sum_money_or_zero(revenue).alias("total_revenue"),
        )
        .fillna(0.0, ["volume_effect", "price_effect"])
    )
