"""Exact quartiles, histograms, density curves and distances between distributions.

Rows are pre-aggregated to one count per distinct value, so a heavily skewed value costs no more than
any other, and no task ever holds all values of a group.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.money import to_cents
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_sums
from tillhouse.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5

# Each block spans 2**16 consecutive integers, so a 32-bit column has at most 2**16 blocks.
_BLOCK_BITS = 16
# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
_KERNEL_REACH = 39


def value_counts(
    df: DataFrame, value: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct non-null integer `value` per group, with its row count in `n_rows`."""
    values = df.select(*group_cols, value.cast("long").alias("value")).filter(
        col("value").isNotNull()
    )
    return values.groupBy(*group_cols, "value").agg(count("*").alias("n_rows"))


def cumulative_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add `n_up_to`, the group's row count up to and including each value, and `n`, the group's total."""
    blocks = counts.withColumn("block", shiftright("value", _BLOCK_BITS))
    return with_running_sums(
        blocks, ["value"], group_cols, n_up_to=col("n_rows")
    ).withColumnRenamed("n_up_to_overall", "n")


def quartiles(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `q1`, `median`, `q3` and the Tukey fences `lower_fence` and `upper_fence` for each group.

    A quantile p is interpolated linearly at zero-based position (n - 1) * p of the sorted values.
    """

    def value_at(position: Column) -> Column:
        return F.min(when(col("n_up_to") > position, col("value")))

    def quantile(p: float) -> Column:
        position = (col("n") - 1) * p
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    stats = (
        cumulative_counts(counts, group_cols)
        .groupBy(*group_cols)
        .agg(*(quantile(p).alias(name) for name, p in QUARTILES.items()))
    )
    fence_offset = (col("q3") - col("q1")) * IQR_MULTIPLIER
    return stats.withColumns(
        {
            "lower_fence": col("q1") - fence_offset,
            "upper_fence": col("q3") + fence_offset,
        }
    )


def boxplot(df: DataFrame, column: str) -> DataFrame:
    """Return one row of box plot statistics for an integer column: `n`, quartiles, whiskers and `n_outliers`.

    A whisker ends at the most extreme value within the fences, but never inside the box.
    """
    counts = value_counts(df, col(column))
    stats = {
        name: lit(value).cast("double")
        for name, value in quartiles(counts).first().asDict().items()
    }
    value, n_rows = col("value"), col("n_rows")
    too_low = value < stats["lower_fence"]
    too_high = value > stats["upper_fence"]
    return counts.agg(
        coalesce(F.sum(n_rows), lit(0)).alias("n"),
        *(stats[name].alias(name) for name in QUARTILES),
        least(F.min(when(~too_low, value)), stats["q1"]).alias("whisker_low"),
        greatest(F.max(when(~too_high, value)), stats["q3"]).alias("whisker_high"),
        coalesce(F.sum(when(too_low | too_high, n_rows)), lit(0)).alias("n_outliers"),
    )


def find_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return the rows strictly outside the Tukey fences of an integer column, with `side` set to "low" or "high".

    The fences are collected as literals so the filter can be pushed down to the scan.
    """
    stats = quartiles(value_counts(df, col(column))).first()
    too_low = col(column) < stats.lower_fence
    too_high = col(column) > stats.upper_fence
    return df.filter(too_low | too_high).withColumn(
        "side", when(too_low, "low").otherwise("high")
    )


def find_outliers_by_group(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Return the rows strictly outside their group's Tukey fences, with both fences. Null groups are excluded."""
    df = df.dropna(subset=[group_col, column])
    stats = quartiles(value_counts(df, col(column), [group_col]), [group_col])
    joined = lookup_join(
        df,
        materialize(stats.select(group_col, "lower_fence", "upper_fence")),
        group_col,
        "inner",
    )
    return joined.filter(~col(column).between(col("lower_fence"), col("upper_fence")))


class Bins:
    """Equal-width bins between the minimum and maximum of `amount_col`. Finding the range takes one scan.

    Bins are left-closed, and the last one also includes its right edge. Amounts are binned in integer cents, so
    rounding can't move one across an edge. If all amounts are equal, the range is extended by 0.5 on each side.

    Attributes:
        number: expression for a row's 1-based bin number; null if the amount is null.
    """

    def __init__(self, df: DataFrame, amount_col: str, n_bins: int):
        cents = to_cents(col(amount_col))
        low, high = df.agg(F.min(cents), F.max(cents)).first()
        self._n_bins = n_bins
        self._n_shown = 0 if low is None else n_bins
        if low == high:
            low, high = (low or 0) - 50, (high or 0) + 50
        self._low, self._span = low, high - low
        bin_index = call_function("div", (cents - low) * n_bins, lit(self._span))
        self.number = when(cents == high, n_bins).otherwise(bin_index + 1)

    def table(self, counts: DataFrame) -> DataFrame:
        """Sum partial counts per bin into `bin`, `lower_edge`, `upper_edge` and `n_rows`, including empty bins."""
        all_bins = counts.sparkSession.range(self._n_shown, numPartitions=1)
        zero_counts = all_bins.select(
            (col("id") + 1).alias("bin"), lit(0).alias("n_rows")
        )

        def edge_at(bin_index: Column) -> Column:
            return (bin_index * self._span + self._low * self._n_bins) / (
                100 * self._n_bins
            )

        return (
            counts.unionByName(zero_counts)
            .groupBy("bin")
            .agg(F.sum("n_rows").alias("n_rows"))
            .select(
                col("bin").cast("int"),
                edge_at(col("bin") - 1).alias("lower_edge"),
                edge_at(col("bin")).alias("upper_edge"),
                "n_rows",
            )
        )


def histogram(df: DataFrame, amount_col: str, n_bins: int) -> DataFrame:
    """Count the rows in each equal-width bin of `amount_col`. See `Bins` for the binning rules."""
    bins = Bins(df, amount_col, n_bins)
    return bins.table(
        df.dropna(subset=amount_col).select(
            bins.number.alias("bin"), lit(1).alias("n_rows")
        )
    )


def density_curves(
    df: DataFrame,
    amount_col: str,
    group_col: str,
    n_points: int,
    bins_per_bandwidth: int | None = None,
) -> DataFrame:
    """Estimate each group's Gaussian kernel `density` at `n_points` evenly spaced points `x` across its `span`.

    The bandwidth follows Scott's rule. Groups with fewer than two distinct amounts are omitted.
    Each amount is expanded only to the grid points within the kernel cutoff.

    The curve is exact unless `bins_per_bandwidth` is given. Amounts are then binned and replaced by the bin mean
    first, which changes a kernel at z bandwidths by at most (z / bins_per_bandwidth)**2 / 8 of its value.
    """
    value = col("value")
    n_rows = col("n_rows")
    point = col("point")
    low = col("low")
    step = col("step")
    bandwidth = col("bandwidth")
    counts = materialize(value_counts(df, to_cents(col(amount_col)), [group_col]))
    kde_params = _kde_parameters(counts, group_col, n_points)
    weighted = lookup_join(counts, kde_params, group_col, "inner", match_nulls=True)
    if bins_per_bandwidth:
        weighted = weighted.groupBy(
            *kde_params.columns, floor((value - low) / bandwidth * bins_per_bandwidth)
        ).agg(
            (low + F.sum((value - low).cast("double") * n_rows) / F.sum(n_rows)).alias(
                "value"
            ),
            F.sum(n_rows).alias("n_rows"),
        )

    first_point = greatest(
        ceil((value - low - bandwidth * _KERNEL_REACH) / step), lit(0)
    )
    last_point = least(
        floor((value - low + bandwidth * _KERNEL_REACH) / step), lit(n_points - 1)
    )
    z = (point * step - (value - low)) / bandwidth
    kernel = (
        exp(z * z / -2) * n_rows / (col("n") * bandwidth / 100 * math.sqrt(2 * math.pi))
    )
    exploded = weighted.filter(first_point <= last_point).withColumn(
        "point", explode(sequence(first_point, last_point))
    )
    grid = kde_params.withColumn(
        "point", explode(sequence(lit(0), lit(n_points - 1)))
    ).select(
        group_col,
        point,
        ((low + point * step) / 100).alias("x"),
        (step * (n_points - 1) / 100).alias("span"),
        "n",
        lit(0.0).alias("density"),
    )
    return (
        union_all([grid, exploded.select(group_col, point, kernel.alias("density"))])
        .groupBy(group_col, (point + 1).cast("int").alias("point_no"))
        .agg(
            *(F.max(name).alias(name) for name in ("x", "span", "n")),
            F.sum("density").alias("density"),
        )
    )


def _kde_parameters(counts: DataFrame, group_col: str, n_points: int) -> DataFrame:
    """Compute each group's grid start, grid step and bandwidth, in cents."""
    decimal_value = col("value").cast("decimal(19,0)")
    moments = counts.groupBy(group_col).agg(
        F.sum("n_rows").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum(decimal_value * col("n_rows")).alias("total"),
        F.sum(decimal_value * decimal_value * col("n_rows")).alias("squares"),
    )
    # Subtract the large terms in exact integer arithmetic to avoid catastrophic cancellation when the variance is small.
    n, total = col("n"), col("total")
    integer_mean = call_function("div", total, n).cast("decimal(19,0)")
    remainder = total - integer_mean * n
    sum_sq_deviations = (col("squares") - integer_mean * (total + remainder)).cast(
        "double"
    ) - F.pow(remainder, 2) / n
    return moments.filter(col("low") < col("high")).select(
        group_col,
        "n",
        "low",
        ((col("high") - col("low")) / (n_points - 1)).alias("step"),
        (sqrt(try_divide(sum_sq_deviations, n - 1)) * F.pow(n, -0.2)).alias(
            "bandwidth"
        ),
    )


def ks_distances(
    baseline: DataFrame, samples: DataFrame, measure_col: str, sample_col: str
) -> DataFrame:
    """Compute each sample's Kolmogorov-Smirnov `distance` from the baseline, or null if the baseline is empty.

    `baseline` holds value counts per `measure_col`, and `samples` per `measure_col` and `sample_col`. The empirical
    CDFs differ most at or just before a sample value, so the baseline is only looked up at those values and is
    never replicated per sample.
    """
    sample_values = samples.select(
        measure_col, "value", lit(0).cast("long").alias("n_rows")
    )
    padded = (
        baseline.unionByName(sample_values)
        .groupBy(measure_col, "value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )

    def ecdf(counts: DataFrame, group_cols: list[str], name: str) -> DataFrame:
        below = try_divide(col("n_up_to") - col("n_rows"), "n").alias("below")
        up_to = try_divide("n_up_to", "n").alias("up_to")
        return cumulative_counts(counts, group_cols).select(
            *group_cols, "value", struct(below, up_to).alias(name)
        )

    cdfs = ecdf(samples, [sample_col, measure_col], "own").join(
        ecdf(padded, [measure_col], "base"), [measure_col, "value"]
    )
    cdf_diff = greatest(
        *(F.abs(col("own")[side] - col("base")[side]) for side in ("below", "up_to"))
    )
    return cdfs.groupBy(sample_col, measure_col).agg(F.max(cdf_diff).alias("distance"))
