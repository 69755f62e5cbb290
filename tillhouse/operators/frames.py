"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, when
from pyspark.sql.types import StructType

# Column holding the zero-based part number that splits a single write across several commits.
PART_COLUMN = "part_no"


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names without trimming whitespace."""
    return df.toDF(*(name.lower() for name in df.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_hash(columns: Iterable[str]) -> Column:
    """Hash the given columns along with their null flags, since Spark's built-in hash skips nulls."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class WriteMetrics(Mapping):
    """Metrics observed during a write, which avoids a second pass over the data.

    Call `watch` after the last shuffle: Spark counts each task of a job's final stage once, even if it
    is retried. Read the metrics after the write completes. A sum over no rows is reported as 0.
    """

    def __init__(self, **aggregates: Column):
        self._aggregates = aggregates
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(
            self._observation,
            *(expr.alias(name) for name, expr in self._aggregates.items()),
        )

    @cached_property
    def _counts(self) -> dict[str, int]:
        observed = self._observation.get
        return {name: observed[name] or 0 for name in self._aggregates}

    def __getitem__(self, name: str) -> int:
        return self._counts[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._aggregates)

    def __len__(self) -> int:
        return len(self._aggregates)


class PartWriteMetrics:
    """`WriteMetrics` per `part_no`. Yields the sum of every expression for each part, counting booleans as 1 or 0."""

    def __init__(self, n_parts: int, **exprs: Column):
        self._n_parts = n_parts
        part_predicates = [
            F.expr(f"{PART_COLUMN} = {part_no}") for part_no in range(n_parts)
        ]

        def sum_by_part(value: Column) -> Column:
            return array(*(F.sum(when(in_part, value)) for in_part in part_predicates))

        self._tally = WriteMetrics(
            **{name: sum_by_part(expr.cast("long")) for name, expr in exprs.items()}
        )

    def watch(self, df: DataFrame) -> DataFrame:
        return self._tally.watch(df)

    def __iter__(self) -> Iterator[dict[str, int]]:
        for part_no in range(self._n_parts):
            yield {name: sums[part_no] or 0 for name, sums in self._tally.items()}
