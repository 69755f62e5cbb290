"""Detection and handling of schema constraint violations during a load."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tillhouse.operators.constraints import (
    invalid_columns,
    find_invalid_key_blocks,
    find_invalid_keys,
    find_missing_foreign_keys,
)
from tillhouse.operators.frames import union_all
from tillhouse.schema import SALES, TABLES, Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Violation:
    """The number of rows in a table that violate a rule."""

    table: Table
    rule: str
    n_rows: int

    def __str__(self) -> str:
        return f"{self.table.name}: {self.rule} in {self.n_rows} rows"


class LoadRejectedError(Exception):
    """Raised when a load violates schema constraints. No changes are committed."""

    def __init__(self, violations: list[Violation], *hints: str):
        super().__init__("; ".join([*map(str, violations), *hints]))
        self.violations = violations


class CheckMode(StrEnum):
    """How to handle violations: reject the load, log a warning, or skip validation."""

    REFUSE = "refuse"
    WARN = "warn"
    SKIP = "skip"

    def enforce(self, results: Iterable[Violation]) -> None:
        violations = [result for result in results if result.n_rows]
        if violations and self is CheckMode.REFUSE:
            raise LoadRejectedError(violations)
        if self is CheckMode.WARN:
            for violation in violations:
                logger.warning("loading despite %s", violation)


def find_violations(
    tables: Mapping[Table, DataFrame], dimensions: Mapping[Table, DataFrame]
) -> list[Violation]:
    """Count the rows violating each rule in the four typed tables. Sales foreign keys must exist in `dimensions`.

    Valid tables need a single query. Individual keys are shuffled only to count rows once duplicates are detected.
    """

    def label_counts(table: Table, rule: Column, counts_df: DataFrame) -> DataFrame:
        return counts_df.select(
            lit(table.name).alias("table_name"), rule.alias("rule"), "n_rows"
        )

    results = [
        label_counts(
            SALES,
            concat(lit("unknown "), "column_name"),
            find_missing_foreign_keys(tables[SALES], dimensions),
        )
    ]
    for table, df in tables.items():
        invalid_names = invalid_columns(table, df)
        invalid_df = df.filter(invalid_names.isNotNull()).withColumn("n_rows", lit(1))
        key_rule = when(col("block").isNull(), "null key").otherwise("repeated key")
        results.append(
            label_counts(table, concat(lit("bad value of "), invalid_names), invalid_df)
        )
        results.append(
            label_counts(table, key_rule, find_invalid_key_blocks(df, table.key))
        )

    def build_violation(table: Table, rule: str, n_rows: int) -> Violation:
        if rule == "repeated key":
            (n_rows,) = (
                find_invalid_keys(tables[table].dropna(subset=table.key), table.key)
                .agg(F.sum("n_rows"))
                .first()
            )
        return Violation(table, rule, n_rows)

    counts = (
        union_all(results).groupBy("table_name", "rule").agg(F.sum("n_rows")).collect()
    )
    return [
        build_violation(TABLES[name], rule, n_rows)
        for name, rule, n_rows in sorted(counts)
    ]
