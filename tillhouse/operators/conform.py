"""Cast string columns to a table's schema and validate their types and lengths."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_csv, get, octet_length, split, when
from pyspark.sql.types import NumericType

from tillhouse.functions.numerals import lossless_cast_pattern, to_number
from tillhouse.functions.text import concat_matching_names, quoted
from tillhouse.operators.constraints import length_violations
from tillhouse.schema import TEXT, Table, build_schema


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Cast a table's columns from strings to their schema types. Other columns pass through.

    Malformed or overflowing numbers become null, and strings over their length limit are left unchanged.
    `bad_columns` lists the columns with either violation, comma-separated in schema order, and is null for valid rows.
    """
    other_cols = (quoted(name) for name in df.columns if name not in table.types)
    converted = df.select("*", *_typed_columns(table)).withColumn(
        "bad_columns", _invalid_columns(table)
    )
    return converted.selectExpr(
        *other_cols,
        *(f"_typed_{name} AS {name}" for name in table.columns),
        "bad_columns",
    )


def conform_lines(
    lines: DataFrame, table: Table, csv_options: Mapping[str, object]
) -> DataFrame:
    """Apply `conform` to an all-numeric table given as CSV lines in `value`, with fields in schema order.

    As a fast path, one regex match on the whole line confirms that its fields can be cast directly. Only the
    remaining lines are parsed as CSV and validated field by field.
    """
    line, fields = col("value"), col("_fields")
    line_pattern = ",".join(
        f"(?:{lossless_cast_pattern(data_type)})?+"
        for data_type in table.types.values()
    )
    split_lines = lines.withColumn(
        "_fields", when(line.rlike(rf"\A{line_pattern}\z"), split(line, ","))
    )
    string_schema = build_schema(dict.fromkeys(table.columns, TEXT)).simpleString()
    parsed = when(fields.isNull(), from_csv(line, string_schema, csv_options))
    validated = conform(
        split_lines.select(fields, parsed.alias("text")).select(fields, "text.*"), table
    )

    def cast_field(index: int, name: str) -> Column:
        field = get(fields, index)
        return (
            when(octet_length(field) > 0, field.cast(table.types[name]))
            .otherwise(col(name))
            .alias(name)
        )

    return validated.select(
        *(cast_field(index, name) for index, name in enumerate(table.columns)),
        "bad_columns",
    )


@cache
def _typed_columns(table: Table) -> tuple[Column, ...]:
    """Build a `_typed_<name>` cast expression for each column. Cached for reuse across streaming micro-batches."""

    def cast_column(name: str) -> Column:
        data_type = table.types[name]
        if isinstance(data_type, NumericType):
            return to_number(col(name), data_type, truncate=name in table.truncated)
        return col(name).try_cast(data_type)

    return tuple(cast_column(name).alias(f"_typed_{name}") for name in table.columns)


@cache
def _invalid_columns(table: Table) -> Column:
    numeric_cols = [
        name
        for name, data_type in table.types.items()
        if isinstance(data_type, NumericType)
    ]
    violations = {
        name: expr(f"{name} IS NOT NULL AND _typed_{name} IS NULL")
        for name in numeric_cols
    } | length_violations(table)
    return concat_matching_names(
        {name: violations[name] for name in table.columns if name in violations}
    )
