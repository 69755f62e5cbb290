"""Profiling and validation reports for raw partner files before they are loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    first,
    lit,
    posexplode,
    when,
)

from tillhouse.functions.numerals import is_numeric
from tillhouse.operators.conform import conform
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import top_n
from tillhouse.schema import RAW_DATASETS, SALES
from tillhouse.sources.csv_lines import FILE_KEY_COLUMNS, CsvLines, field_at


def build_load_status_report(files: CsvLines) -> DataFrame:
    """Report the `status` ("missing", "parse_error" or "loaded") per folder and dataset, and its shape if loaded."""
    line_counts = (
        files.records()
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(count("*").alias("n_lines"), bool_or("malformed").alias("malformed"))
    )
    folders = files.headers.select("folder").distinct()
    expected_datasets = folders.withColumn(
        "dataset", explode(lit(sorted(RAW_DATASETS)))
    )
    file_stats = (
        expected_datasets.withColumn("file_name", concat("dataset", lit(".csv")))
        .join(files.headers.withColumn("present", lit(True)), FILE_KEY_COLUMNS, "left")
        .join(line_counts, FILE_KEY_COLUMNS, "left")
    )
    status = (
        when(col("present").isNull(), "missing")
        .when(col("names").isNull() | col("malformed"), "parse_error")
        .otherwise("loaded")
    )
    return file_stats.select(
        "folder",
        "dataset",
        status.alias("status"),
        when(status == "loaded", coalesce("n_lines", lit(0))).alias("n_rows"),
        when(status == "loaded", array_size("names")).alias("n_cols"),
    )


def infer_column_types(files: CsvLines) -> DataFrame:
    """Count the null, integer, fractional and text values per file and column, and infer the column type.

    Inference follows common DataFrame libraries: a single null turns an integer column into "float", and a
    single non-numeric value turns it into "text". Malformed lines are excluded.
    """
    # Include each header as a row with null fields, so that header-only files still report their columns.
    rows = union_all(
        [
            files.records("names").select(*FILE_KEY_COLUMNS, "names", "fields"),
            files.headers.select(*FILE_KEY_COLUMNS, "names"),
        ]
    )
    cells = rows.select(
        *FILE_KEY_COLUMNS,
        "fields",
        posexplode("names").alias("position", "column_name"),
    ).select(
        *FILE_KEY_COLUMNS,
        (col("position") + 1).alias("column_no"),
        "column_name",
        col("fields").isNotNull().alias("is_data"),
        field_at(col("position")).alias("value"),
    )
    value = col("value")
    count_cols = ["n_null", "n_whole", "n_fraction", "n_text"]
    value_type = (
        when(value.isNull(), "n_null")
        .when(~is_numeric(value), "n_text")
        .when(value.contains("."), "n_fraction")
        .otherwise("n_whole")
    )
    type_counts = (
        cells.withColumn("kind", when(col("is_data"), value_type))
        .groupBy(*FILE_KEY_COLUMNS, "column_no", "column_name")
        .agg(*(count_if(col("kind") == name).alias(name) for name in count_cols))
    )
    n_null, n_whole, n_fraction, n_text = map(col, count_cols)
    inferred_type = (
        when(n_text > 0, "text")
        .when(n_null + n_fraction > 0, "float")
        .when(n_whole > 0, "integer")
        .otherwise("text")
    )
    return type_counts.withColumn("inferred_type", inferred_type)


def preview_records(lines: DataFrame, n: int = 3) -> DataFrame:
    """Return the first `n` unparsed data lines of each file, along with the file's header."""
    first_lines = top_n(
        lines.filter(col("line") != ""), n + 1, [col("line_id")], FILE_KEY_COLUMNS
    )
    header = first("line").over(
        Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("line_id")
    )
    records = first_lines.select(
        *FILE_KEY_COLUMNS,
        (col("place") - 1).alias("record_no"),
        header.alias("header"),
        "line",
    )
    return records.filter(col("record_no") > 0)


def conform_sales(files: CsvLines) -> DataFrame:
    """Cast raw sales records to the fact table schema, adding `bad_columns` and `status`.

    The status is the first of "malformed", "bad_value" and "null_key" (null `salesid` or `dateid`) that applies,
    otherwise "ok".
    """
    status = (
        when(col("malformed"), "malformed")
        .when(col("bad_columns").isNotNull(), "bad_value")
        .when(col("salesid").isNull() | col("dateid").isNull(), "null_key")
        .otherwise("ok")
    )
    return conform(files.columns(SALES.columns), SALES).withColumn("status", status)
