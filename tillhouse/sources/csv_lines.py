"""Parse many partners' CSV files from one DataFrame of lines, using each file's own header.

The input has one row per line: `folder`, `file_name`, `line`, and a `line_id` that orders a file's lines.
Only header extraction aggregates by file. Data lines are parsed without repartitioning by file, so even a
file with a third of all lines is spread across tasks in proportion to its size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from tillhouse.functions.csv_fields import (
    parse_header,
    has_valid_quoting,
    null_if_token,
    split_fields,
    unquote,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import RAW_DATASETS

FILE_KEY_COLUMNS = ["folder", "file_name"]


def is_dataset_file(dataset: str) -> Column:
    """Return whether a line or header belongs to the given raw dataset's file."""
    return col("file_name") == f"{dataset}.csv"


def field_at(position: Column) -> Column:
    """Return the field at a zero-based position, or null for a null token or an out-of-range position."""
    return null_if_token(unquote(get("fields", position)))


class CsvLines:
    """Parser for the CSV files in a DataFrame of lines.

    Attributes:
        headers: one row per file, with the `header_id` of its first non-empty line and that line's lower-cased
            `names`. These are null if the file has no header or its quoting is invalid.
    """

    def __init__(self, lines: DataFrame, keep: Callable[[DataFrame], DataFrame]):
        """Extract the headers. Every later step reuses them, so `keep` materializes them for as long as needed."""
        self._lines = lines
        non_empty_line_id = when(col("line") != "", col("line_id"))
        first_lines = lines.groupBy(*FILE_KEY_COLUMNS).agg(
            F.min(non_empty_line_id).alias("header_id"),
            min_by("line", non_empty_line_id).alias("header"),
        )
        self.headers = keep(
            first_lines.select(
                *FILE_KEY_COLUMNS,
                "header_id",
                parse_header(col("header")).alias("names"),
            )
        )

    def records(self, *header_exprs: str) -> DataFrame:
        """Return the data lines with `fields`, a `malformed` flag, and SQL `header_exprs` evaluated on the header.

        A line is malformed if it has invalid quoting, has more fields than its header, or its header is
        malformed. Its fields are then null. Empty lines are skipped.
        """
        line = col("line")
        headers = self.headers.selectExpr(
            *FILE_KEY_COLUMNS,
            "header_id",
            "array_size(names) AS n_names",
            *header_exprs,
        )
        data_lines = lookup_join(
            self._lines.filter(line != ""), headers, FILE_KEY_COLUMNS, "inner"
        ).filter("line_id != header_id")
        parsed_df = data_lines.withColumn(
            "fields", when(has_valid_quoting(line), split_fields(line))
        )
        is_valid = expr("(array_size(fields) <= n_names) IS TRUE")
        return parsed_df.withColumns(
            {"malformed": ~is_valid, "fields": when(is_valid, col("fields"))}
        )

    def columns(self, column_names: Sequence[str]) -> DataFrame:
        """Return the data lines with the given columns as strings, resolving positions once per file from its header.

        Missing columns are null, extra columns are ignored, and duplicate names resolve to the first occurrence.
        """
        position_exprs = (
            f"int(array_position(names, '{name}') - 1) AS _place_of_{name}"
            for name in column_names
        )
        value_columns = (
            field_at(col(f"_place_of_{name}")).alias(name) for name in column_names
        )
        return self.records(*position_exprs).select(
            *FILE_KEY_COLUMNS, "line_id", "line", "malformed", *value_columns
        )

    def dataset(self, name: str) -> DataFrame:
        """Return the data lines of one of the five raw datasets across all folders, with that dataset's columns."""
        return self.columns(RAW_DATASETS[name]).filter(is_dataset_file(name))


def read_lines(spark: SparkSession, root: object) -> DataFrame:
    """Read the files under `root`, one folder per partner, into a DataFrame of lines."""
    return text_scan_to_lines(
        spark.read.text(str(root), recursiveFileLookup=True), col("_metadata.file_name")
    )


def text_scan_to_lines(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Convert a text scan and its `_metadata` into a DataFrame of lines.

    `folder` is the file's parent directory, which has a plain name or a Hive-style one, `folder=<name>`.
    """

    def percent_decode(name: Column) -> Column:
        return when(
            name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
        ).otherwise(name)

    parent = col("parent")
    partition_value = expr(
        "if(parent = 'folder=__HIVE_DEFAULT_PARTITION__', '', substring_index(parent, '=', -1))"
    )
    return text_df.select(
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("row")
        ).alias("line_id"),
        percent_decode(
            substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
        ).alias("parent"),
        percent_decode(file_name).alias("file_name"),
        col("value").alias("line"),
    ).select(
        "line_id",
        when(parent.startswith("folder="), percent_decode(partition_value))
        .otherwise(parent)
        .alias("folder"),
        "file_name",
        "line",
    )
