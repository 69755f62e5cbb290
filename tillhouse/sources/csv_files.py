"""Read and write raw CSV datasets. A dataset is a single file or a folder of files with the same header."""

import logging
import operator
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    trim,
    when,
)

from tillhouse.functions.csv_fields import (
    has_unbalanced_quotes,
    parse_header,
    is_valid_record,
    has_valid_quoting,
    null_if_token,
    split_fields,
)
from tillhouse.functions.numerals import to_number
from tillhouse.functions.text import first_matching_name, named
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_sums
from tillhouse.schema import ID, RAW_DATASETS, SALES, TEXT, build_schema
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.csv_lines import field_at
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialize

logger = logging.getLogger(__name__)

# RFC 4180 for reads and writes: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MALFORMED = "malformed record"
# Make Spark's CSV reader validate and drop each file's header without splitting lines into fields.
_WHOLE_LINE_OPTIONS = {
    **CSV_FORMAT,
    "sep": "\ufffe",
    "quote": "",
    "enforceSchema": False,
    "columnPruning": False,
    "columnNameOfCorruptRecord": "_line_with_sep",
}
# Split on every comma, quoted or not. Lines with the wrong field count are also kept in the corrupt record column.
_COMMA_SPLIT_OPTIONS = {
    **_WHOLE_LINE_OPTIONS,
    "sep": ",",
    "quote": "\uffff",
    "maxColumns": 1 << 20,
}
_DOUBLE_PATTERN = r"(?i)\A *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity) *+\z"
_BOOLEAN_LITERALS = ("true", "false")


class UnreadableDatasetError(ValueError):
    """A raw dataset is missing, has no header, or has an unknown column that a load would silently drop."""


def is_input_error(error: Exception) -> bool:
    """Whether a raw file is to blame. A malformed record only shows as the error of the Spark job that meets it."""
    return isinstance(error, UnreadableDatasetError) or _MALFORMED in str(error)


def allows_multiline(dataset: str) -> bool:
    """Return whether a dataset has free text that may contain quoted line breaks. Sales columns are all numeric."""
    return dataset != SALES.dataset


def file_order_key() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position within the file."""
    return struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )


def read_csv(spark: SparkSession, path: object, multiline: bool = False) -> DataFrame:
    """Read a CSV dataset as string columns with lowercased header names, plus a `row_no` file order key.

    For duplicate column names, the first is used. Null tokens become null and short records are padded with nulls.
    Invalid quoting, extra fields or a part file with a mismatched header fail the job that reads them, since each
    would put values in the wrong columns. Files of any size are read in parallel.

    Args:
        multiline: allow line breaks in quoted fields, at the cost of an extra scan to detect them.
    """
    if not Location(spark, path).exists():
        raise UnreadableDatasetError(f"{path} does not exist")
    lines_df = spark.read.text(str(path))
    line = col("value")
    header, has_line_breaks = run_concurrently(
        spark,
        lines_df.filter(trim(line) != "")
        .select(line, parse_header(line).alias("names"))
        .first,
        lambda: multiline
        and lines_df.filter(has_unbalanced_quotes(line)).first() is not None,
    )
    if header is None or header.names is None:
        raise UnreadableDatasetError(f"{path} has no header that can be read")
    if not multiline and header.value.lower().split(",") == [
        name for name in dict.fromkeys(header.names) if name
    ]:
        return _read_mostly_unquoted(spark, str(path), header.value.split(","))

    records_df = (
        _read_multiline_records if has_line_breaks else _read_single_line_records
    )(spark, str(path), header.value)
    record = col("record")
    valid_df = records_df.filter(
        _assert_well_formed(is_valid_record(record, len(header.names)), path, record)
    )
    columns = (
        field_at(lit(header.names.index(name))).alias(name)
        for name in dict.fromkeys(header.names)
    )
    return valid_df.withColumn("fields", split_fields(record)).select(
        *columns, "row_no"
    )


def _assert_well_formed(is_valid: Column, path: object, record: Column) -> Column:
    error_expr = raise_error(
        concat(lit(f"{_MALFORMED} in {path}: "), left(record, lit(200)))
    )
    return when(is_valid, True).otherwise(error_expr)


def _read_mostly_unquoted(
    spark: SparkSession, path: str, column_names: list[str]
) -> DataFrame:
    """Read single-line records whose header has unique, unquoted names. This is the fast path of `read_csv`.

    Lines with no quotes and the expected field count use the fields split by Spark's reader. Only the remaining
    lines have a non-null `_record`, which is validated and parsed according to the CSV quoting rules.
    """
    corrupt_record_col = _COMMA_SPLIT_OPTIONS["columnNameOfCorruptRecord"]
    fields = list(map(named, column_names))
    record = col("_record")
    lines_df = (
        spark.read.options(**_COMMA_SPLIT_OPTIONS)
        .schema(build_schema(dict.fromkeys([*column_names, corrupt_record_col], TEXT)))
        .csv(path)
    )
    has_quote = reduce(operator.or_, (field.contains('"') for field in fields))
    record_to_reparse = coalesce(
        named(corrupt_record_col), when(has_quote, array_join(array(*fields), ",", ""))
    )
    indexed_fields = (field.alias(f"_{index}") for index, field in enumerate(fields))
    records_df = lines_df.select(
        *indexed_fields,
        record_to_reparse.alias("_record"),
        file_order_key().alias("row_no"),
    )
    valid_df = records_df.filter(
        _assert_well_formed(
            record.isNull() | is_valid_record(record, len(column_names)), path, record
        )
    )
    columns = (
        when(record.isNull(), null_if_token(col(f"_{index}")))
        .otherwise(field_at(lit(index)))
        .alias(name.lower())
        for index, name in enumerate(column_names)
    )
    return valid_df.withColumn("fields", split_fields(record)).select(
        *columns, "row_no"
    )


def _read_single_line_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read each data line as an unparsed `record` with its `row_no`."""
    columns = [header, _WHOLE_LINE_OPTIONS["columnNameOfCorruptRecord"]]
    lines_df = (
        spark.read.options(**_WHOLE_LINE_OPTIONS)
        .schema(build_schema(dict.fromkeys(columns, TEXT)))
        .csv(path)
    )
    return lines_df.select(
        coalesce(*map(named, reversed(columns))).alias("record"),
        file_order_key().alias("row_no"),
    )


def _read_multiline_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read records that may span multiple lines, returning the same columns as `_read_single_line_records`.

    A line starts inside a quoted field if the preceding lines contain an odd number of quotes. This is computed
    with a running sum, so no task needs to read an entire file.
    """
    line = col("value")
    quote_parity = col("is_odd")
    record = col("record")
    lines_df = spark.read.text(path, lineSep="\n").select(
        line, file_order_key().alias("row_no")
    )
    position_columns = {
        "file": col("row_no.file_path"),
        "block": col("row_no.file_block_start"),
    }
    lines_df = materialize(
        lines_df.withColumns(
            {**position_columns, "is_odd": has_unbalanced_quotes(line).cast("int")}
        )
    )
    running_counts_df = with_running_sums(
        lines_df, ["row_no.row"], ["file"], n_odd=quote_parity
    )

    n_odd_before = col("n_odd") - quote_parity
    starts_in_quotes = n_odd_before % 2 == 1
    ends_in_quotes = col("n_odd") % 2 == 1
    fragment = when(ends_in_quotes, line).otherwise(regexp_replace(line, r"\r\z", ""))
    balanced_fragment = concat_ws(
        "", when(starts_in_quotes, '"'), fragment, when(ends_in_quotes, '"')
    )
    is_quote_terminated = ~ends_in_quotes | (col("n_odd") < col("n_odd_overall"))
    fragments_df = running_counts_df.filter(
        _assert_well_formed(
            has_valid_quoting(balanced_fragment) & is_quote_terminated, path, line
        )
    )
    multiline_record_id = when(
        starts_in_quotes | ends_in_quotes, shiftright(n_odd_before, 1)
    )
    fragments_df = materialize(
        fragments_df.select(
            "file",
            "row_no",
            fragment.alias("record"),
            multiline_record_id.alias("stretch"),
        )
    )

    assembled_record = array_join(
        sort_array(collect_list(struct("row_no", record)))["record"], "\n"
    ).alias("record")
    multiline_df = (
        fragments_df.dropna(subset="stretch")
        .groupBy("file", "stretch")
        .agg(F.min("row_no").alias("row_no"), assembled_record)
    )
    single_line_df = fragments_df.filter(col("stretch").isNull() & (trim(record) != ""))
    headers_df = materialize(
        single_line_df.groupBy("file").agg(F.min("row_no").alias("header_no"))
    )
    header_matches = _assert_well_formed(
        parse_header(record) == parse_header(lit(header)), path, record
    )
    is_data_row = when(col("row_no") > col("header_no"), True).otherwise(
        ~header_matches
    )
    return (
        lookup_join(single_line_df.unionByName(multiline_df), headers_df, "file")
        .filter(is_data_row)
        .select(record, "row_no")
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first type that fits all its values: bigint, double, boolean or string."""

    def infer_column_type(column: Column) -> Column:
        type_checks = {
            "bigint": ~column.contains(".") & to_number(column, ID).isNotNull(),
            "double": column.rlike(_DOUBLE_PATTERN),
            "boolean": lower(column).isin(*_BOOLEAN_LITERALS),
        }
        n_non_null = nullif(count(column), lit(0))
        return first_matching_name(
            {
                data_type: count_if(condition) == n_non_null
                for data_type, condition in type_checks.items()
            }
        )

    inferred_types = df.agg(
        *(infer_column_type(named(name)) for name in df.columns)
    ).first()
    return df.select(
        *(
            named(name).cast(data_type or "string")
            for name, data_type in zip(df.columns, inferred_types)
        )
    )


def read_raw_dataset(spark: SparkSession, folder: object, dataset: str) -> DataFrame:
    """Read one of the five raw datasets in `folder` as strings, with `row_no`. Missing columns are filled with null."""
    raw_df = read_csv(spark, f"{folder}/{dataset}.csv", allows_multiline(dataset))
    expected_columns = RAW_DATASETS[dataset]
    actual_columns = raw_df.columns[:-1]
    logger.info("opened %s.csv with columns %s", dataset, ", ".join(actual_columns))
    if unknown_columns := [
        name for name in actual_columns if name not in expected_columns
    ]:
        raise UnreadableDatasetError(
            f"{dataset}.csv has unknown columns {unknown_columns}"
        )
    return raw_df.selectExpr(
        *(
            name if name in actual_columns else f"string(NULL) AS {name}"
            for name in expected_columns
        ),
        "row_no",
    )


def read_raw_extract(spark: SparkSession, folder: object) -> dict[str, DataFrame]:
    """Read all five raw datasets in `folder`, keyed by dataset name."""
    return map_concurrently(
        spark, RAW_DATASETS, partial(read_raw_dataset, spark, folder)
    )


def write_raw_extract(datasets: Mapping[str, DataFrame], folder: Location) -> Location:
    """Write each dataset to `<name>.csv` in `folder`, sorted by `row_no` if present. The paths must not exist yet."""

    def write_dataset(dataset: str) -> None:
        df = datasets[dataset]
        ordered_df = df.orderBy("row_no") if "row_no" in df.columns else df
        ordered_df.select(RAW_DATASETS[dataset]).write.options(**CSV_FORMAT).csv(
            (folder / f"{dataset}.csv").path
        )

    map_concurrently(folder.spark, datasets, write_dataset)
    return folder
