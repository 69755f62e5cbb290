"""Reading, profiling and loading partners' raw text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, posexplode

from tillhouse.analytics import raw_files
from tillhouse.functions.money import sales_totals
from tillhouse.functions.numerals import to_number
from tillhouse.operators.frames import union_all
from tillhouse.plans import partners
from tillhouse.queries.workspace import create_temp_store, opening_warehouse
from tillhouse.schema import DATES, ID, PRODUCTS, SALES, STORES
from tillhouse.sources.csv_lines import FILE_KEY_COLUMNS, CsvLines, is_dataset_file
from tillhouse.sources.extract import Extract
from tillhouse.sources.scratch import materialize


def raw_bundle_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and shape of each partner's five files."""
    return partners.read_bundle(Extract(spark, data_dir).partner_lines()).report


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's lowercased header names, used for case-insensitive column matching."""
    headers = CsvLines(_read_csv_lines(Extract(spark, data_dir)), materialize).headers
    columns_df = headers.select(
        *FILE_KEY_COLUMNS, posexplode("names").alias("column_no", "column_name")
    )
    return columns_df.withColumn("column_no", col("column_no") + 1)


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type from its values to reveal numeric columns that contain text."""
    return raw_files.infer_column_types(
        CsvLines(_read_csv_lines(Extract(spark, data_dir)), materialize)
    )


def profile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three records of each raw file along with its header."""
    return raw_files.preview_records(_read_csv_lines(Extract(spark, data_dir)))


def sales_csv_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw sales lines to the fact table schema and flag invalid lines and fields."""
    lines = raw_files.conform_sales(_read_sales_files(Extract(spark, data_dir)))
    return lines.select("line_id", *SALES.columns, "bad_columns", "status")


def cast_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line's raw date key, such as "20240120.0", and the integer it is cast to on load."""
    lines = _read_sales_files(Extract(spark, data_dir)).columns(["dateid"])
    raw_date_key = col("dateid")
    return lines.select(
        "line_id",
        raw_date_key.alias("written"),
        to_number(raw_date_key, ID, truncate=True).alias("dateid"),
    )


def product_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the product table from the partner files that conform to its schema and return the result."""
    extract = Extract(spark, data_dir)
    warehouse = opening_warehouse(extract, PRODUCTS)
    partners.replace_products(warehouse, extract.partner_lines())
    return warehouse.read(PRODUCTS)


def partner_files_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each partner's extract into a star schema and return its status, row counts and sales totals."""
    store = create_temp_store(spark)
    statuses = partners.load_partner_extracts(
        store, Extract(spark, data_dir).partner_lines()
    )
    count_columns = {
        "n_products": PRODUCTS,
        "n_stores": STORES,
        "n_dates": DATES,
        "n_sales": SALES,
    }
    table_dfs = (
        store.read(table.name).withColumn("counts_as", lit(name))
        for name, table in count_columns.items()
    )
    return (
        union_all(table_dfs)
        .groupBy("folder")
        .agg(
            *(count_if(col("counts_as") == name).alias(name) for name in count_columns),
            *sales_totals()
        )
        .join(statuses, "folder", "right")
        .fillna(0, list(count_columns))
        .select("folder", "status", *count_columns, "total_revenue", "total_quantity")
    )


def _read_csv_lines(extract: Extract) -> DataFrame:
    return extract.partner_lines().filter(col("file_name").endswith(".csv"))


def _read_sales_files(extract: Extract) -> CsvLines:
    return CsvLines(
        extract.partner_lines().filter(is_dataset_file(SALES.dataset)), materialize
    )
