"""Streaming loads. State is kept in stored tables rather than Spark's state store, so late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.raw_files import conform_sales
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import first_delivered_rows, drop_null_keys
from tillhouse.plans.layers import compact_layers
from tillhouse.plans.merge import merge_into
from tillhouse.plans.publish import refresh_view
from tillhouse.schema import DATE, PRODUCTS, SALES, TEXT, Table, build_schema
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_lines import CsvLines, text_scan_to_lines
from tillhouse.sources.extract import feed_types
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import QUARANTINE, Warehouse, to_quarantine_rows
from tillhouse.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Progress,
    Trigger,
    start_job,
    read_parquet_stream,
    create_stream_reader,
)

INGESTED_SALES = "ingested_sales"
BAD_LINES = "bad_lines"
RELEASED_SALES = "released_sales"
PENDING_SALES = "waiting_sales"
_KNOWN_PRODUCTS = "listed_products"

_INGESTED_TYPES = {"folder": TEXT, **SALES.types}
_BAD_LINE_TYPES = dict.fromkeys(
    ["folder", "file_name", "line", "reason", "bad_columns"], TEXT
)
_PENDING_TYPES = feed_types(SALES)
_RELEASED_TYPES = {**_PENDING_TYPES, "outcome": TEXT, "released": DATE}


def add_new_sales(
    warehouse: Warehouse, landing: object, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append sales whose IDs are not already stored. Deliveries must arrive complete and in order.

    If a batch contains several deliveries, each ID is taken from its earliest delivery, as if they had been
    processed sequentially. Rows with a null ID are quarantined.
    """

    def commit_batch(batch_df: DataFrame, progress: Progress) -> None:
        new_sales = first_delivered_rows(batch_df, warehouse.read(SALES), SALES.key)
        null_key_rows = to_quarantine_rows(
            SALES, batch_df.filter(col(SALES.key).isNull()), lit("null_key")
        )
        staged = run_concurrently(
            warehouse.spark,
            partial(warehouse.stage, SALES, new_sales),
            partial(warehouse.store.stage, QUARANTINE, null_key_rows),
        )
        warehouse.store.commit(append=staged, progress=progress)
        refresh_view(warehouse, SALES)

    sales_stream = read_parquet_stream(warehouse.spark, landing, feed_types(SALES))
    return start_job(sales_stream, warehouse.store, "new_sales", commit_batch, trigger)


def keep_current(
    warehouse: Warehouse,
    table: Table,
    landing: object,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert incoming rows into a table, keeping the highest `row_no` per key regardless of arrival order.

    Rows with a null key or text that exceeds the column's length limit are quarantined.
    """

    def commit_batch(batch_df: DataFrame, progress: Progress) -> None:
        merge_into(
            warehouse,
            table,
            batch_df,
            check_lengths=True,
            only_newer=True,
            progress=progress,
        )

    change_stream = read_parquet_stream(warehouse.spark, landing, feed_types(table))
    return start_job(
        change_stream, warehouse.store, f"merge_{table.name}", commit_batch, trigger
    )


def ingest_sales_files(
    store: TableStore,
    landing: object,
    file_pattern: str = "sales*.csv",
    line_end: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Ingest sales files from partner folders exactly once, parsing each into typed columns using its own header.

    Valid lines are appended to `INGESTED_SALES`, and invalid ones to `BAD_LINES` with their file and rejection reason.
    Any line ending is accepted unless `line_end` specifies one.
    """
    store.create(
        {
            INGESTED_SALES: build_schema(_INGESTED_TYPES),
            BAD_LINES: build_schema(_BAD_LINE_TYPES),
        }
    )

    def commit_batch(batch_df: DataFrame, progress: Progress) -> None:
        is_valid = col("reason") == "ok"
        with Scratch(store.spark) as scratch:
            csv_lines = CsvLines(
                text_scan_to_lines(batch_df, col("_metadata.file_path")), scratch.keep
            )
            parsed = (
                conform_sales(csv_lines)
                .drop("line_id")
                .withColumnRenamed("status", "reason")
            )
            lines = scratch.keep(
                parsed.withColumn("line", when(~is_valid, col("line")))
            )
            staged = run_concurrently(
                store.spark,
                partial(
                    store.stage,
                    INGESTED_SALES,
                    lines.filter(is_valid).select(*_INGESTED_TYPES),
                ),
                partial(
                    store.stage,
                    BAD_LINES,
                    lines.filter(~is_valid).select(*_BAD_LINE_TYPES),
                ),
            )
        store.commit(append=staged, progress=progress)

    text_stream = create_stream_reader(store.spark).text(
        str(landing), lineSep=line_end, pathGlobFilter=file_pattern
    )
    return start_job(
        text_stream.select("value", "_metadata"),
        store,
        "ingest_sales_files",
        commit_batch,
        trigger,
    )


def release_sales_with_products(
    store: TableStore,
    products: DataFrame,
    sales_landing: object,
    products_landing: object,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Buffer sales in `PENDING_SALES` until their product is known, then append them to `RELEASED_SALES`.

    A sale's `outcome` is "at_once" if its product ID is null or was listed on or before the sale's delivery date,
    and "held" otherwise; `released` is the later of the two dates. Both depend only on delivery dates, so either
    stream may run ahead. A stream-stream join would need unbounded state, or drop sales that wait too long.
    New pending sales are appended, and only files containing a sale of a newly listed product are rewritten.

    Args:
        products: the products known before the stream starts.
    """
    store.create(
        {
            PENDING_SALES: build_schema(_PENDING_TYPES),
            RELEASED_SALES: build_schema(_RELEASED_TYPES),
        }
    )
    if not store.has(_KNOWN_PRODUCTS):
        store.overwrite(
            _KNOWN_PRODUCTS,
            products.select("productid", lit(None).cast(DATE).alias("first_listed")),
        )

    def commit_batch(batch_df: DataFrame, progress: Progress) -> None:
        is_sale = col("is_sale")
        known_products = store.read(_KNOWN_PRODUCTS)
        batch_products = (
            drop_null_keys(batch_df.filter(~is_sale), "productid")
            .groupBy("productid")
            .agg(F.min("delivered").alias("first_listed"))
        )
        staged_products = store.stage(
            _KNOWN_PRODUCTS,
            batch_products.join(known_products, "productid", "left_anti"),
        )
        known_products = known_products.unionByName(
            store.read_staged(staged_products)
        ).withColumn("listed", lit(True))

        rewrite_paths, retained_paths = [], {}
        if staged_products.n_rows:
            rewrite_paths, retained_paths[PENDING_SALES] = store.split_paths(
                PENDING_SALES, store.read_staged(staged_products), "productid"
            )
        pending = store.read(PENDING_SALES, paths=rewrite_paths).unionByName(
            batch_df.filter(is_sale).select(*_PENDING_TYPES)
        )
        sales = lookup_join(pending, known_products, "productid").withColumns(
            {
                "outcome": when(
                    col("first_listed") > col("delivered"), "held"
                ).otherwise("at_once"),
                "released": greatest("delivered", "first_listed"),
            }
        )
        is_releasable = col("productid").isNull() | col("listed").isNotNull()
        with Scratch(store.spark) as scratch:
            sales = scratch.keep(sales)
            staged = run_concurrently(
                store.spark,
                partial(
                    store.stage,
                    RELEASED_SALES,
                    sales.filter(is_releasable).select(*_RELEASED_TYPES),
                ),
                partial(
                    store.stage,
                    PENDING_SALES,
                    sales.filter(~is_releasable).select(*_PENDING_TYPES),
                ),
            )
        store.commit(
            append=[staged_products, *staged], keep=retained_paths, progress=progress
        )
        compact_layers(store, _KNOWN_PRODUCTS, ["productid"])
        compact_layers(store, PENDING_SALES, ["productid", "row_no"])

    sales_stream = read_parquet_stream(
        store.spark, sales_landing, feed_types(SALES)
    ).withColumn("is_sale", lit(True))
    product_stream = read_parquet_stream(
        store.spark, products_landing, feed_types(PRODUCTS)
    ).select("delivered", "productid")
    combined_stream = union_all(
        [sales_stream, product_stream.withColumn("is_sale", lit(False))]
    )
    return start_job(combined_stream, store, "release_sales", commit_batch, trigger)
