"""A persistent table of warnings for unmapped store cities and unparseable dates found during cleaning."""

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tillhouse.operators.cleaning import unmapped_cities, unparsed_dates
from tillhouse.operators.frames import WriteMetrics, empty_dataframe, union_all
from tillhouse.schema import CITY_LOOKUP, DATE, DATES, ID, STORES, TEXT, build_schema
from tillhouse.sources.store import TableStore

logger = logging.getLogger(__name__)

LOAD_WARNINGS = "load_warnings"

_COLUMN_TYPES = {
    "warning": TEXT,
    "delivered": DATE,
    "row_no": ID,
    "id": ID,
    "raw_value": TEXT,
    "storename": TEXT,
    "region": TEXT,
}
_MESSAGES = {
    "unmapped_city": "stores are left without a city",
    "unparsed_date": "calendar dates are unreadable",
}


def read_warnings(store: TableStore) -> DataFrame:
    return (
        store.read(LOAD_WARNINGS)
        if store.has(LOAD_WARNINGS)
        else empty_dataframe(store.spark, build_schema(_COLUMN_TYPES))
    )


def record_warnings(
    store: TableStore,
    stores_df: DataFrame,
    calendar_df: DataFrame,
    cities_df: DataFrame,
    date_pattern: str | None = None,
) -> None:
    """Persist a warning for each raw row with an unmapped city or unparseable date, and log the counts.

    Warnings include `delivered` and `row_no` when available, and never drop a row or fail a load.
    Reprocessing the same rows adds no duplicate warnings.
    """
    unmapped_df = unmapped_cities(stores_df, cities_df)
    unparsed_df = unparsed_dates(calendar_df, date_pattern)
    warning_dfs = {
        "unmapped_city": unmapped_df.withColumnsRenamed(
            {"storeid": "id", "city": "raw_value"}
        ),
        "unparsed_date": unparsed_df.withColumnsRenamed(
            {"dateid": "id", "date": "raw_value"}
        ),
    }
    labelled_dfs = (
        df.withColumn("warning", lit(warning)) for warning, df in warning_dfs.items()
    )
    combined_df = union_all(
        [
            *labelled_dfs,
            empty_dataframe(
                store.spark, build_schema({"delivered": DATE, "row_no": ID})
            ),
        ]
    )
    combined_df = combined_df.select(
        *(col(name).try_cast(data_type) for name, data_type in _COLUMN_TYPES.items())
    )

    metrics = WriteMetrics(
        **{warning: count_if(col("warning") == warning) for warning in warning_dfs}
    )
    staged = store.stage(LOAD_WARNINGS, metrics.watch(combined_df))
    if staged.n_rows and store.count(LOAD_WARNINGS):
        unfiltered_write = staged
        staged = store.stage(
            LOAD_WARNINGS,
            store.read_staged(unfiltered_write).exceptAll(read_warnings(store)),
        )
        unfiltered_write.discard()
    store.commit(append=[staged])
    for warning, n_rows in metrics.items():
        if n_rows:
            logger.warning(
                "%d %s; the table %s lists them",
                n_rows,
                _MESSAGES[warning],
                LOAD_WARNINGS,
            )


def record_file_warnings(
    store: TableStore,
    datasets: dict[str, DataFrame],
    day: datetime.date | None,
    date_pattern: str | None,
) -> None:
    """Run `record_warnings` on raw CSV datasets, without row numbers."""
    stores_df, calendar_df = (
        datasets[table.dataset].drop("row_no").withColumn("delivered", lit(day))
        for table in (STORES, DATES)
    )
    record_warnings(store, stores_df, calendar_df, datasets[CITY_LOOKUP], date_pattern)
