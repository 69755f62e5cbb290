"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Results that are reused, or that end an iteration step, are written there as Parquet. Unlike cached
data they survive executor loss, and Spark has accurate size statistics when it plans the next join.
"""

import tempfile
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import empty_dataframe
from tillhouse.sources.files import Location, NewFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_single_process(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write"
    )


_application_folders: dict[tuple[str, str], NewFolder] = {}


def create_work_folder(spark: SparkSession, prefix: str) -> NewFolder:
    """Return a unique path under the shared folder that is deleted when the Spark application ends."""
    parent = shared_folder(spark)
    app_key = (spark.sparkContext.applicationId, parent)
    if app_key not in _application_folders:
        folder = NewFolder(Location(spark, parent), "tillhouse")
        folder.remove_at_exit()
        _application_folders[app_key] = folder
    return NewFolder(Location(spark, _application_folders[app_key]), prefix)


def _write_and_read(df: DataFrame, folder: Location) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df`. The files last until the application ends, so lazy results can depend on them."""
    return _write_and_read(df, create_work_folder(df.sparkSession, "table"))


def materialize_each(
    df: DataFrame, partition_column: str, partition_values: Iterable[str]
) -> dict[str, DataFrame]:
    """Materialize `df` as one table per partition value, so each has its own size statistics for join planning."""
    spark = df.sparkSession
    schema = df.drop(partition_column).schema
    folder = create_work_folder(spark, "tables")
    df.write.partitionBy(partition_column).parquet(folder.path)

    def read_partition(partition: Location) -> DataFrame:
        return (
            spark.read.schema(schema).parquet(partition.path)
            if partition.exists()
            else empty_dataframe(spark, schema)
        )

    return {
        value: read_partition(folder / f"{partition_column}={value}")
        for value in partition_values
    }


class Scratch:
    """Temporary storage for one job's or micro-batch's intermediate tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = create_work_folder(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize `df`. The result is valid only inside the `with` block."""
        return _write_and_read(df, NewFolder(self._folder, "table"))
