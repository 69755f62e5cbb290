"""Shared streaming utilities for reading from a landing folder and committing each batch exactly once."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import DataType

from tillhouse.schema import build_schema
from tillhouse.sources.files import Location
from tillhouse.sources.store import TableStore

# Triggers: process the available files and stop, or run until stopped.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}
PROCESSING_TIME_TRIGGER = {"processingTime": "0 seconds"}

Trigger = Mapping[str, object]
Progress = Mapping[str, object]


class CheckpointMismatchError(RuntimeError):
    """A job's tables were written with a different checkpoint, so it cannot tell which files are already loaded."""


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a recursive stream reader for a landing folder. Files must appear atomically, e.g. via a rename.

    By default, Spark skips files a week older than the newest one. `maxFileAge` is raised so late sales still load.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def read_parquet_stream(
    spark: SparkSession, landing: object, column_types: Mapping[str, DataType]
) -> DataFrame:
    """Stream Parquet files from a landing folder with an explicit schema."""
    return (
        create_stream_reader(spark)
        .schema(build_schema(column_types))
        .parquet(str(landing))
    )


def start_job(
    stream: DataFrame,
    store: TableStore,
    name: str,
    commit_batch: Callable[[DataFrame, Progress], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming job whose checkpoint is stored alongside its tables.

    `commit_batch` must record the progress marker in the same commit as the batch. When Spark retries a
    batch after a crash, the marker shows whether it was already committed, preventing a duplicate write.

    Raises:
        CheckpointMismatchError: if the checkpoint that the progress markers refer to is missing, replaced or stale.
    """
    checkpoint = store.root / "streams" / name
    query_id_key = f"{name} query"
    if (committed_batch_id := store.progress(name)) is not None:
        planned_batch_id = max(
            (
                int(entry)
                for entry in (checkpoint / "offsets").names()
                if entry.isdigit()
            ),
            default=-1,
        )
        if planned_batch_id < committed_batch_id or store.progress(
            query_id_key
        ) not in (None, _read_query_id(checkpoint)):
            raise CheckpointMismatchError(
                f"{checkpoint} didn't commit batch {committed_batch_id} of {name}; restore the one that did"
            )

    def commit_batch_if_new(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.progress(name)
        if last_batch_id is None or batch_id > last_batch_id:
            commit_batch(
                batch_df, {name: batch_id, query_id_key: _read_query_id(checkpoint)}
            )
        else:
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    return writer.foreachBatch(commit_batch_if_new).trigger(**trigger).start()


def _read_query_id(checkpoint: Location) -> str:
    return json.loads((checkpoint / "metadata").read_text())["id"]


def process_available_files(query: StreamingQuery) -> None:
    """Block until a running query has committed all files that have arrived so far."""
    # The first call may return based on a file listing taken just before the last file arrived.
    query.processAllAvailable()
    query.processAllAvailable()
