"""Replay stored tables through a streaming job in batches, for backfills and testing against historical data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.extract import list_delivery_dates
from tillhouse.sources.scratch import materialize, create_work_folder
from tillhouse.streaming.runner import PROCESSING_TIME_TRIGGER, process_available_files

N_BATCHES = 3
_LINES_PER_PART = 1_000_000
# Spark lists a landing folder with one task per subfolder, so partner folders are grouped into this many buckets.
_N_BUCKETS = 64


class Replay:
    """A table written once, partitioned by `batch_no`, and published to the `landing` folder one batch at a time."""

    def __init__(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: tuple[str, ...] = (),
    ):
        self.folder = create_work_folder(df.sparkSession, "replay")
        self._held, self.landing = self.folder / "held", self.folder / "landing"
        writer = df.write.format(file_format).option("maxRecordsPerFile", 0)
        writer.partitionBy("batch_no", *partition_by).save(self._held.path)
        self.landing.make_folder()

    def land(self, batch_no: int) -> None:
        batch_dir = self._held / f"batch_no={batch_no}"
        if batch_dir.exists():
            batch_dir.publish_as(self.landing / f"batch-{batch_no}")


def replay_out_of_order(df: DataFrame, key: str) -> Replay:
    """Assign rows to batches by a hash of their unique `key` to simulate out-of-order arrival."""
    return Replay(df.withColumn("batch_no", _hash_to_batch(key)))


def replay_by_delivery(feed: DataFrame) -> Replay:
    """Replay complete deliveries in date order, grouping consecutive deliveries into batches."""
    delivery_dates = list_delivery_dates([feed])
    boundary_dates = {
        delivery_dates[len(delivery_dates) * batch_no // N_BATCHES]
        for batch_no in range(1, N_BATCHES)
        if delivery_dates
    }
    batch_no = sum(
        ((col("delivered") >= boundary).cast("int") for boundary in boundary_dates),
        lit(0),
    )
    return Replay(feed.withColumn("batch_no", batch_no))


def replay_as_csv_files(
    lines: DataFrame, lines_per_part: int = _LINES_PER_PART
) -> Replay:
    """Rebuild CSV files from their lines, assuming one source file per folder. Each folder goes to a single batch.

    Large files are split into parts that each start with the header, so no single task writes the whole file.
    """
    non_empty_lines = lines.filter(col("line") != "")
    n_parts = col("n_parts")
    file_stats = non_empty_lines.groupBy("folder").agg(
        F.min("line_id").alias("header_id"),
        ceil(count("*") / lines_per_part).alias("n_parts"),
    )
    all_parts = sequence(lit(0), n_parts - 1)
    hashed_part = array(pmod(xxhash64("line_id"), n_parts))
    partitioned_lines = (
        lookup_join(non_empty_lines, materialize(file_stats), "folder", "inner")
        .withColumn(
            "part",
            explode(
                when(col("line_id") == col("header_id"), all_parts).otherwise(
                    hashed_part
                )
            ),
        )
        .withColumn(
            "part", col("part") * _N_BUCKETS + pmod(F.hash("folder"), _N_BUCKETS)
        )
        .withColumn("batch_no", _hash_to_batch("folder"))
        .repartition("folder", "part")
        .sortWithinPartitions("batch_no", "part", "folder", "line_id")
    )
    return Replay(
        partitioned_lines.select("batch_no", "part", "folder", "line"),
        "text",
        ("part", "folder"),
    )


def run_replays(start_query: Callable[..., StreamingQuery], *replays: Replay) -> None:
    """Start a query, publish and process each batch in turn, then stop the query and delete the replay files.

    `start_query` must accept a `trigger` keyword argument.
    """
    query = start_query(trigger=PROCESSING_TIME_TRIGGER)
    try:
        for batch_no in range(N_BATCHES):
            for replay in replays:
                replay.land(batch_no)
            process_available_files(query)
    finally:
        query.stop()
        for replay in replays:
            replay.folder.remove()


def _hash_to_batch(key: str) -> Column:
    return pmod(xxhash64(key), N_BATCHES)
