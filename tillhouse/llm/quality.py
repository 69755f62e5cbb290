"""Train a quality classifier on labelled documents and use it to score full texts.

The network is trained on a bounded sample. Scoring is a single pass with no shuffle; the weights
(about 16 kB) are serialized with the job.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, lit, xxhash64

from tillhouse.llm.byte_cnn import Network, train
from tillhouse.llm.rows import make_arrow_udf, utf8
from tillhouse.operators.frames import WriteMetrics, union_all
from tillhouse.sources.scratch import Scratch

DEFAULT_THRESHOLD = 0.7

_N_SEGMENTS = 4


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 2048,
    max_bytes: int = 4096,
    steps: int = 500,
    seed: int = 0,
) -> Network:
    """Fit a network on the texts of the `docs` that have a `quality` of 0 or 1 in `labels`, joined on `doc_id`.

    At most `max_per_label` documents per label are sampled by hash. Each contributes at most `max_bytes`, taken
    from evenly spaced segments of its text. With the defaults, this caps the sample at 16 MB.

    Null ids, other label values and ids with conflicting labels are ignored, and rows are deduplicated by id.
    Unless both classes are present, every text gets the same score: 0 if all examples have label 0,
    and 1 otherwise.
    """
    labels_by_doc = labels.filter(col("quality").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = labels_by_doc.agg(
        avg(col("quality").cast("int")).alias("label")
    ).filter(col("label").isin(0, 1))

    def extract_excerpt(data: bytes) -> bytes:
        if len(data) <= max_bytes:
            return data
        length = max_bytes // _N_SEGMENTS
        starts = np.linspace(0, len(data) - length, _N_SEGMENTS, dtype=int)
        return b"".join(data[start : start + length] for start in starts)

    def sample_by_label(label: int, n_rows: int) -> DataFrame:
        """Sample ids with `label`, pre-filtering to about twice the sample size to keep the sort small."""
        sample_key = xxhash64(lit(seed), "doc_id") / 2.0**64 + 0.5
        candidates = labelled.filter(
            (col("label") == label) & (sample_key * n_rows <= 2 * max_per_label + 20)
        )
        return candidates.orderBy(sample_key, "doc_id").limit(max_per_label)

    with Scratch(docs.sparkSession) as scratch:
        counts = WriteMetrics(
            n_rejected=count_if(col("label") == 0),
            n_accepted=count_if(col("label") == 1),
        )
        labelled = scratch.keep(
            counts.watch(
                valid_labels.join(
                    docs.select("doc_id").distinct(), "doc_id", "left_semi"
                )
            )
        )
        sampled_ids = union_all(
            sample_by_label(label, n_rows)
            for label, n_rows in enumerate(counts.values())
        )
        texts = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
        excerpts = texts.withColumn(
            "excerpt", make_arrow_udf(lambda: extract_excerpt, "binary")(utf8())
        )
        sample = sorted(
            excerpts.groupBy("label", "doc_id")
            .agg(F.min("excerpt").alias("excerpt"))
            .collect()
        )

    prior = 1 - counts["n_rejected"] / max(sum(counts.values()), 1)
    return train(
        [bytes(row.excerpt) for row in sample],
        np.array([row.label for row in sample]),
        prior,
        steps,
        seed,
    )


def quality_score(network: Network, text: Column | str = "text") -> Column:
    """Return the probability, from 0 to 1, that the full text has label 1. Null is scored as an empty string."""
    return make_arrow_udf(lambda: network.probability, "double")(utf8(text))


def score_documents(
    docs: DataFrame, network: Network, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add `score` (the text's `quality_score`) and `predicted` (1 if the score is at least `threshold`, else 0).

    Texts are never truncated. Existing columns with those two names are overwritten and all others are preserved,
    including nulls. Duplicate rows get identical scores. Empty input produces empty output.
    """
    scored = docs.withColumn("score", quality_score(network))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, network: Network, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged. Identical texts are all kept or all dropped."""
    return docs.filter(quality_score(network) >= threshold)
