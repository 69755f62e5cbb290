"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous stage. Intermediate results are materialized as Parquet
to avoid recomputation in downstream stages or after executor loss.

Every stage processes texts without truncation and returns an empty result for empty input. All stages except
the last preserve the input schema, including any extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import assign_to_sequences
from tillhouse.llm.quality import fit_quality, filter_by_quality_score
from tillhouse.llm.recipe import (
    SEQUENCE_TOKENS,
    read_table,
    build_source_mix,
    get_surrogate_key,
    build_training_chunks,
    configure_arrow_batch_size,
)
from tillhouse.llm.surrogates import replace_personal_data
from tillhouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the `documents` and `labels` tables in `sf_dir`.

    Null text is scored as empty, and identical texts get the same score. If there are no labels, all rows are kept.
    """
    configure_arrow_batch_size(spark)
    return filter_by_quality_score(
        docs,
        fit_quality(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each connected component.

    Documents match when the Jaccard similarity of their five-word shingles is at least 80%. Null and empty texts
    never match, and null IDs sort last. Fully identical rows are reduced to one.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def protect_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`. All rows are kept and nulls are preserved."""
    pseudonymized_df = replace_personal_data(docs, get_surrogate_key(spark))
    return pseudonymized_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count, preserving document IDs.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    return build_source_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, their checksum, its `sequence_id` and `offset`.

    Duplicate rows are each packed. Null or empty text yields a chunk containing only the end-of-document token.
    """
    configure_arrow_batch_size(spark)
    return assign_to_sequences(
        build_training_chunks(docs).withColumn("ids_crc32", crc32("ids")),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("pii_surrogates", protect_people),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
