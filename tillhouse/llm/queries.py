"""Predefined jobs over a directory containing the Parquet tables `documents`, `labels`, `pages` and `embeddings`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tillhouse.llm.capture_index import build_capture_histories
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.neighbours import build_index, search_index
from tillhouse.llm.packing import assign_to_sequences
from tillhouse.llm.quality import fit_quality, score_documents
from tillhouse.llm.recipe import (
    SEQUENCE_TOKENS,
    read_table,
    build_source_mix,
    get_surrogate_key,
    build_training_chunks,
    configure_arrow_batch_size,
)
from tillhouse.llm.rows import utf8
from tillhouse.llm.secret_scan import BASE_RULES, RULES, scan_secrets
from tillhouse.llm.sharding import assign_shards, stored_size, text_group_key
from tillhouse.llm.surrogates import replace_personal_data
from tillhouse.llm.warc import read_warc, resolve_revisits, write_warc
from tillhouse.sources.scratch import materialize, create_work_folder


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 4096 tokens; return their positions and token id checksums."""
    chunks = build_training_chunks(read_table(spark, data_dir, "documents"))
    return assign_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that a weighted source mixture takes from each document."""
    return build_source_mix(read_table(spark, data_dir, "documents")).decisions()


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read the archives back and index their captures."""
    archive_dir = create_work_folder(spark, "archives").path
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0)
    index = build_capture_histories(resolve_revisits(read_warc(spark, archive_dir)))
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_cols, "url_key", "timestamp", "position", "capture_no")


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates, and report the number of replacements and the kinds of PII found."""
    replaced = replace_personal_data(
        read_table(spark, data_dir, "documents"),
        get_surrogate_key(spark),
        report="found",
    )
    kinds = array_join(sort_array(array_distinct("found.kind")), ",")
    return replaced.select(
        "doc_id",
        "text",
        size("found").cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality using a network trained with a quarter of the ids held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(utf8("doc_id")) % 4 == 2).alias("held_out")
    network = fit_quality(docs, labels.filter(~held_out))
    return score_documents(docs, network, threshold=0.7).select(
        "doc_id", held_out, "score", "predicted"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards of nearly equal byte size."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        crc32(utf8()).alias("text_crc32"),
        text_group_key().alias("group"),
    )
    sharded = assign_shards(doc_metadata, 16, size=col("size"), group=col("group"))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "byte_offset",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are connected by a word-bigram Jaccard similarity of at least 80%."""
    configure_arrow_batch_size(spark)
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2, percent=80)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of the base rules' findings.

    Each span covers the rule's full match, so the span of an assignment starts at its keyword.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [rule._replace(whole_match=True) for rule in RULES]
    return scan_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        materialize(build_index(embeddings)),
        embeddings.filter(col("vec_id") % 50 == 0),
        k=5,
    )
