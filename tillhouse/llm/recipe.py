"""Configuration shared by the predefined corpus jobs and the corpus pipeline."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.mixing import SourceMixture, cyclic_weights
from tillhouse.llm.tokens import tokenize_into_chunks, get_tokenizer_path

logger = logging.getLogger(__name__)

SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

SURROGATE_KEY_SETTING = "spark.tillhouse.surrogates.secret"
# This key is not secret, so it is only safe for corpora whose PII is synthetic.
_PUBLIC_SURROGATE_KEY = "tillhouse-example-key"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    Each running task holds several off-heap copies of its batch, which adds up at Spark's default of 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    logger.warning(
        "%s is not set, so surrogates are made with a public key", SURROGATE_KEY_SETTING
    )
    return _PUBLIC_SURROGATE_KEY


def build_source_mix(docs: DataFrame) -> SourceMixture:
    """Mix sources with cyclic weights 1, 2, 3, a word budget equal to the corpus size, and at most three passes."""
    return SourceMixture(docs, cyclic_weights((1, 2, 3)), budgets=(1.0,), max_passes=3)


def build_training_chunks(docs: DataFrame) -> DataFrame:
    return tokenize_into_chunks(
        docs, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
