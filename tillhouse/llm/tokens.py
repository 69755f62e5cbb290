"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tillhouse.llm.rows import to_record_batches, slices, utf8

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# Word cache limit (about 40 MB). On overflow the encoder retains the oldest half, which contains the common words.
_MAX_KNOWN_WORDS = 1_000_000
_ENCODE_BATCH_BYTES = 2 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_PROBE_TEXT = "One word,\tanother's\n\n  12 Wörter. ~ end"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes UTF-8 texts as packed token ids.

    If the tokenizer discards whitespace, a word's ids are independent of its context. Each distinct word is
    then encoded once and cached, which is several times faster. Otherwise each text is encoded as a whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.binary())
        self._separator = self._ids(_SEPARATOR)
        per_word_ids = np.concatenate([self._ids(word) for word in _PROBE_TEXT.split()])
        self._words_stand_alone = len(self._separator) == 1 and np.array_equal(
            self._ids(_PROBE_TEXT), per_word_ids
        )

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        if not self._words_stand_alone:
            return self._each(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _recall(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Look up the token ids of distinct words, encoding only the cache misses."""
        if len(self._known_words) > _MAX_KNOWN_WORDS:
            oldest_half = slice(_MAX_KNOWN_WORDS // 2)
            self._known_words, self._known_ids = (
                self._known_words[oldest_half],
                self._known_ids[oldest_half],
            )
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._known_words, words)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        batches = (
            new_words[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = [ids for batch in batches for ids in self._together(batch)]
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, pa.array(new_ids, pa.binary())]
        )
        return self._known_ids.take(cache_indices)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def _each(self, texts: list[bytes]) -> list[bytes]:
        return [self._ids(text.decode(errors="replace")).tobytes() for text in texts]

    def _together(self, words: list[bytes]) -> list[bytes]:
        """Encode words in one call and split on the separator id, or one at a time if a word produces that id."""
        ids = self._ids(f" {_SEPARATOR} ".encode().join(words).decode(errors="replace"))
        separator_offsets = (
            np.flatnonzero(ids == self._separator[0]) * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        if len(separator_offsets) != len(words) - 1:
            return self._each(words)
        packed = ids.tobytes()
        starts = [
            0,
            *(offset + TOKEN_ID_DTYPE.itemsize for offset in separator_offsets),
        ]
        return [
            packed[start:end] for start, end in zip(starts, [*separator_offsets, None])
        ]


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each row, append `eos_id` and split into chunks of `capacity` ids; only the last may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (packed as `TOKEN_ID_DTYPE`). A null or empty text yields one chunk containing only `eos_id`, and texts are never
    truncated. Rows with a null or duplicate `doc_id` are included. Other columns are ignored, and empty input gives
    empty output. The tokenizer file is read on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    # Broadcast the encoder so that it and its word cache are reused across tasks.
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()
    bytes_per_id = TOKEN_ID_DTYPE.itemsize

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for sub_batch in (
            sub_batch
            for batch in batches
            for sub_batch in slices(batch, _ENCODE_BATCH_BYTES)
        ):
            for doc_id, ids in zip(
                sub_batch["doc_id"].to_pylist(), encoder.value.encode(sub_batch["text"])
            ):
                ids += eos_bytes
                for chunk_index, start in enumerate(
                    range(0, len(ids) // bytes_per_id, capacity)
                ):
                    chunk = ids[
                        start * bytes_per_id : (start + capacity) * bytes_per_id
                    ]
                    yield doc_id, chunk_index, start, len(chunk) // bytes_per_id, chunk
            # Python workers are reused, and Arrow would otherwise retain its peak memory allocation.
            pa.default_memory_pool().release_unused()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            iter_chunks(batches), CHUNK_SCHEMA, size=lambda row: len(row[-1])
        )

    return docs.select(col("doc_id").cast("long"), utf8().alias("text")).mapInArrow(
        tokenize_partition, from_arrow_schema(CHUNK_SCHEMA)
    )
