import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df
from tillhouse.llm import queries, rows, tokens
from tillhouse.llm.packing import (
    pair_large_items,
    pack_bins,
    assign_to_sequences,
    build_sequences,
)
from tillhouse.llm.recipe import TOKENIZER
from tillhouse.llm.tokens import Encoder, tokenize_into_chunks, get_tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER))


def reference_pieces(tokenizer, docs, capacity):
    for doc_id, text, *_ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, np.array(
                ids[start : start + capacity], "<u4"
            ).tobytes()


def validate_and_count_sequences(assignments, capacity):
    by_sequence = defaultdict(list)
    for row in assignments:
        by_sequence[row["sequence_id"]].append((row["offset"], row["length"] or 0))
    for chunks in by_sequence.values():
        offsets, lengths = zip(*sorted(chunks))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(by_sequence)


@given(st.lists(st.integers(0, 30), max_size=60))
def test_every_item_is_packed_once_and_no_bin_overflows(lengths):
    lengths.sort(reverse=True)
    bins = pack_bins(lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    bin_loads = sorted(sum(lengths[item] for item in items) for items in bins)
    assert all(load <= 30 for load in bin_loads)
    assert len(bin_loads) < 2 or bin_loads[0] + bin_loads[1] > 30


@given(st.lists(st.integers(11, 30), max_size=8))
def test_large_items_form_as_many_pairs_as_possible(lengths):
    def count_max_pairs(remaining):
        if len(remaining) < 2:
            return 0
        candidates = (
            i for i in range(1, len(remaining)) if remaining[0] + remaining[i] <= 30
        )
        return max(
            [
                count_max_pairs(remaining[1:]),
                *(
                    1 + count_max_pairs(remaining[1:i] + remaining[i + 1 :])
                    for i in candidates
                ),
            ]
        )

    lengths.sort(reverse=True)
    assert len(pair_large_items(lengths, 30)) == len(lengths) - count_max_pairs(lengths)


def test_assigns_small_items_to_best_fit_bin():
    assert pack_bins([27, 22, 15, 13, 8, 3, 2], 30) == [[0, 5], [1, 4], [2, 3, 6]]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 3000)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85  ~~ΣİßA1.😀漢́\x00",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)]
    encoder = Encoder(reference_tokenizer.to_str())
    for batch in (
        texts[:1000],
        [text.replace("~", "") for text in texts[1000:]],
        texts,
    ):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(batch, pa.binary()))
        ]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch
        ]


def test_job_matches_reference_tokens_and_packs_near_optimally(
    spark, small_dir, tokenizer
):
    assignments = records(queries.best_fit_packing(spark, small_dir))
    docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_table(small_dir, "documents")
    ]
    expected = {
        (*chunk_key, len(ids) // 4, zlib.crc32(ids))
        for *chunk_key, ids in reference_pieces(tokenizer, docs, 4096)
    }
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert sorted(
        tuple(row[column] for column in columns) for row in assignments
    ) == sorted(expected)
    assert (
        validate_and_count_sequences(assignments, 4096)
        <= math.ceil(sum(row["length"] for row in assignments) / 4096) + 1
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "piece", "ids", "length"
    )
    assignments_df = assign_to_sequences(
        tokenize_into_chunks(docs, get_tokenizer_path(TOKENIZER), 1, 512), 512
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in records(build_sequences(assignments_df))
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in assignments_df.collect()
    ]
    assert Counter(actual) == Counter(
        reference_pieces(tokenizer, make_edge_case_rows(), 512)
    )


def test_multi_pool_packing_is_near_optimal_without_broadcast(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", -1)
    rng = random.Random(1)
    lengths = [min(100, int(rng.expovariate(1 / 25)) + 1) for _ in range(2000)]
    chunks_df = make_df(
        spark, [(7, length) for length in [*lengths, None]], "doc_id long, length long"
    )
    assignments = records(
        assign_to_sequences(
            with_conflicting_columns(chunks_df, "item", "place", "offset"),
            100,
            pieces_per_pool=500,
        )
    )
    assert len(assignments) == 2001 and {
        (row["item"], row["place"], row["a.b"]) for row in assignments
    } == {("mine",) * 3}
    assert validate_and_count_sequences(assignments, 100) <= sum(lengths) / 100 + 5


def test_raises_when_chunk_exceeds_capacity(spark):
    with pytest.raises(PythonException, match="capacity of 10"):
        assign_to_sequences(make_df(spark, [(11,)], "length long"), 10).collect()


def test_empty_input_returns_no_sequences(spark):
    assert (
        build_sequences(
            assign_to_sequences(
                tokenize_into_chunks(
                    documents(spark, []), get_tokenizer_path(TOKENIZER), 1
                )
            )
        ).count()
        == 0
    )
