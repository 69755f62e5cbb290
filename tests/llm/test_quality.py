import zlib

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df
from tillhouse.llm import queries
from tillhouse.llm.byte_cnn import (
    CHUNK_BYTES,
    OVERLAP_BYTES,
    Network,
    chunks_of,
    init_network,
)
from tillhouse.llm.quality import fit_quality, filter_by_quality_score, score_documents

LABELS_SCHEMA = "doc_id long, quality int"


def junk(n_words, seed):
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(n_words, seed).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def network(spark):
    rows = [(i, (prose if i % 4 else junk)(100, i), "a") for i in range(100, 180)]
    labels = [(i, int(i % 4 > 0)) for i in range(100, 180)]
    invalid_labels = [
        (None, 0),
        (5, None),
        (6, 0),
        (6, 1),
        (101, 1),
        (102, 7),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows()),
        "label",
        "place",
        "chunks",
        "quality",
    )
    return fit_quality(
        docs,
        make_df(spark, [*labels, *invalid_labels, (1, 0), (4, 1)], LABELS_SCHEMA),
        max_per_label=40,
        steps=80,
    )


@pytest.mark.parametrize("n_bytes", [0, 1, 255, 256, 257, 504, 505, 3000])
def test_chunks_cover_every_convolution_window(n_bytes):
    data = np.random.default_rng(0).integers(0, 200, n_bytes, np.uint8).tobytes()
    chunks = [chunk.tobytes() for chunk in chunks_of(data)]
    assert {len(chunk) for chunk in chunks} == {CHUNK_BYTES}
    assert all(
        any(data[start : start + OVERLAP_BYTES] in chunk for chunk in chunks)
        for start in range(n_bytes)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(array + rng.normal(0, 0.05, array.shape) for array in init_network(0.5, rng))
    )
    texts = [prose(120, 1).encode(), b"", junk(2000, 2).encode()]
    labels = np.array([1, 0, 0])

    def compute_loss(model):
        return -sum(
            np.log(abs(1 - label - model.probability(text)))
            for text, label in zip(texts, labels)
        )

    gradients = network.gradients(list(map(chunks_of, texts)), labels, np.ones(3))
    for name, array in network._asdict().items():
        step = rng.normal(0, 1e-8, array.shape)
        loss_delta = compute_loss(
            network._replace(**{name: array + step})
        ) - compute_loss(network._replace(**{name: array - step}))
        assert loss_delta / 2 == pytest.approx(
            (getattr(gradients, name) * step).sum(), rel=1e-3
        )


def test_scores_long_text_without_truncation(network):
    clean = prose(5000, 1)
    assert (
        network.probability(clean.encode())
        > 0.7
        > network.probability((clean + junk(20_000, 2)).encode())
    )


def test_scores_and_filters_edge_case_rows_by_text_only(spark, network):
    rows = [*make_edge_case_rows(), (7, junk(60, 9), "a")]
    docs = with_conflicting_columns(documents(spark, rows), "score", "predicted")
    scored = records(score_documents(docs, network))
    assert len(scored) == len(rows)
    for row in scored:
        assert row["score"] == pytest.approx(
            network.probability((row["text"] or "").encode()), abs=1e-5
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    filtered = records(filter_by_quality_score(docs, network))
    assert [row["doc_id"] for row in filtered] == [
        row["doc_id"] for row in scored if row["predicted"]
    ]
    assert (
        {4, 5, 6}
        <= {row["doc_id"] for row in filtered if row["score"] == "mine"}
        <= {row[0] for row in make_edge_case_rows()}
    )


@pytest.mark.parametrize(("marks", "score"), [([], 1), ([(5, 1)], 1), ([(5, 0)], 0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    model = fit_quality(
        documents(spark, make_edge_case_rows()), make_df(spark, marks, LABELS_SCHEMA)
    )
    assert (
        model.probability(b"")
        == model.probability(b"text")
        == pytest.approx(score, abs=1e-5)
    )


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        score_documents(
            docs, fit_quality(docs, make_df(spark, [(1, 0)], LABELS_SCHEMA))
        ).count()
        == 0
    )


def test_job_predicts_held_out_labels(spark, medium_dir, monkeypatch):
    training_ids = []

    def fit_quality_spy(docs, labels):
        training_ids.extend(row.doc_id for row in labels.collect())
        return fit_quality(docs, labels)

    monkeypatch.setattr(queries, "fit_quality", fit_quality_spy)
    scored = {
        row["doc_id"]: row for row in records(queries.quality_scores(spark, medium_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    assert training_ids and not any(
        scored[doc_id]["held_out"] for doc_id in training_ids
    )
    held_out = [
        row
        for row in read_sample_table(medium_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    for label, min_recall in ((0, 0.75), (1, 0.95)):
        predictions = [
            scored[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
