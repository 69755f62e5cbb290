from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import make_df
from tillhouse.llm.recipe import configure_arrow_batch_size
from tillhouse.sources.scratch import materialize


def write_corpus(spark, data_dir, rows, labels):
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "verdict", "swaps", "size", "length"
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_stage_outputs_propagate_downstream(spark, tmp_path):
    # The corrupted texts and the email address are synthetic.
    clean = [(i, prose(300, i), "abc"[i % 3]) for i in range(100, 160)]
    corrupted = [(i, prose(100, i).replace(" ", " | "), "a") for i in range(200, 220)]
    duplicates = [(300, clean[0][1], "b"), (301, clean[1][1] + " more", "b")]
    pii_rows = [(302, f"{prose(300, 0)} kim@example.org", "c")]
    labels = (
        [(i, 1) for i in range(100, 140)]
        + [(i, 0) for i in range(200, 210)]
        + [(1, 1), (2, 1), (None, None)]
    )
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean + corrupted + duplicates + pii_rows + make_edge_case_rows(),
        labels,
    )

    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(records(docs))
    filtered, deduplicated, pseudonymized, mixed, _ = (
        Counter(row["doc_id"] for row in rows) for rows in results
    )

    assert {1, 2, 4, 5, 6, None, 300, 301, 302, *range(100, 160)} <= set(
        filtered
    ) and not set(filtered) & set(range(200, 220))
    assert (
        filtered - deduplicated == Counter([5, 300, 301])
        and pseudonymized == deduplicated
    )
    (changed,) = (row for row in results[2] if row not in results[1])
    assert (
        changed["doc_id"] == 302
        and "kim@" not in changed["text"]
        and changed["n_chars"] == len(changed["text"])
    )
    assert all(row in results[2] for row in results[3])
    assert (
        max(Counter((row["doc_id"], row["text"]) for row in results[3]).values()) == 3
    )
    assert Counter(row["doc_id"] for row in results[4] if row["piece"] == 0) == mixed


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )


def test_reduces_arrow_batch_size_unless_explicitly_configured(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == "4000000"
    session.conf.set(config_key, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == "32m"
