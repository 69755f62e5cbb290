"""Helpers for building small test corpora. All texts, personal data and credentials in these tests are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n_words, seed):
    """Generate deterministic text of synthetic words, split into sentences and lines."""
    rng = random.Random(seed)
    syllables = "ba be do du ka ki lo mu ne pa ri so ta vu wi zo".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""

    def build_row(doc_id, text, source="web"):
        return (
            (doc_id, None, None, source, None)
            if text is None
            else (doc_id, text, "en", source, len(text))
        )

    return make_df(spark, [build_row(*row) for row in rows], DOCUMENTS_SCHEMA)


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and an ID collision."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n", None),
        (4, prose(30_000, 4), "b"),
        (5, prose(60, 5), "a"),
        (5, prose(60, 5), "a"),
        (6, prose(60, 6), None),
        (6, prose(60, 7), "b"),
        (None, prose(60, 8), "a"),
        (None, None, None),
        (-(2**63), "naïve 😀 漢字 text\x00", "😀"),
    ]


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with an operator's own columns, plus one with a dot in its name."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "a.b"))
    )


def read_sample_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(df):
    return df.toArrow().to_pylist()
