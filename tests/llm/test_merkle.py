from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    records,
    with_conflicting_columns,
)
from tillhouse.llm.merkle import (
    build_tree,
    compare_trees,
    compare_versions,
    difference,
    dump_tree,
    fingerprint_documents,
    load_tree,
)

TEXTS = st.text("ab.!。 \n\r#😀", max_size=60)


def tree_to_tuple(node):
    return (
        node.digest,
        node.start,
        node.end,
        [tree_to_tuple(child) for child in node.children],
    )


def chars_outside_spans(text, spans):
    return sorted(
        char
        for index, char in enumerate(text)
        if not any(start <= index < end for start, end in spans)
    )


@given(TEXTS)
def test_leaves_reconstruct_text_and_serialization_round_trips(text):
    root = build_tree(text)
    leaves = [
        leaf
        for section in root.children
        for paragraph in section.children
        for leaf in paragraph.children
    ]
    assert "".join(text[leaf.start : leaf.end] for leaf in leaves) == text
    assert tree_to_tuple(load_tree(dump_tree(root))) == tree_to_tuple(root)


@given(TEXTS, TEXTS)
def test_root_digests_match_only_for_equal_texts_and_diff_covers_changes(old, new):
    similarity, removed, added = difference(build_tree(old), build_tree(new))
    assert (build_tree(old).digest == build_tree(new).digest) == (old == new)
    assert chars_outside_spans(old, removed) == chars_outside_spans(new, added)
    assert 0 <= similarity <= 1 and difference(build_tree(old), build_tree(old)) == (
        1,
        [],
        [],
    )


def test_diff_locates_edited_sentences():
    prefix = prose(3000, 1) + ".\n"
    suffix = ".\n" + prose(3000, 2)
    old = f"{prefix}First. Second one. Third{suffix}"
    new = f"# New heading\n{prefix}First. Second, edited. Third{suffix}"
    similarity, removed, added = difference(build_tree(old), build_tree(new))
    assert [old[start:end] for start, end in removed] == ["Second one. "]
    assert [new[start:end] for start, end in added] == [
        "# New heading\n",
        "Second, edited. ",
    ]
    assert (
        similarity
        > 0.99
        > 0.01
        > difference(build_tree(old), build_tree(prose(6000, 3)))[0]
    )


def test_diff_locates_edit_in_unpunctuated_text():
    assert difference(build_tree("word " * 1000), build_tree("word " * 999 + "last "))[
        1
    ] == [(4864, 5000)]


def test_insertion_preserves_subsequent_section_digests():
    text = prose(10_000, 4)
    old, new = (
        {section.digest for section in build_tree(version).children}
        for version in (text, f"One more line.\n{text}")
    )
    assert len(old) > 20 and len(old - new) <= 1


def test_tree_comparison_matches_text_comparison_on_edge_cases(spark):
    edited_text = prose(60, 5) + " edited"
    docs = fingerprint_documents(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows()), "fingerprint", "tree"
        )
    )
    by_tree = compare_trees(col("tree"), lit(dump_tree(build_tree(edited_text))))
    by_text = compare_versions("text", lit(edited_text), lit(None))
    actual = records(
        docs.select(
            "text", "fingerprint", by_tree.alias("by_tree"), by_text.alias("by_text")
        )
    )
    assert [row["text"] for row in actual] == [
        text for _, text, _ in make_edge_case_rows()
    ]
    for row in actual:
        edited_diff, null_diff = row["by_text"]["versions"]
        assert (
            row["fingerprint"]
            == row["by_text"]["fingerprint"]
            == build_tree(row["text"] or "").digest.hex()
        )
        assert edited_diff == {
            "fingerprint": build_tree(edited_text).digest.hex(),
            **row["by_tree"],
        }
        assert (edited_diff["likeness"] > 0.5) == (row["text"] == prose(60, 5))
        assert null_diff["likeness"] == (not row["text"])


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
