"""Document fingerprints as Merkle trees with four levels: root, sections, paragraphs and sentences.

Equal root digests mean equal texts. Two trees are diffed top-down, descending only into unmatched subtrees,
and the unmatched leaves are the edits. Section boundaries are content-defined and depend only on their own
paragraph, so an insertion doesn't shift the subtrees after it.

All column functions here operate row by row: null text is treated as empty, and no shuffle is needed.
"""

import hashlib
import re
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_128_digest

from tillhouse.llm.rows import make_arrow_udf, utf8

# A paragraph is a line plus any trailing blank lines.
_PARAGRAPH = re.compile(r"[^\n]*+\n(?:[ \t\r]*+\n)*+|[^\n]++")
# Text without punctuation is split every 256 characters so that edits can still be localized.
_SENTENCE = re.compile(r"[^.!?。！？]{0,256}+[.!?。！？]++\s*+|[^.!?。！？]{1,256}+")
# A section ends before a heading, and after roughly one in this many paragraphs, chosen by paragraph digest.
_PARAGRAPHS_PER_SECTION = 8

# Serialized format: the root digest, followed by the remaining nodes in breadth-first order.
_ROOT_BYTES = 32
_NODE_DTYPE = np.dtype([("digest", "V16"), ("n_chars", "<u4"), ("n_children", "<u4")])
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_DIFF_SCHEMA = f"likeness: double, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}"


class Node(NamedTuple):
    """A tree node covering the text span from `start` (inclusive) to `end` (exclusive), in code points."""

    digest: bytes
    start: int
    end: int
    children: tuple | list = ()


def _build_parent(children: list[Node], hash_fn: Callable[[bytes], bytes]) -> Node:
    start, end = (children[0].start, children[-1].end) if children else (0, 0)
    # Domain separation: valid UTF-8 never starts with 0xFF, so a sentence can't be mistaken for an internal node.
    return Node(
        hash_fn(b"\xff" + b"".join([child.digest for child in children])),
        start,
        end,
        children,
    )


def build_tree(text: str) -> Node:
    sections, paragraphs = [], []
    for paragraph in _PARAGRAPH.finditer(text):
        start, sentences = paragraph.start(), []
        for sentence in _SENTENCE.findall(paragraph[0]):
            sentences.append(
                Node(
                    xxh3_128_digest(sentence.encode()),
                    start,
                    start := start + len(sentence),
                )
            )
        paragraphs.append(_build_parent(sentences, xxh3_128_digest))
        at_boundary = start == len(text) or text[start] == "#"
        if at_boundary or paragraphs[-1].digest[0] % _PARAGRAPHS_PER_SECTION == 0:
            sections.append(_build_parent(paragraphs, xxh3_128_digest))
            paragraphs = []
    return _build_parent(sections, lambda digests: hashlib.sha256(digests).digest())


def difference(
    old: Node, new: Node
) -> tuple[float, list[tuple[int, int]], list[tuple[int, int]]]:
    """Return the similarity of two trees, the spans removed from `old`, and the spans added in `new`.

    Similarity is the fraction of both texts' characters covered by shared subtrees. It is 1 for
    identical texts, including empty ones. A passage that was only moved does not count as an edit.
    """
    removed, added = _find_unmatched_nodes([old], [new])
    while any(node.children for node in removed + added):
        removed, added = _find_unmatched_nodes(
            _flatten_children(removed), _flatten_children(added)
        )
    n_changed_chars = sum(node.end - node.start for node in removed + added)
    return (
        1 - n_changed_chars / max(old.end + new.end, 1),
        _nodes_to_spans(removed),
        _nodes_to_spans(added),
    )


def _flatten_children(nodes: list[Node]) -> list[Node]:
    return [child for node in nodes for child in node.children]


def _find_unmatched_nodes(
    old: list[Node], new: list[Node]
) -> tuple[list[Node], list[Node]]:
    """Match nodes one-to-one by digest, earliest first, and return the unmatched nodes from each side."""
    indices_by_digest = {
        digest: deque()
        for digest in {node.digest for node in old} & {node.digest for node in new}
    }
    if not indices_by_digest:
        return old, new
    for index, node in enumerate(new):
        if node.digest in indices_by_digest:
            indices_by_digest[node.digest].append(index)
    unmatched_old, matched_indices = [], set()
    for node in old:
        if indices_by_digest.get(node.digest):
            matched_indices.add(indices_by_digest[node.digest].popleft())
        else:
            unmatched_old.append(node)
    return unmatched_old, [
        node for index, node in enumerate(new) if index not in matched_indices
    ]


def _nodes_to_spans(nodes: list[Node]) -> list[tuple[int, int]]:
    spans = []
    for node in nodes:
        start = spans.pop()[0] if spans and spans[-1][1] == node.start else node.start
        spans.append((start, node.end))
    return spans


def dump_tree(root: Node) -> bytes:
    nodes, level = [], list(root.children)
    while level:
        nodes, level = nodes + level, _flatten_children(level)
    records = np.array(
        [(node.digest, node.end - node.start, len(node.children)) for node in nodes],
        _NODE_DTYPE,
    )
    return root.digest + records.tobytes()


def load_tree(data: bytes | None) -> Node:
    if data is None:
        return build_tree("")
    records = np.frombuffer(data, _NODE_DTYPE, offset=_ROOT_BYTES)
    n_sections = len(records) - int(records["n_children"].sum())
    root = Node(data[:_ROOT_BYTES], 0, int(records["n_chars"][:n_sections].sum()), [])
    record_iter = iter(records.tolist())
    parents = deque([(root, n_sections)])
    while parents:
        parent, n_children = parents.popleft()
        start = parent.start
        for _, (digest, n_chars, n_grandchildren) in zip(
            range(n_children), record_iter
        ):
            parent.children.append(Node(digest, start, start := start + n_chars, []))
            parents.append((parent.children[-1], n_grandchildren))
    return root


def _build_tree_from_utf8(data: bytes) -> Node:
    return build_tree(data.decode(errors="replace"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add `fingerprint` (the hex root digest) and the serialized `tree`, which `compare_trees` diffs without the text.

    Texts are never truncated, and null text is treated as empty. All rows, including duplicates, and all other
    columns are preserved. Existing `fingerprint` and `tree` columns are overwritten. Empty input gives empty output.
    """

    def fingerprint_text(data: bytes) -> tuple[str, bytes]:
        root = _build_tree_from_utf8(data)
        return root.digest.hex(), dump_tree(root)

    result = make_arrow_udf(
        lambda: fingerprint_text, "struct<fingerprint: string, tree: binary>"
    )(utf8())
    return docs.withColumns({name: result[name] for name in ("fingerprint", "tree")})


def compare_trees(old: Column, new: Column) -> Column:
    """Return the `difference` of two serialized trees as a struct of `likeness` and `removed` and `added` spans."""

    def compare(old_tree: bytes | None, new_tree: bytes | None) -> tuple:
        return difference(load_tree(old_tree), load_tree(new_tree))

    return make_arrow_udf(lambda: compare, f"struct<{_DIFF_SCHEMA}>")(
        old.alias("old"), new.alias("new")
    )


def compare_versions(text: Column | str, *versions: Column | str) -> Column:
    """Return the `fingerprint` of `text` and, in `versions`, each version's `fingerprint` and `difference` from it."""

    def compare(base: bytes, *others: bytes) -> tuple:
        root = _build_tree_from_utf8(base)
        return root.digest.hex(), [
            (other.digest.hex(), *difference(root, other))
            for other in map(_build_tree_from_utf8, others)
        ]

    return_type = f"struct<fingerprint: string, versions: array<struct<fingerprint: string, {_DIFF_SCHEMA}>>>"
    return make_arrow_udf(lambda: compare, return_type)(*map(utf8, (text, *versions)))
