"""Mix sources to target weights using deterministic hash-based sampling.

Each document gets a sampling hash of its id and text (the `ticket` column). A source's target is met by a number
of full passes over it, plus one extra copy of the documents whose hash is below a threshold. The threshold comes
from a histogram of sizes bucketed by the leading hash bits. Only the bucket containing the target is refined,
using the next bits, until it holds a single hash value. Documents are never sorted, and the mix for a smaller
budget is a subset of the mix for any larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.text import named
from tillhouse.llm.rows import text_or_empty, unique_column_name
from tillhouse.operators.frames import WriteMetrics
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import assign_range_blocks, with_running_sums
from tillhouse.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
WeightsFn = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 12


def word_count(text: Column | str = "text") -> Column:
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def fixed_weights(weights: Mapping[str | None, float]) -> WeightsFn:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightsFn:
    """Assign the weights in `cycle` round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = [col("source").asc_nulls_last()]
        ranked = with_running_sums(
            assign_range_blocks(sources, order), order, place=lit(1)
        )
        weight = lit([float(weight) for weight in cycle])[
            ((col("place") - 1) % len(cycle)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


class SourceMixture:
    """Sampling thresholds that give each `source` in `docs` its weighted share of one or more budgets.

    Null or empty text has size 0, and a null source is treated as a separate source. Documents are never truncated,
    so a source misses its target by at most half the size of the boundary document, which is included on a tie. Rows
    with the same `doc_id` and text (null-safe) share a sampling hash and count as one document at the boundary.
    Other columns are ignored, regardless of their names. Empty input gives an empty mix.

    Args:
        budgets: target output sizes, as fractions of the total corpus size.
        max_passes: caps each target at this multiple of its source's size; the excess is redistributed to the others.
        size: integer expression for a document's size. Defaults to its word count.
        seed: seed for the sampling hash.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: WeightsFn,
        budgets: Sequence[float] = (1.0,),
        max_passes: float = 3,
        size: Column | None = None,
        seed: int = 0,
    ):
        if not budgets or min(budgets) < 0 or max_passes <= 0:
            raise ValueError(
                "a mix needs budgets that aren't negative, and a positive number of passes"
            )
        self._docs = docs
        self._budgets = list(dict.fromkeys(map(float, budgets)))
        self._ticket = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - _SAMPLING_HASH_BITS
        )
        size = word_count() if size is None else greatest(size.cast("long"), lit(0))
        self._sized = materialize(
            docs.select(
                "doc_id",
                col("source").cast("string"),
                size.alias("size"),
                self._ticket.alias("ticket"),
            )
        )
        sources = materialize(
            weights(
                self._sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
        self.thresholds = _compute_thresholds(
            self._sized, _compute_targets(sources, self._budgets, max_passes)
        )

    def decisions(self, budget: float | None = None) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, the source's `target`, `taken`, `source` and `copies` per row."""
        with_thresholds = lookup_join(
            self._sized, self._of(budget), "source", "inner", match_nulls=True
        )
        copies = _num_copies(col("ticket"), col("passes"), col("threshold"))
        sampled_size = (copies * col("size")).alias("taken")
        return with_thresholds.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "source",
            copies.alias("copies"),
        )

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and all columns unchanged."""
        docs = self._docs
        key_col, rule_col, copy_col = (
            unique_column_name(docs, name) for name in ("source_key", "rule", "copy")
        )
        rules = self._of(budget).select(
            col("source").alias(key_col), struct("passes", "threshold").alias(rule_col)
        )
        with_rules = lookup_join(
            docs.withColumn(key_col, col("source").cast("string")),
            rules,
            key_col,
            "inner",
            match_nulls=True,
        )
        copies = _num_copies(
            self._ticket, col(rule_col)["passes"], col(rule_col)["threshold"]
        )
        return with_rules.withColumn(
            copy_col, explode(array_repeat(lit(0), copies))
        ).select(*map(named, docs.columns))

    def _of(self, budget: float | None) -> DataFrame:
        """Return the thresholds for `budget`, defaulting to the first configured budget."""
        if budget is not None and budget not in self._budgets:
            raise ValueError(f"this mix has the budgets {self._budgets}")
        return self.thresholds.filter(
            col("budget") == (self._budgets[0] if budget is None else budget)
        )


def _num_copies(sampling_hash: Column, passes: Column, threshold: Column) -> Column:
    return (passes + (sampling_hash < threshold).cast("long")).cast("int")


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Compute each source's `target` size for each `budget`."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_passes)

    def build_target(budget: float) -> Column:
        scale = _size_per_weight(sources, weight, cap, budget)
        return struct(
            lit(budget).alias("budget"), least(weight * scale, cap).alias("target")
        )

    return sources.select(
        "source", "source_size", inline(array(*map(build_target, budgets)))
    )


def _size_per_weight(
    sources: DataFrame, weight: Column, cap: Column, budget: float
) -> float:
    """Compute the size per unit weight by water-filling: redistribute excess until no more sources hit their cap."""
    scale, n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * scale
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * budget
                - F.sum(when(is_capped, cap).otherwise(0.0))
            ).alias("to_share"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return scale
        scale = max(scale, totals.to_share / totals.open_weight)
        n_capped = totals.n_full


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's number of full `passes` and the hash `threshold` below which documents get an extra copy.

    An unresolved threshold points to the start of the boundary bucket, and `wanted` is the size left to sample from it.
    """
    target_size = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    state = targets.withColumns(
        {
            "passes": call_function("div", target_size, source_size),
            "wanted": target_size % source_size,
            "threshold": lit(0).cast("long"),
        }
    )
    remaining_bits = _SAMPLING_HASH_BITS
    while True:
        metrics = WriteMetrics(n_open=count_if(col("wanted") > 0))
        state = materialize(metrics.watch(state))
        if not metrics["n_open"]:
            return state.drop("wanted")
        refined = _refine_thresholds(
            doc_sizes, state.filter("wanted > 0"), remaining_bits
        )
        state = state.filter("wanted = 0").unionByName(refined)
        remaining_bits -= _BUCKET_BITS


def _refine_thresholds(
    doc_sizes: DataFrame, unresolved: DataFrame, remaining_bits: int
) -> DataFrame:
    """Narrow each unresolved threshold to the sub-bucket in which the cumulative size reaches `wanted`."""

    def bucket_start(bits: int) -> Column:
        return shiftleft(shiftright("ticket", bits), bits)

    hashes = doc_sizes.filter("size > 0").select(
        "source", "ticket", "size", bucket_start(remaining_bits).alias("threshold")
    )
    boundary_docs = lookup_join(
        hashes, unresolved, ["source", "threshold"], "inner", match_nulls=True
    )
    histogram = boundary_docs.groupBy(
        *unresolved.columns, bucket_start(remaining_bits - _BUCKET_BITS).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("ticket").alias("first"),
        F.max("ticket").alias("last"),
    )
    size = col("size")
    remainder = col("rest")
    has_single_hash = col("first") == col("last")
    preceding_size = (
        F.sum(size).over(Window.partitionBy("source", "budget").orderBy("bucket"))
        - size
    )
    boundary = histogram.withColumn("rest", col("wanted") - preceding_size).filter(
        (remainder >= 0) & (remainder < size)
    )
    rounded_threshold = col("first") + (2 * remainder >= size).cast("long")
    return boundary.withColumns(
        {
            "threshold": when(has_single_hash, rounded_threshold).otherwise(
                col("bucket")
            ),
            "wanted": when(has_single_hash, 0).otherwise(remainder),
        }
    ).select(*unresolved.columns)
