"""Predict a product's category from the words in its name and its price bucket."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_n
from tillhouse.operators.versions import drop_null_keys
from tillhouse.sources.scratch import materialize

# Shared by all products, so that those without an informative word fall back to the most common category.
_BIAS_FEATURE = "*"
# Pseudocount added to the denominator of a feature's purity to down-weight rare words.
_SMOOTHING_COUNT = 2
# Votes are weighted by purity raised to this power, so one informative word outweighs many ambiguous ones.
_VOTE_POWER = 3


def predict_categories(products: DataFrame) -> DataFrame:
    """Return a leave-one-out `predicted_category` and `confidence` for every product.

    Each of a product's features votes for the most common category among the other products with that feature.
    Votes are weighted by purity (that category's share of those products), and the confidence is the highest
    purity among the votes for the winning category. A mislabelled product therefore can't reinforce its own label,
    and scoring takes one row per feature regardless of the number of categories. The prediction is null, with
    confidence 0, only if no other product has a category.
    """
    features = products.select(
        "productid", "category", explode(_extract_features()).alias("feature")
    )
    category = col("category")
    purity = col("purity")

    def exclude_own_label(candidate_col: str) -> Column:
        own_count = category.eqNullSafe(col(f"{candidate_col}.candidate")).cast("long")
        return col(candidate_col).withField("n", col(f"{candidate_col}.n") - own_count)

    # Leaving one product out can only drop the first category below the second, so the top two per feature suffice.
    top_candidate = col("choice")
    n_others = col("n_labelled") - category.isNotNull().cast("long")
    votes = (
        lookup_join(features, _top_categories_by_feature(features), "feature")
        .withColumn(
            "choice", greatest(exclude_own_label("first"), exclude_own_label("second"))
        )
        .select(
            "productid",
            category,
            when(top_candidate["n"] > 0, top_candidate["candidate"]).alias(
                "predicted_category"
            ),
            coalesce(
                top_candidate["n"] / (n_others + _SMOOTHING_COUNT), lit(0.0)
            ).alias("purity"),
        )
    )
    # Integer sums are order-independent, which keeps tie-breaking deterministic.
    weight = F.sum(ceil(F.pow(purity, _VOTE_POWER) * 1e9))
    return (
        votes.groupBy("productid", "category", "predicted_category")
        .agg(weight.alias("weight"), F.max(purity).alias("confidence"))
        .groupBy("productid", "category")
        .agg(F.max(struct("weight", "predicted_category", "confidence")).alias("best"))
        .select("productid", "category", "best.predicted_category", "best.confidence")
    )


def _extract_features() -> Column:
    """Return an array of the distinct words in the product name, the log2 price bucket and `_BIAS_FEATURE`."""
    words = regexp_extract_all(
        lower(coalesce("productname", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    price_bucket = floor(coalesce(log2("saleprice"), log2("costprice"))).cast("string")
    return array_union(
        words, array(lit(_BIAS_FEATURE), concat_ws("", lit("price:"), price_bucket))
    )


def _top_categories_by_feature(features: DataFrame) -> DataFrame:
    """Fit the model: each feature's `n_labelled` product count and its `first` and `second` most common categories."""
    counts = drop_null_keys(features, "category").groupBy(
        "feature", col("category").alias("candidate")
    )
    counts = counts.agg(count("*").alias("n"))
    entry = struct("n", "candidate")
    top_categories = (
        top_n(counts, 2, [entry.desc()], ["feature"])
        .groupBy("feature")
        .agg(
            F.max(entry).alias("first"),
            F.max(when(col("place") == 2, entry)).alias("second"),
        )
    )
    return materialize(
        top_categories.join(
            counts.groupBy("feature").agg(F.sum("n").alias("n_labelled")), "feature"
        )
    )
