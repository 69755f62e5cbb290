"""City lookup maintenance: find unmapped cities, resolve aliases and suggest new mappings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    length,
    lit,
    min_by,
    overlay,
    sequence,
    stack,
    struct,
    when,
)

from tillhouse.analytics.subtotals import aggregate_sales, with_sales_totals
from tillhouse.functions.money import sales_totals
from tillhouse.functions.text import normalize
from tillhouse.operators.cleaning import (
    deduplicate_city_lookup,
    standardize_cities,
    unmapped_cities,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.graphs import connected_components, resolve_chains
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import drop_null_keys
from tillhouse.sources.scratch import materialize


def find_unmapped_stores(
    stores: DataFrame, cities: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return stores whose city has no lookup row or no standard name, with their sales totals."""
    unmapped_stores = unmapped_cities(stores, cities).selectExpr(
        "storeid", "storename", "region", "city AS raw_city"
    )
    return with_sales_totals(unmapped_stores, sales, "storeid")


def find_unknown_cities(stores: DataFrame, cities: DataFrame) -> DataFrame:
    """Return trimmed, lowercased store cities missing from the lookup, ignoring case and surrounding whitespace."""
    return stores.select(normalize(col("city")).alias("city")).subtract(
        cities.select(normalize(col("rawcity")))
    )


def revenue_by_standard_city(
    sales: DataFrame, stores: DataFrame, cities: DataFrame
) -> DataFrame:
    """Aggregate sales by standard city, counting the stores with sales and their distinct raw spellings."""
    standardized_stores = standardize_cities(
        stores.withColumn("spelling", col("city")), deduplicate_city_lookup(cities)
    )
    return (
        aggregate_sales(sales, "storeid")
        .join(standardized_stores, "storeid")
        .groupBy("city")
        .agg(
            count("*").alias("n_stores"),
            count_distinct("spelling").alias("n_spellings"),
            *sales_totals()
        )
    )


def resolve_aliases(cities: DataFrame) -> DataFrame:
    """Resolve each `rawcity` through its alias chain to the current name, flagging dead ends and cycles."""
    edges = (
        deduplicate_city_lookup(drop_null_keys(cities, "rawcity"))
        .select("rawcity", "standardcity")
        .toDF("name", "target")
    )
    return resolve_chains(edges).select(
        col("name").alias("rawcity"),
        "outcome",
        col("end").alias("final_city"),
        col("hops").cast("int"),
    )


def cluster_spellings(stores: DataFrame, cities: DataFrame) -> DataFrame:
    """Cluster normalized spellings into connected components, linked by lookup rows or an edit distance of 1.

    Each cluster is named after its lexicographically smallest spelling. Members with `in_lookup` false are
    candidates to add to the lookup.
    """
    lookup_pairs = cities.select(
        normalize(col("rawcity")).alias("left"),
        normalize(col("standardcity")).alias("right"),
    )
    all_spellings = union_all(
        [
            stores.select(
                normalize(col("city")).alias("spelling"), lit(False).alias("in_lookup")
            ),
            lookup_pairs.select(
                stack(lit(2), "left", lit(True), "right", lit(False)).alias(
                    "spelling", "in_lookup"
                )
            ),
        ]
    )
    spellings = materialize(
        all_spellings.filter(col("spelling") != "")
        .groupBy("spelling")
        .agg(bool_or("in_lookup").alias("in_lookup"))
    )
    edges = lookup_pairs.filter((col("left") != "") & (col("right") != "")).unionByName(
        build_single_edit_edges(spellings)
    )
    components = connected_components(materialize(edges)).withColumnRenamed(
        "node", "spelling"
    )

    component = coalesce("component", concat(lit("alone:"), "spelling"))
    members = materialize(
        spellings.join(components, "spelling", "left").withColumn(
            "component", component
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("spelling").alias("group_name"), count("*").alias("group_size")
    )
    return lookup_join(members, clusters, "component", "inner").select(
        "spelling", "group_name", "group_size", "in_lookup"
    )


def suggest_lookup_rows(stores: DataFrame, cities: DataFrame) -> DataFrame:
    """Suggest a `standardcity` for store city spellings missing from the lookup.

    The suggestion is the most frequent standard name among the lookup rows in the spelling's cluster, with ties
    broken lexicographically. Rows with `n_candidates` above 1 are ambiguous and need review before being added.
    """
    clusters = materialize(
        cluster_spellings(stores, cities).select("spelling", "group_name")
    )

    def with_cluster(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.withColumn("spelling", normalize(col("rawcity"))),
            clusters,
            "spelling",
            "inner",
        )

    most_frequent_city = min_by("standardcity", struct(-col("count"), "standardcity"))
    best_matches = (
        with_cluster(drop_null_keys(cities, "standardcity"))
        .groupBy("group_name", "standardcity")
        .count()
        .groupBy("group_name")
        .agg(most_frequent_city.alias("standardcity"), count("*").alias("n_candidates"))
    )
    raw_city_counts = stores.groupBy(col("city").alias("rawcity")).agg(
        count("*").alias("n_store_rows")
    )
    suggestions = lookup_join(
        with_cluster(raw_city_counts.join(cities, "rawcity", "left_anti")),
        best_matches,
        "group_name",
        "inner",
    )
    return suggestions.select("rawcity", "standardcity", "n_candidates", "n_store_rows")


def build_single_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build enough (`left`, `right`) edges to connect all spellings within an edit distance of 1.

    Blocking keys are generated by replacing a character with a wildcard, or inserting one, at each position.
    Spellings that share a key are within one edit of each other, so each is linked only to the smallest spelling
    in its block. This avoids pairwise comparisons and scales linearly with the number of spellings.
    """
    spelling = col("spelling")
    position = col("gap")
    deletion_variant = when(
        position <= length(spelling), overlay(spelling, lit(""), position, 1)
    )
    keyed_spellings = (
        spellings.select(
            spelling, explode(sequence(lit(1), length(spelling) + 1)).alias("gap")
        )
        .withColumn("around_gap", explode(array(spelling, deletion_variant)))
        .dropna()
    )
    blocks = keyed_spellings.groupBy("gap", "around_gap").agg(
        F.min(spelling).alias("right"), count("*").alias("n")
    )
    shared_blocks = materialize(blocks.filter(col("n") > 1))
    return lookup_join(
        keyed_spellings, shared_blocks, ["gap", "around_gap"], "inner"
    ).select(spelling.alias("left"), "right")
