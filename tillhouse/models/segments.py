"""Store segmentation by category sales mix."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.analytics.subtotals import aggregate_sales_by_category
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import assign_range_blocks, with_running_sums, top_n
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize


def segment_stores(
    sales: DataFrame, products: DataFrame, n_segments: int = 4, n_init: int = 3
) -> DataFrame:
    """Return each store that has sales with its 1-based `segment` and its `distance` to the segment centroid.

    A store's category mix is the fraction of its sales in each non-null category. Segments come from the best of
    `n_init` seeded k-means runs. With at most `n_segments` distinct mixes, each mix becomes its own segment.
    """
    counts = (
        aggregate_sales_by_category(sales, products, "storeid")
        .selectExpr("storeid", "category", "n_sales AS n")
        .dropna()
    )
    store_totals = counts.groupBy("storeid").agg(F.sum("n").alias("n_sales"))
    shares = materialize(
        counts.join(store_totals, "storeid").withColumn(
            "share", col("n") / col("n_sales")
        )
    )
    segments = materialize(_cluster(shares, n_segments, n_init))
    return _with_distances(
        shares.join(segments, "storeid"), segments.groupBy("segment").count()
    )


def _with_distances(shares: DataFrame, segment_sizes: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each store to its segment centroid.

    Only the categories a store sells are joined. The others contribute the remainder of the centroid's squared norm.
    """
    mean_share = col("mean_share")
    centroids = (
        shares.groupBy("segment", "category")
        .agg(F.sum("share").alias("share"))
        .join(segment_sizes, "segment")
        .select(
            "segment", "category", (col("share") / col("count")).alias("mean_share")
        )
    )
    centroids = materialize(centroids)
    norms = centroids.groupBy("segment").agg(
        F.sum(mean_share**2).alias("length"), count("*").alias("n_categories")
    )
    joined = lookup_join(
        lookup_join(shares, centroids, ["segment", "category"]), norms, "segment"
    )

    remainder = greatest(F.max("length") - F.sum(mean_share**2), lit(0.0))
    unsold_term = when(count("*") < F.max("n_categories"), remainder).otherwise(0.0)
    distance = sqrt(F.sum((col("share") - mean_share) ** 2) + unsold_term)
    return joined.groupBy("storeid", "n_sales", "segment").agg(
        distance.alias("distance")
    )


def _cluster(shares: DataFrame, n_segments: int, n_init: int) -> DataFrame:
    order = [col("category")]
    category_index = with_running_sums(
        assign_range_blocks(shares.select("category").distinct(), order),
        order,
        place=lit(1),
    )
    entry = struct((col("place") - 1).cast("int").alias("index"), "share")
    profiles = (
        lookup_join(shares, materialize(category_index), "category", "inner")
        .groupBy("storeid")
        .agg(
            sort_array(collect_list(entry)).alias("profile"),
            F.max("place_overall").alias("n_categories"),
        )
    )
    features = _sparse_vector(
        col("n_categories"), col("profile.index"), col("profile.share")
    )
    stores = materialize(
        profiles.sortWithinPartitions("storeid").withColumn("features", features)
    )

    first_profiles = top_n(
        stores.select("profile").distinct(), n_segments + 1, [col("profile")]
    )
    if first_profiles.count() <= n_segments:
        return lookup_join(stores, materialize(first_profiles), "profile").select(
            "storeid", col("place").alias("segment")
        )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=n_segments, seed=seed, solver="row").fit(stores)

    models = map_concurrently(shares.sparkSession, range(n_init), fit)
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(stores).select(
        "storeid", (col("prediction") + 1).alias("segment")
    )


def _sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector by parsing its `VectorUDT` fields from JSON, since Spark SQL has no constructor for one."""
    fields = struct(
        lit(0).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]
