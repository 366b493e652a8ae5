"""Household segmentation by share of spending per category.

Each distinct category is a dimension. Profiles are sparse vectors, so only the centroids grow with the
number of categories.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    col,
    collect_list,
    expr,
    from_json,
    isnotnull,
    lit,
    struct,
    to_json,
    transform,
)

from hearthbook.functions.money import is_spending, total
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.numbering import assign_row_ids
from hearthbook.schemas import HOUSEHOLD_KEY, layout
from hearthbook.scratch import materialize

_MAX_KMEANS_ATTEMPTS = 8


def segment_households(ledger: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Return each household's k-means ``segment_no`` and its ``distance`` from that segment's centroid.

    If there are at most ``k`` distinct profiles, each gets its own segment.
    """
    spending = materialize(
        ledger.filter(is_spending() & isnotnull("category"))
        .groupBy(*HOUSEHOLD_KEY, "category")
        .agg(total("amount").alias("amount"))
    )
    profiles = materialize(_build_profiles(spending))
    distinct_profiles = sorted(
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    )
    if len(distinct_profiles) > k:
        assigned = _cluster_profiles(profiles, k, seed)
    else:
        segment_no = (
            array_position(lit(distinct_profiles).cast("array<string>"), col("profile"))
            - 1
        )
        assigned = profiles.withColumn("segment_no", segment_no.cast("int"))
    return _with_centroid_distance(
        spending,
        materialize(assigned.select(*HOUSEHOLD_KEY, "debit_total", "segment_no")),
    )


def _build_profiles(spending: DataFrame) -> DataFrame:
    """Return each household's ``debit_total`` and ``profile``, a JSON-encoded sparse vector of category shares."""
    categories = assign_row_ids(
        spending.select("category").distinct(), start_after=-1, order_by=["category"]
    )
    entries = array_sort(collect_list(struct("row_id", "amount"))).alias("entries")
    # Whole cents are exact as doubles, so amounts in equal proportions give exactly equal shares.
    total_cents = (col("debit_total") * 100).cast("double")
    shares = transform(
        "entries.amount", lambda amount: (amount * 100).cast("double") / total_cents
    )
    fields = {
        "type": lit(0),
        "size": lit(categories.count()),
        "indices": col("entries.row_id"),
        "values": shares,
    }
    vector = struct(*[field.alias(name) for name, field in fields.items()]).alias(
        "features"
    )
    return (
        lookup_join(spending, categories, ["category"])
        .groupBy(*HOUSEHOLD_KEY)
        .agg(total("amount").alias("debit_total"), entries)
        .select(*HOUSEHOLD_KEY, "debit_total", to_json(struct(vector)).alias("profile"))
    )


def _cluster_profiles(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``segment_no`` using k-means, retrying with a new seed if any cluster is empty."""
    # Parsing JSON is the only way to build a sparse vector without a Python UDF.
    vectors = profiles.withColumn(
        "features", from_json("profile", layout(features=VectorUDT()))["features"]
    )
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=50,
            predictionCol="segment_no",
        )
        model = kmeans.fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return model.transform(vectors)


def _with_centroid_distance(spending: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute exact Euclidean distances by correcting the centroid's squared norm for each nonzero share."""
    share = col("amount").cast("double") / col("debit_total").cast("double")
    shares = lookup_join(spending, assignments, HOUSEHOLD_KEY).withColumn(
        "share", share
    )
    sizes = assignments.groupBy("segment_no").count()
    centroids = materialize(
        lookup_join(
            shares.groupBy("segment_no", "category").agg(F.sum("share").alias("sum")),
            sizes,
            ["segment_no"],
        ).selectExpr("segment_no", "category", "sum / count AS centre")
    )
    squared_norms = centroids.groupBy("segment_no").agg(
        expr("sum(centre * centre) AS squared_length")
    )
    corrections = (
        lookup_join(shares, centroids, ["segment_no", "category"])
        .groupBy(*assignments.columns)
        .agg(expr("sum(share * (share - 2 * centre)) AS correction"))
    )
    return lookup_join(corrections, squared_norms, ["segment_no"]).selectExpr(
        *assignments.columns,
        "sqrt(greatest(squared_length + correction, 0)) AS distance"
    )
