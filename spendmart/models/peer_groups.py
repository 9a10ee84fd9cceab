"""Cluster cost centres into peer groups by spending profile, independent of total spend."""

import math
from collections.abc import Iterator

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.keys import row_fingerprint
from spendmart.functions.numbers import safe_divide, total
from spendmart.operators.joins import lookup
from spendmart.operators.sequences import running_total
from spendmart.plans.expenses import charges, cost_center
from spendmart.storage.scratch import Workspace, checkpoint

PROFILES_PER_TASK = 2_000
ITERATIONS_PER_ATTEMPT = 100
ATTEMPTS = 10
# Convergence threshold: the minimum fraction of cost centres that must be assigned to their nearest centroid.
SETTLED_SHARE = 0.95


def peer_groups(raw_expenses: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each cost centre's total, top expense element, k-means `cluster` and `distance` to its centroid.

    A cost centre's profile is its share of charges per expense element. Identical profiles share a cluster, and no
    cluster is empty if there are enough distinct profiles. Raises RuntimeError if no attempt converges.
    """
    spend = charges(raw_expenses).groupBy(
        cost_center(), F.col("id_elemento_despesa_nade").alias("element")
    )
    spend = spend.agg(total("va_custo").alias("amount")).dropna()
    # Whole cents are exact as doubles, so cost centres with equal proportions get identical profiles.
    cents = F.col("amount") * 100
    shares = checkpoint(
        spend.withColumn(
            "share",
            safe_divide(cents, F.sum(cents).over(Window.partitionBy("cost_center"))),
        )
    )

    elements = shares.select("element", F.lit(1).alias("one")).distinct()
    feature_indices = running_total(
        elements, [], ["element"], "one", "axis"
    ).selectExpr("element", "int(axis - 1) AS axis")
    entries = F.array_sort(F.collect_list(F.struct("axis", "share"))).alias("entries")
    cost_centers = (
        lookup(shares, feature_indices, ["element"], "inner")
        .groupBy("cost_center")
        .agg(entries)
    )
    cost_centers = checkpoint(
        cost_centers.withColumn("profile", row_fingerprint(["entries"]))
    )
    profiles = cost_centers.groupBy("profile").agg(
        F.first("entries").alias("entries"), F.count("*").alias("centres")
    )
    num_profiles, max_feature_index = profiles.agg(
        F.count("*"), F.max(F.array_max("entries.axis"))
    ).first()

    if num_profiles <= num_clusters:
        attempts = [
            profiles.select(
                "profile",
                (F.row_number().over(Window.orderBy("entries")) - 1).alias("cluster"),
            )
        ]
    else:
        attempts = _run_kmeans_attempts(
            _vectors(profiles, num_profiles, max_feature_index + 1), num_clusters
        )
    for assignments in attempts:
        labels = checkpoint(
            lookup(cost_centers, assignments, ["profile"], "inner").select(
                "cost_center", "cluster"
            )
        )
        cluster_sizes = dict(labels.groupBy("cluster").count().collect())
        if len(cluster_sizes) == min(num_clusters, num_profiles):
            members = checkpoint(
                _compute_centroid_distances(
                    shares.join(labels, "cost_center"), cluster_sizes or {0: 1}
                )
            )
            if members.filter("settled").count() >= SETTLED_SHARE * sum(
                cluster_sizes.values()
            ):
                return members.drop("settled")
    raise RuntimeError(
        f"k-means found no {num_clusters} settled groups in {ATTEMPTS} attempts"
    )


def _vectors(profiles: DataFrame, num_profiles: int, num_features: int) -> DataFrame:
    """Return each `profile` with its `centres` count and sparse `features` vector (one dimension per element)."""
    vector_expr = f"struct(0Y AS type, {num_features} AS size, entries.axis AS indices, entries.share AS values) AS features"
    struct_df = profiles.selectExpr("profile", "centres", vector_expr)
    with Workspace(struct_df.sparkSession) as workspace:
        # Spark has no built-in function to create a sparse vector, but it can read this struct back as one.
        vectors = workspace.stage(
            struct_df, struct_df.drop("features").schema.add("features", VectorUDT())
        )
        # A seeded run is only reproducible with fixed partitioning and row order, so derive both from the data alone.
        partitioned = vectors.repartition(
            math.ceil(num_profiles / PROFILES_PER_TASK), "profile"
        ).sortWithinPartitions("profile")
        return checkpoint(partitioned)


def _run_kmeans_attempts(vectors: DataFrame, num_clusters: int) -> Iterator[DataFrame]:
    """Yield cluster assignments per profile, retrying k-means with a new seed and more init steps and iterations."""
    for attempt in range(1, ATTEMPTS + 1):
        params = {
            "seed": attempt,
            "initSteps": attempt + 1,
            "maxIter": attempt * ITERATIONS_PER_ATTEMPT,
        }
        kmeans = KMeans(
            k=num_clusters,
            weightCol="centres",
            predictionCol="cluster",
            solver="row",
            **params,
        )
        yield kmeans.fit(vectors).transform(vectors).select("profile", "cluster")


def _compute_centroid_distances(
    members: DataFrame, cluster_sizes: dict[int, int]
) -> DataFrame:
    """Compute each cost centre's exact Euclidean distance to its cluster centroid over all elements.

    `settled` is true if no other centroid is closer.
    """
    cluster_ids = range(len(cluster_sizes))
    share = F.col("share")
    mean_shares = (
        F.sum(F.when(F.col("cluster") == i, share).otherwise(0)) / cluster_sizes[i]
        for i in cluster_ids
    )
    centroids = checkpoint(
        members.groupBy("element").agg(F.array(*mean_shares).alias("means"))
    )
    sum_squares = [F.sum(F.pow(F.col("means")[i], 2)) for i in cluster_ids]
    # For elements a cost centre does not use, the share is zero, so the difference is the centroid value itself.
    distances = (
        F.sqrt(
            F.sum(F.pow(share - F.col("means")[i], 2))
            + F.round(F.abs(F.lit(squared_norm or 0.0) - sum_squares[i]), 14)
        )
        for i, squared_norm in enumerate(centroids.agg(*sum_squares).first())
    )
    cost_centers = (
        lookup(members, centroids, ["element"])
        .groupBy("cost_center", "cluster")
        .agg(
            total("amount").alias("total_expense"),
            F.min_by("element", F.struct(-F.col("amount"), "element")).alias(
                "main_element"
            ),
            F.array(*distances).alias("distances"),
        )
    )
    return cost_centers.selectExpr(
        "cost_center",
        "total_expense",
        "main_element",
        "cluster",
        "distances[cluster] AS distance",
        "distances[cluster] <= array_min(distances) + 1e-12 AS settled",
    )
