"""K-means clustering of patients by their conditions."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
)

from careloom.models.features import fit_category_encoder
from careloom.scratch import checkpoint

log = logging.getLogger(__name__)

_ATTEMPTS = 5


def cluster_patients(
    patient_conditions: DataFrame,
    *,
    n_clusters: int,
    seed: int,
    tolerance: float = 1e-4,
    max_iterations: int = 1000,
) -> tuple[DataFrame, int]:
    """Return each ``idpat`` with its ``conditions`` and ``cluster_id``, plus the iteration count.

    Condition vectors are L2-normalised so that clusters reflect the type of conditions rather than
    their number. Identical condition sets are deduplicated and weighted by count. K-means runs
    until no centroid moves by more than ``tolerance``; reaching ``max_iterations`` logs a warning.
    """
    profiles = checkpoint(
        patient_conditions.groupBy("idpat").agg(
            sort_array(collect_set("condition_concept_id")).alias("conditions")
        )
    )
    with_tokens = profiles.withColumn("names", col("conditions").cast("array<string>"))
    weighted_sets = checkpoint(
        with_tokens.groupBy("names").count().sortWithinPartitions("names")
    )
    k = min(n_clusters, weighted_sets.count())
    if k < 2:
        return checkpoint(profiles.withColumn("cluster_id", lit(0))), 0

    normalizer = Normalizer(inputCol="has", outputCol="features")
    vectorizer = PipelineModel(
        [fit_category_encoder(weighted_sets, "names", "has"), normalizer]
    )
    train_df = checkpoint(
        vectorizer.transform(weighted_sets).select("features", "count")
    )
    k_means = KMeans(
        k=k, weightCol="count", initMode="random", tol=tolerance, maxIter=max_iterations
    )
    # Random initialisation can leave a cluster empty; if so, retry with another seed.
    for attempt in range(_ATTEMPTS):
        model = k_means.setSeed(seed + attempt).fit(train_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    if model.summary.numIter >= max_iterations:
        log.warning("The clusters had not converged after %d passes", max_iterations)
    clustered = model.transform(vectorizer.transform(with_tokens))
    cluster_id = col("prediction").alias("cluster_id")
    return (
        checkpoint(clustered.select(*profiles.columns, cluster_id)),
        model.summary.numIter,
    )


def describe_clusters(clustered: DataFrame, *, n_conditions: int = 10) -> DataFrame:
    """Return each cluster's size and its top ``n_conditions`` conditions, ranked by frequency."""
    by_frequency = Window.partitionBy("cluster_id").orderBy(
        desc("n_patients"), "condition_concept_id"
    )
    top_conditions = (
        clustered.select(
            "cluster_id", explode("conditions").alias("condition_concept_id")
        )
        .groupBy("cluster_id", "condition_concept_id")
        .agg(count("*").alias("n_patients"))
        .withColumn("condition_rank", row_number().over(by_frequency))
        .filter(col("condition_rank") <= n_conditions)
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return cluster_sizes.join(top_conditions, "cluster_id")
