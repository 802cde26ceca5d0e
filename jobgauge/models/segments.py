"""Segment employers by hiring volume, salary, entry-level share and application count."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from jobgauge.analysis.measures import is_entry_level
from jobgauge.analysis.selection import USABLE_SALARY
from jobgauge.sources.scratch import materialize_and_count

_FEATURES_SQL = "array(ln(mean_salary), ln(posting_rows), entry_level_share, log1p(mean_applications))"
MAX_STARTS = 20
MAX_PASSES = 1000
_EMPLOYERS_PER_TASK = 50_000


def employer_profiles(postings: DataFrame, min_rows: int = 5) -> DataFrame:
    """Aggregate per-employer metrics over rows with a usable salary and application count."""
    return (
        postings.where(
            f"company_id IS NOT NULL AND {USABLE_SALARY} AND total_applications >= 0"
        )
        .groupBy("company_id")
        .agg(
            expr("count(*) AS posting_rows"),
            expr("double(sum(average_salary) * 100) / count(*) / 100 AS mean_salary"),
            expr(f"count_if({is_entry_level()}) / count(*) AS entry_level_share"),
            expr("sum(total_applications) / count(*) AS mean_applications"),
        )
        .where(col("posting_rows") >= min_rows)
    )


def _fit_k_means(
    features: DataFrame, num_employers: int, num_segments: int
) -> KMeansModel:
    """Try successive seeds and return the first model that converges with no empty clusters."""
    # Centroid initialization depends on row position, so make partitioning and order deterministic.
    num_partitions = math.ceil(num_employers / _EMPLOYERS_PER_TASK)
    features = features.repartition(num_partitions, "company_id").sortWithinPartitions(
        "company_id"
    )
    for seed in range(MAX_STARTS):
        model = KMeans(k=num_segments, seed=seed, maxIter=MAX_PASSES, tol=0.01).fit(
            features
        )
        all_nonempty = len(model.clusterCenters()) == num_segments and all(
            model.summary.clusterSizes
        )
        if all_nonempty and model.summary.numIter < MAX_PASSES:
            return model
    raise RuntimeError(
        f"None of {MAX_STARTS} runs of k-means settled on {num_segments} segments"
    )


def employer_segments(
    postings: DataFrame, num_segments: int = 5, min_rows: int = 5
) -> DataFrame:
    """Return ``employer_profiles`` with a k-means ``segment``, numbered by ascending salary.

    All four features are standardized, after log-transforming volume, salary and applications.
    """
    profiles, num_employers = materialize_and_count(
        employer_profiles(postings, min_rows)
    )
    points = profiles.withColumn("point", expr(_FEATURES_SQL))

    sample = [
        row.point for row in points.select("point").distinct().take(num_segments + 1)
    ]
    if len(sample) <= num_segments:
        # Too few distinct feature vectors to cluster, so assign each its own segment.
        segment = array_position(
            lit(sorted(sample)).cast("array<array<double>>"), col("point")
        )
    else:
        vectors = points.withColumn("point", array_to_vector(col("point")))
        scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
        features = scaler.fit(vectors).transform(vectors)
        model = _fit_k_means(features, num_employers, num_segments)
        centroids = model.clusterCenters()
        salary_order = sorted(
            range(len(centroids)), key=lambda cluster: centroids[cluster][0]
        )
        points = model.transform(features)
        segment = array_position(lit(salary_order), col("prediction"))
    return points.select(*profiles.columns, segment.cast("int").alias("segment"))
