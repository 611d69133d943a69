"""Cluster combine prospects into athletic archetypes using k-means on standardized measurements."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from pressbox.datasets.prospects import PROSPECT_KEY
from pressbox.functions.values import finite_or_null
from pressbox.operators.columns import transform_columns, drop_nulls
from pressbox.operators.dedup import deduplicate_latest
from pressbox.runtime import create_small_df
from pressbox.sources.landing import read_landed
from pressbox.sources.scratch import materialize
from pressbox.sources.tables import UNPARTITIONED, Lake

FEATURE_COLUMNS = ("weight", "forty", "vertical", "broad_jump")
NUM_ARCHETYPES = 5
SEED = 1


def get_measured_prospects(combine_results: DataFrame) -> DataFrame:
    """Return the prospects whose latest workout has finite values for all four measurements."""
    latest = deduplicate_latest(drop_nulls(combine_results, "scout_id"), PROSPECT_KEY)
    return drop_nulls(
        transform_columns(latest, finite_or_null, *FEATURE_COLUMNS), *FEATURE_COLUMNS
    )


def assign_archetypes(
    lake: Lake, prospects: DataFrame, num_archetypes: int = NUM_ARCHETYPES
) -> DataFrame:
    """Return each prospect's archetype and distance from its centroid, in standard deviations.

    Writes the ``scaling`` and ``centers`` tables under ``<lake>/models/archetypes``, which are sufficient
    to assign an archetype to a new prospect.
    """
    prospects = materialize(prospects.select(*PROSPECT_KEY, *FEATURE_COLUMNS))
    scaling_stats = _compute_scaling_stats(prospects)
    if not scaling_stats:
        return create_small_df(
            lake.spark,
            [],
            "season int, scout_id string, archetype int, distance double",
        )
    scaling_df = create_small_df(
        lake.spark, scaling_stats, "measurement string, mean double, deviation double"
    )
    lake.table("models", "archetypes/scaling", UNPARTITIONED).write(
        scaling_df.coalesce(1)
    )

    scaled = prospects.withColumns(
        {name: _standardize(name, mean, stddev) for name, mean, stddev in scaling_stats}
    )
    scaled = scaled.withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))
    # The block solver, which Spark selects for dense vectors, fails with fewer than k distinct points.
    kmeans = KMeans(
        k=num_archetypes, seed=SEED, tol=0.01, solver="row", predictionCol="archetype"
    )
    clustered = kmeans.fit(scaled).transform(scaled)

    # Recompute the centroids from the final clusters, since the fitted centers lag one assignment step behind.
    means = clustered.groupBy("archetype").agg(
        *(avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS)
    )
    centers = lake.table("models", "archetypes/centers", UNPARTITIONED).publish(means)
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in FEATURE_COLUMNS)
    )
    with_centers = clustered.join(broadcast(centers), "archetype")
    return with_centers.select(*PROSPECT_KEY, "archetype", distance.alias("distance"))


def _compute_scaling_stats(prospects: DataFrame) -> list[tuple[str, float, float]]:
    """Return each feature's name, mean and standard deviation.

    Values are divided by their maximum absolute value during aggregation so that squaring cannot overflow.
    """
    max_abs_values = prospects.agg(
        *(F.max(F.abs(name)) for name in FEATURE_COLUMNS)
    ).first()
    if max_abs_values[0] is None:
        return []
    scales = {
        name: max_abs or 1.0 for name, max_abs in zip(FEATURE_COLUMNS, max_abs_values)
    }
    moments = (
        struct(
            lit(name),
            avg(col(name) / scale) * scale,
            stddev_pop(col(name) / scale) * scale,
        )
        for name, scale in scales.items()
    )
    return list(map(tuple, prospects.agg(*moments).first()))


def _standardize(name: str, mean: float, stddev: float) -> Column:
    return col(name) / stddev - mean / stddev if stddev > 0 else lit(0.0)


def prospect_archetypes(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Cluster prospects from all seasons into five athletic archetypes."""
    prospects = get_measured_prospects(read_landed(spark, landing, "combine_results"))
    return assign_archetypes(Lake.at(spark, lake_root), prospects)
