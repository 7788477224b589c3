"""Customer segmentation of repeat vehicles by parking frequency, duration and time of day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.domain import DAY, HOUR, PLATE_KEY, UTC_OFFSET
from lotledger.functions.plates import is_identifying_plate
from lotledger.sources.scratch import materialize

# A feature with a standard deviation this small is constant apart from floating-point noise.
_MIN_SPREAD = 1e-12


def build_plate_features(spells: DataFrame, min_spells: int = 3) -> DataFrame:
    """Compute the count, mean duration and mean local start hour of completed spells per plate.

    Only identifying plates with at least `min_spells` completed spells are included.
    """
    second_of_day = F.pmod(F.col("start_unix") + UTC_OFFSET, F.lit(DAY))
    return (
        spells.where(
            F.isnotnull("end_unix") & is_identifying_plate(F.col("license_plate"))
        )
        .groupBy(*PLATE_KEY)
        .agg(
            F.count("*").alias("spells"),
            F.avg(F.col("end_unix") - F.col("start_unix")).alias("mean_seconds"),
            (F.avg(second_of_day) / HOUR).alias("mean_start_hour"),
        )
        .where(F.col("spells") >= min_spells)
    )


def with_segments(plates: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add `segment` using k-means on standardized features, log-transforming count and duration."""
    plates = materialize(plates)
    features = [F.log("spells"), F.log1p("mean_seconds"), F.col("mean_start_hour")]
    mean_and_stddev = (
        F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features
    )
    feature_stats = plates.agg(*mean_and_stddev).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
        if stddev and stddev > _MIN_SPREAD
    ]
    if not scaled:
        return plates.withColumn("segment", F.lit(0))
    vectors = plates.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=num_segments, predictionCol="segment", maxIter=100, seed=1).fit(
        vectors
    )
    return model.transform(vectors).drop("features")
