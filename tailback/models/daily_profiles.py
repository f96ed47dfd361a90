"""Day-ahead forecasting and clustering of counting stations' daily density profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    median,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tailback.functions.times import is_working_day, utc_date, utc_hour
from tailback.functions.validity import is_valid_density_sample
from tailback.scaling.lineage import materialize

HOURS = range(24)
_STATION_HOUR_KEY = ["segment_id", "hour_of_day"]


def forecast_last_day(samples: DataFrame) -> DataFrame:
    """Forecast each hour of the latest date from earlier dates, alongside the actual values.

    The forecast is the station's median for that hour over earlier days of the same type (working
    day or weekend), falling back to all earlier days. The median is robust to outliers. Hours with
    no history are imputed by scaling the network-wide profile by the station's average level.
    """
    valid_samples = _with_hour_of_day(samples)
    hourly = materialize(
        valid_samples.groupBy(
            *_STATION_HOUR_KEY, utc_date(col("event_ms")).alias("date")
        ).agg(avg("k").alias("k"))
    )
    target_date = lit(hourly.agg(F.max("date")).first()[0]).cast("date")
    date, k = col("date"), col("k")
    is_earlier = date < target_date
    is_same_day_type = is_working_day(date) == is_working_day(target_date)
    # Each median aggregates one value per date, regardless of the station's sample count.
    hourly_medians = hourly.groupBy(*_STATION_HOUR_KEY).agg(
        F.max(when(date == target_date, k)).alias("actual_k"),
        coalesce(
            median(when(is_earlier & is_same_day_type, k)), median(when(is_earlier, k))
        ).alias("usual_k"),
    )
    hour_entries = collect_list(struct("hour_of_day", struct("actual_k", "usual_k")))
    stations = hourly_medians.groupBy("segment_id").agg(
        map_from_entries(hour_entries).alias("hours"), avg("usual_k").alias("level")
    )

    hour = col("hour_of_day")
    hour_stats = try_element_at("hours", hour)
    imputed_k = (
        col("level") * lit(_compute_network_profile(hourly.where(is_earlier)))[hour]
    )
    return (
        stations.where(isnotnull("level"))
        .withColumn("hour_of_day", explode(lit(list(HOURS))))
        .select(
            *_STATION_HOUR_KEY,
            hour_stats["actual_k"].alias("actual_k"),
            coalesce(hour_stats["usual_k"], imputed_k).alias("predicted_k"),
        )
    )


def cluster_profiles(
    samples: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Cluster stations with k-means on their 24 hourly means, normalized by the station mean.

    Keeps the lowest-cost model of ``n_init`` runs, since k-means can converge to a poor local
    optimum. ``distance`` is the Euclidean distance from a station's profile to its centroid.
    """
    profiles = materialize(_build_station_profiles(samples))
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        # Cast to float to discard summation error, so that equivalent profiles compare equal.
        rounded_profile = col("profile").cast("array<float>")
        vectors = profiles.withColumn("features", array_to_vector(rounded_profile))
        # Only the row solver handles fewer distinct profiles than clusters.
        k_means = KMeans(k=n_clusters, predictionCol="cluster_id", solver="row")
        models = [k_means.setSeed(seed).fit(vectors) for seed in range(n_init)]
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(vectors)

    centroid = array(*(avg(col("profile")[hour]) for hour in HOURS)).alias("centre")
    # Small enough to broadcast: one row per cluster.
    centroids = broadcast(assignments.groupBy("cluster_id").agg(centroid))
    squared_diffs = zip_with("profile", "centre", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    with_centroids = assignments.join(centroids, "cluster_id")
    return with_centroids.select(
        "segment_id", "mean_k", "cluster_id", distance.alias("distance")
    )


def _with_hour_of_day(samples: DataFrame) -> DataFrame:
    valid_samples = samples.where(is_valid_density_sample())
    return valid_samples.withColumn("hour_of_day", utc_hour(col("event_ms")))


def _compute_network_profile(hourly: DataFrame) -> list[float]:
    """Return each hour's mean density divided by the mean of all hours, or 1 if unavailable."""
    hourly_means = dict(hourly.groupBy("hour_of_day").agg(avg("k")).collect())
    overall_mean = (
        sum(hourly_means.values()) / len(hourly_means) if hourly_means else 0.0
    )
    return [
        hourly_means.get(hour, overall_mean) / overall_mean if overall_mean else 1.0
        for hour in HOURS
    ]


def _build_station_profiles(samples: DataFrame) -> DataFrame:
    """Build normalized profiles for stations with all 24 hours and a positive mean density."""
    hourly_means = (
        _with_hour_of_day(samples).groupBy(*_STATION_HOUR_KEY).agg(avg("k").alias("k"))
    )
    k_by_hour = sort_array(collect_list(struct("hour_of_day", "k")))["k"]
    stations = hourly_means.groupBy("segment_id").agg(
        k_by_hour.alias("day"), avg("k").alias("mean_k")
    )
    complete_stations = stations.where(
        (size("day") == len(HOURS)) & (col("mean_k") > 0)
    )
    profile = transform("day", lambda k: k / col("mean_k")).alias("profile")
    return complete_stations.select("segment_id", "mean_k", profile)
