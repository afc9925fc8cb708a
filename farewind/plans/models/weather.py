"""Forecast bias correction, rain probability and climate clustering."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    least,
    lit,
    log2,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from farewind.execution import materialize
from farewind.functions.numbers import all_finite
from farewind.operators.joins import lookup_join
from farewind.plans.lookups import PLACE_KEY, get_latest_forecasts
from farewind.plans.weather.forecasts import join_forecast_outcomes
from farewind.schemas import WEATHER

# Smoothing strength: each group's observed rain rate is blended with this many pseudo-observations at its parent's rate.
_PRIOR_DAYS = 20

_CLIMATE_FEATURES = {
    "avg_max_temp": "max_temp",
    "avg_min_temp": "min_temp",
    "avg_rain": "rain_amount",
}

# Means of equal values can differ by floating-point error, so treat a relative standard deviation this small as zero.
_RELATIVE_TOLERANCE = 1e-12


def forecast_correction(weather: DataFrame) -> DataFrame:
    """Regress the same-day high on the forecast high per lead time, and report RMSE before and after correction."""
    with_outcomes = join_forecast_outcomes(weather, "max_temp")
    forecast = col("max_temp")
    # Regressing on the error instead of the outcome gives the same line without subtracting nearly equal variances.
    error = col("outcome.max_temp") - forecast
    has_variance = F.min(forecast) < F.max(forecast)
    residual_variance = var_pop(error) - regr_slope(error, forecast) * covar_pop(
        error, forecast
    )
    rms_before = sqrt(avg(error * error))
    return (
        with_outcomes.filter("outcome IS NOT NULL")
        .groupBy("lead_days")
        .agg(
            count("*").alias("pairs"),
            when(has_variance, regr_intercept(error, forecast)).alias("intercept"),
            when(has_variance, 1 + regr_slope(error, forecast)).alias("slope"),
            rms_before.alias("rms_before"),
            when(
                has_variance,
                least(sqrt(greatest(residual_variance, lit(0.0))), rms_before),
            ).alias("rms_after"),
        )
    )


def rain_probability(weather: DataFrame, cutoff: date) -> DataFrame:
    """Estimate rain probability for each forecast on or after ``cutoff`` from the outcomes of similar past forecasts.

    Forecasts are grouped hierarchically by forecast rain amount, then condition, then lead time. Each level is
    smoothed towards its parent, so rare combinations fall back to a broader group.
    """
    examples = join_forecast_outcomes(weather, "rain_amount").withColumns(
        {
            "rained": col("outcome.rain_amount") > 0,
            "rain_band": ceil(log2(1 + greatest("rain_amount", lit(0.0)))),
        }
    )
    feature_cols = ["rain_band", "weather_condition", "lead_days"]
    training = examples.filter(
        (col("weather_date") < cutoff) & col("rained").isNotNull()
    )
    rain_counts = materialize(
        training.groupBy(*feature_cols).agg(
            count("*").alias("days"), count_if("rained").alias("wet")
        )
    )

    base_rate = rain_counts.select(
        coalesce(F.sum("wet") / F.sum("days"), lit(0.5))
    ).scalar()
    scored = examples.filter(col("weather_date") >= cutoff).withColumn(
        "rain_probability", base_rate
    )
    for depth in range(1, len(feature_cols) + 1):
        group_counts = rain_counts.groupBy(*feature_cols[:depth]).agg(
            F.sum("days").alias("days"), F.sum("wet").alias("wet")
        )
        smoothed_rate = (col("wet") + _PRIOR_DAYS * col("rain_probability")) / (
            col("days") + _PRIOR_DAYS
        )
        scored = (
            lookup_join(scored, group_counts, feature_cols[:depth], "left")
            .withColumn("rain_probability", coalesce(smoothed_rate, "rain_probability"))
            .drop("days", "wet")
        )
    return scored.select(*WEATHER.key, "lead_days", "rained", "rain_probability")


def cluster_by_climate(weather: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Return each place's mean temperatures and rainfall, with a k-means ``cluster_id`` fitted on their z-scores."""
    latest_forecasts = get_latest_forecasts(
        weather.filter(all_finite(*_CLIMATE_FEATURES.values()))
    )
    place_means = materialize(
        latest_forecasts.groupBy(*PLACE_KEY).agg(
            *(
                avg(source_col).alias(name)
                for name, source_col in _CLIMATE_FEATURES.items()
            )
        )
    )
    stat_exprs = (
        struct(avg(name), stddev_pop(name)).alias(name) for name in _CLIMATE_FEATURES
    )
    stats = place_means.agg(count("*").alias("places"), *stat_exprs).first()
    if stats.places == 0:
        return place_means.withColumn("cluster_id", lit(0))
    z_scores = array(*(_standardise(name, *stats[name]) for name in _CLIMATE_FEATURES))
    features = place_means.withColumn("features", array_to_vector(z_scores))
    # The default block solver fails when there are fewer distinct places than clusters.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=1e-3,
        solver="row",
        predictionCol="cluster_id",
    ).fit(features)
    return model.transform(features).drop("features")


def _standardise(col_name: str, mean: float, stddev: float) -> Column:
    return (
        (col(col_name) - mean) / stddev
        if stddev > _RELATIVE_TOLERANCE * abs(mean)
        else lit(0.0)
    )
