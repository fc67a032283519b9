"""Jobs that decompose and forecast series, and analyse the residuals and forecast errors."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.core.files import publish
from tidegauge.core.sequences import Sequences, build_materialised_sequences
from tidegauge.core.workspace import run_concurrently, resolve_output_dir
from tidegauge.detectors.statistical import (
    band_violation,
    flag_outside_band,
    flag_above_quantile,
)
from tidegauge.forecasting import additive, arima, decomposition, one_step
from tidegauge.forecasting.arima_orders import ORDER, fit_arima
from tidegauge.forecasting.changepoints import CHANGE_SCALE, fit_changepoints
from tidegauge.forecasting.seasons import season_strengths
from tidegauge.functions import Instant, finite_or_null, timestamp_literal, is_finite
from tidegauge.model import METRIC_KEY, POINT_COLUMNS, POINT_ID_COLUMNS, PerMetric
from tidegauge.operators import reports
from tidegauge.operators.cleaning import first_per_timestamp, future_grid, resample_sum
from tidegauge.operators.preparation import chronological_split
from tidegauge.plans import defaults
from tidegauge.plans.defaults import HOURLY_PERIOD
from tidegauge.session import configure
from tidegauge.sources.tables import METRIC_POINTS_SCHEMA

BAND_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
ERROR_COLUMNS = ("actual", "predicted", "abs_error")


def series_seasons(
    spark: SparkSession,
    data_dir: str,
    periods_s: Sequence[float] = defaults.SEASONS_S,
    min_strength: float = 0.1,
) -> DataFrame:
    """Measure each series' hourly, daily and weekly seasonality, to help choose a decomposition period."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    periods = [timedelta(seconds=seconds) for seconds in periods_s]
    seasonality = season_strengths(first_per_timestamp(points), periods, min_strength)
    stat_columns = "amplitude", "strength", "p_value", "is_seasonal", "peak_s"
    return seasonality.select(
        "metric", "series_id", "period_s", "points", "cycle_points", *stat_columns
    )


def classical_decompose(
    spark: SparkSession, data_dir: str, period: int = HOURLY_PERIOD
) -> DataFrame:
    """Decompose each series of at least two periods into moving-average trend, seasonal and residual components."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = first_per_timestamp(points)
    components = decomposition.decompose(
        series.groups_where(F.col("length") >= 2 * period), period
    )
    return components.rows.select(
        *POINT_COLUMNS, "trend", "detrended", "seasonal", "residual"
    )


def stl_decompose(
    spark: SparkSession, data_dir: str, period: int = HOURLY_PERIOD
) -> DataFrame:
    """Decompose each series of at least two periods into trend, seasonal and residual components using STL."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    components = decomposition.stl(first_per_timestamp(points), period)
    return components.rows.select(*POINT_COLUMNS, "trend", "seasonal", "residual")


def residual_acf(
    spark: SparkSession, data_dir: str, period: int = HOURLY_PERIOD, lags: int = 40
) -> DataFrame:
    """Compute the autocorrelation of each series' residuals from ``stl_decompose``."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    components = decomposition.stl(first_per_timestamp(points), period)
    correlations = decomposition.autocorrelations(components, lags=lags)
    return correlations.select("metric", "series_id", "lag", "acf", "points")


def residual_pacf(
    spark: SparkSession, data_dir: str, period: int = HOURLY_PERIOD, lags: int = 40
) -> DataFrame:
    """Compute the partial autocorrelation of each series' residuals from ``stl_decompose``."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    components = decomposition.stl(first_per_timestamp(points), period)
    correlations = decomposition.autocorrelations(components, lags=lags)
    return correlations.select("metric", "series_id", "lag", "pacf")


def residual_stationarity_test(
    spark: SparkSession, data_dir: str, period: int = HOURLY_PERIOD
) -> DataFrame:
    """Test whether each series' residuals from ``stl_decompose`` are stationary."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    components = decomposition.stl(first_per_timestamp(points), period)
    test_results = decomposition.stationarity_test(components)
    return test_results.select(
        "metric", "series_id", "statistic", "lags_used", "observations", "p_value"
    )


def residual_density(
    spark: SparkSession, data_dir: str, period: int = HOURLY_PERIOD, bins: int = 50
) -> DataFrame:
    """Compute a histogram and smoothed density of each metric's residuals from ``stl_decompose``."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    components = decomposition.stl(first_per_timestamp(points), period)
    return reports.density(
        components.rows.select("metric", "residual").checkpoint(), "residual", bins
    )


def random_walk_forecast(
    spark: SparkSession, data_dir: str, minutes: int = 5
) -> DataFrame:
    """Forecast the last 20% of each metric's bucket sums with ARIMA(0,1,0), alongside the actual values."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .withColumn("value", finite_or_null("value"))
    )
    forecasts = arima.random_walk(_split_bucket_sums(points, minutes))
    return forecasts.select(
        "metric", "ts", "horizon", F.col("value").alias("actual"), "forecast"
    )


def autoregressive_forecast(
    spark: SparkSession, data_dir: str, minutes: int = 5
) -> DataFrame:
    """Forecast the last 20% of each metric's bucket sums with ARIMA(1,1,0)."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .withColumn("value", finite_or_null("value"))
    )
    forecasts = arima.autoregressive(_split_bucket_sums(points, minutes))
    return forecasts.select(
        "metric", "ts", "horizon", F.col("value").alias("actual"), "forecast", "phi"
    )


def arima_forecast(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Forecast the last 20% of each metric's bucket sums with ARIMA(0,0,1) and ARIMA(1,1,1)."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .withColumn("value", finite_or_null("value"))
    )
    forecasts = arima.moving_average(_split_bucket_sums(points, minutes))
    return forecasts.select(
        "metric",
        "model",
        "ts",
        F.col("value").alias("actual"),
        "forecast",
        "mu",
        "phi",
        "theta",
    )


def arima_order_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    orders: Sequence[Sequence[int]] = defaults.ARIMA_ORDERS,
    minutes: int = 5,
) -> DataFrame:
    """Fit an ARIMA model per order to each metric's bucket sums, and identify which best forecasts the last 20%.

    The forecasts for every order are written to ``forecasts``, along with the actual sums.
    """
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .withColumn("value", finite_or_null("value"))
    )
    bucket_sums = _split_bucket_sums(points, minutes)
    models = fit_arima(bucket_sums, orders)
    forecasts = models.forecast(bucket_sums).select(
        "metric", *ORDER, "ts", "actual", "forecast"
    )
    return models.compare(
        publish(forecasts, f"{resolve_output_dir(spark, output_dir)}/forecasts")
    )


def trend_changepoints(
    spark: SparkSession, data_dir: str, change_scale: float = CHANGE_SCALE
) -> DataFrame:
    """Detect each series' trend changepoints and their slope changes, keeping only those supported by the data."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    knots = fit_changepoints(first_per_timestamp(points), change_scale).knots()
    return knots.select(
        "metric", "series_id", "knot", "ts", "trend", "slope", "slope_change", "sigma"
    )


def changepoint_band_anomalies(
    spark: SparkSession,
    data_dir: str,
    change_scale: float = CHANGE_SCALE,
    interval: float = 0.8,
    fade: float = 0.04,
) -> DataFrame:
    """Fit a sparse trend to each series' first 80%, and flag later points outside a simulated prediction interval."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = chronological_split(first_per_timestamp(points))
    is_train = F.col("split") == "train"
    model = fit_changepoints(series.where(is_train), change_scale)
    predictions = model.predict(series.rows.where(~is_train), interval, fade)
    return flag_outside_band(predictions).select(
        *POINT_COLUMNS, *BAND_COLUMNS, "is_anomaly"
    )


def additive_series_forecast(
    spark: SparkSession, data_dir: str, periods: int = 100, step_s: int = 15
) -> DataFrame:
    """Fit an additive model per series, and forecast ``periods`` steps ahead with an 80% prediction interval."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = first_per_timestamp(points).groups_where(F.col("length") >= 2)
    model = additive.fit_series(series)
    in_sample = model.predict(
        series.rows.select(
            "metric",
            "series_id",
            "ts",
            F.lit(False).alias("is_future"),
            F.col("value").alias("actual"),
        )
    )
    forecast = model.forecast(periods, timedelta(seconds=step_s)).withColumn(
        "is_future", F.lit(True)
    )
    return in_sample.unionByName(forecast, allowMissingColumns=True)


def additive_band_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: int = 100,
    step_s: int = 15,
) -> DataFrame:
    """Fit a pooled additive model per metric, and flag points outside its 80% prediction interval.

    The forecast for the next ``periods`` steps is written to ``forecast``.
    """
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    model = additive.fit_pooled(points)
    forecast = model.forecast(periods, timedelta(seconds=step_s))
    forecast.write.parquet(
        f"{resolve_output_dir(spark, output_dir)}/forecast", mode="overwrite"
    )
    return flag_outside_band(model.predict(points)).select(
        *POINT_COLUMNS, *BAND_COLUMNS, "is_anomaly"
    )


def holdout_band_anomalies(
    spark: SparkSession, data_dir: str, history_end: Instant = defaults.HISTORY_END
) -> DataFrame:
    """Fit an additive model per metric before ``history_end``, and flag later points outside its widening interval."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    is_train = F.col("ts") < timestamp_literal(history_end)
    holdout = points.where(~is_train)
    forecast = additive.fit_pooled(points.where(is_train)).extrapolate(
        holdout.select("metric", "ts").distinct()
    )
    return band_violation(holdout, forecast).select(
        *POINT_COLUMNS, *BAND_COLUMNS, "is_anomaly"
    )


def forecast_grid(
    spark: SparkSession, data_dir: str, periods: int = 100, step_s: int = 15
) -> DataFrame:
    """Build each metric's forecast time grid: its observed timestamps plus ``periods`` future steps."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    return future_grid(points, periods, timedelta(seconds=step_s))


def forecast_error_anomalies(
    spark: SparkSession, data_dir: str, quantile: float = 0.95
) -> DataFrame:
    """Compute a naive (previous-value) forecast, and flag the test points with the largest errors."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = first_per_timestamp(points)
    scored = one_step.forecast_error(one_step.previous_value_forecast(series), quantile)
    return scored.select(
        *POINT_ID_COLUMNS,
        *ERROR_COLUMNS,
        "test_cut",
        "train_cut",
        "is_anomaly",
        "above_train_cut",
    )


def error_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute histograms of each metric's training and test errors, to help choose a threshold."""
    configure(spark, data_dir)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = first_per_timestamp(points)
    errors = one_step.absolute_errors(one_step.previous_value_forecast(series))
    return reports.histogram(
        errors.select("metric", "split", "abs_error").checkpoint(),
        "abs_error",
        bins,
        ["metric", "split"],
    )


def lstm_forecast_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int | PerMetric = defaults.INPUT_WINDOW,
    batch_size: int | PerMetric = defaults.LSTM_BATCH,
    quantile: float = 0.95,
) -> DataFrame:
    """Train a one-step-ahead LSTM per metric, and flag the test points with the largest errors.

    Per-epoch losses are written to ``losses``.
    """
    configure(spark, data_dir)
    training_config = replace(one_step.TRAINING, batch_size=batch_size)
    points = (
        spark.read.schema(METRIC_POINTS_SCHEMA)
        .parquet(f"{data_dir}/metric_points.parquet")
        .select(*POINT_COLUMNS)
        .where(is_finite("value"))
    )
    series = first_per_timestamp(points)
    predictions, losses = one_step.lstm_forecast(
        series, length, training=training_config
    )
    scored, _ = run_concurrently(
        spark,
        lambda: flag_above_quantile(
            one_step.absolute_errors(predictions), quantile, column="abs_error"
        ),
        lambda: losses.write.parquet(
            f"{resolve_output_dir(spark, output_dir)}/losses", mode="overwrite"
        ),
    )
    return scored.select(*POINT_ID_COLUMNS, *ERROR_COLUMNS, "is_anomaly")


def _split_bucket_sums(points: DataFrame, minutes: int) -> Sequences:
    """Return each metric's bucket sums in time order, with the last 20% marked as the test set."""
    sums = resample_sum(points, timedelta(minutes=minutes)).select(
        "metric", "ts", F.col("total").alias("value")
    )
    return chronological_split(build_materialised_sequences(sums, METRIC_KEY, ["ts"]))
