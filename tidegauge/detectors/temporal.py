"""Anomaly detectors that compare each point with its neighbours in the same series."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidegauge.core.sequences import Sequences
from tidegauge.forecasting.decomposition import decompose
from tidegauge.model import TOLERANCE, PerMetric

# Bitmap scoring: the number of symbols, and a window size of 1/80 of the series length, capped at 200.
ALPHABET_SIZE = 4
POINTS_PER_WINDOW_POINT = 80
MAX_PATTERN_WINDOW = 200
# Shorter series fall back to exponential moving average (EMA) scoring.
MIN_PATTERN_POINTS = 2000

# EMA scoring: the level and slope weights, the level score above which the slope score gets full
# weight, and the fraction of the series' peak score below which a score is treated as noise.
LEVEL_WEIGHT, SLOPE_WEIGHT = 0.65, 0.35
SIGNIFICANT_LEVEL = 0.94
NOISE_FRACTION = 0.001
MIN_DEVIATION = 1e-12


def rolling_zscore(
    series: Sequences, window: int | PerMetric = 10, threshold: float = 3.0
) -> Sequences:
    """Compute each value's absolute z-score over a trailing ``window``, using the sample standard deviation.

    ``score`` includes the current point in its window, which caps it at ``(window - 1) / sqrt(window)``.
    ``is_anomaly`` is therefore based on ``prior_score``, which uses ``window_mean`` and ``window_sd`` of
    the window before the point. A score is null if its window is incomplete or constant.
    """
    window_sizes = PerMetric.of(window)

    def add_rolling_stats(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        def rolling_agg(aggregate: Column, offset: int) -> Column:
            """Aggregate over the window ending ``offset`` rows before the current row; null if it is incomplete."""
            cases = []
            for size in set(window_sizes.values):
                condition = (F.col("_width") == size) & (
                    F.col("pos") >= offset + size - 1
                )
                cases.append(
                    F.when(
                        condition,
                        aggregate.over(
                            window_spec.rowsBetween(1 - size - offset, -offset)
                        ),
                    )
                )
            return F.coalesce(*cases)

        mean, sd = F.avg("value"), F.stddev_samp("value")
        inclusive_stats = {"_mean": rolling_agg(mean, 0), "_sd": rolling_agg(sd, 0)}
        return df.withColumns(
            {
                **inclusive_stats,
                "window_mean": rolling_agg(mean, 1),
                "window_sd": rolling_agg(sd, 1),
            }
        )

    # A constant window has a standard deviation of exactly 0, which makes the score null.
    with_stats = series.with_columns(_width=window_sizes.column()).sliding(
        add_rolling_stats, before=max(window_sizes.values)
    )
    scored = with_stats.with_columns(
        score=F.try_divide(F.abs(F.col("value") - F.col("_mean")), "_sd"),
        prior_score=F.try_divide(
            F.abs(F.col("value") - F.col("window_mean")), "window_sd"
        ),
    )
    flagged = scored.with_columns(
        is_anomaly=F.coalesce(
            F.col("prior_score") - threshold > TOLERANCE, F.lit(False)
        )
    )
    return flagged.drop("_width", "_mean", "_sd")


def seasonal_residual(
    series: Sequences, period: int, threshold: float = 2.5
) -> Sequences:
    """Run ``decompose`` on each series and flag points by the absolute z-score of their residual."""
    score = F.when(
        F.col("residual_sd") >= TOLERANCE,
        F.abs(F.col("residual") - F.col("residual_mean")) / F.col("residual_sd"),
    )
    return (
        decompose(series, period)
        .with_columns(score=score)
        .with_columns(is_anomaly=F.coalesce(F.col("score") > threshold, F.lit(False)))
    )


def bitmap_score(series: Sequences) -> Sequences:
    """Score the pattern change at each point using time-series bitmaps (Wei et al., 2005).

    Values are discretised into four ``symbol`` bins. The score is the squared distance between the
    counts of adjacent symbol pairs in the window before the point and in the window starting at it.
    """
    bin_index = F.least(
        F.lit(ALPHABET_SIZE - 1),
        F.floor(
            ALPHABET_SIZE
            * (F.col("value") - F.col("_low"))
            / (F.col("_high") - F.col("_low"))
        ),
    )
    discretised = series.with_totals(
        _low=F.min("value"), _high=F.max("value")
    ).with_columns(
        symbol=F.when(F.col("_high") > F.col("_low"), bin_index)
        .otherwise(0)
        .cast("int"),
        _width=F.greatest(
            F.lit(1),
            F.least(
                F.lit(MAX_PATTERN_WINDOW),
                F.floor(F.col("length") / POINTS_PER_WINDOW_POINT),
            ),
        ),
    )

    # Window counts stay below 256, so the four pairs with the same first symbol are bit-packed into one running sum.
    def unpack_count(side: str, first: int, second: int) -> Column:
        return F.shiftright(f"_{side}{first}", 8 * second).bitwiseAND(255)

    squared_distance = sum(
        F.pow(
            unpack_count("before", first, second)
            - unpack_count("after", first, second),
            2,
        )
        for first, second in product(range(ALPHABET_SIZE), repeat=2)
    )
    has_full_windows = (F.col("_width") >= 2) & F.col("pos").between(
        F.col("_width"), F.col("length") - F.col("_width")
    )
    score = F.when(has_full_windows, squared_distance.cast("long")).otherwise(0)
    packed_increment = F.lit([256**symbol for symbol in range(ALPHABET_SIZE)])[
        F.col("symbol")
    ]

    def add_score(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        # Window frame bounds must be constant, so rescale positions to give every series the same frame size.
        pairs_df = df.withColumns(
            {
                "_previous": F.lag("symbol").over(window_spec),
                "_scale": F.floor(F.col("pos") * MAX_PATTERN_WINDOW / F.col("_width")),
            }
        )
        frame_ends = (-MAX_PATTERN_WINDOW, -1, 0, MAX_PATTERN_WINDOW - 1)
        frames = [
            window_spec.orderBy("_scale").rangeBetween(Window.unboundedPreceding, end)
            for end in frame_ends
        ]
        packed_counts = {}
        for first in range(ALPHABET_SIZE):
            packed_sum = F.sum(
                F.when(F.col("_previous") == first, packed_increment).otherwise(0)
            )
            cumsums = [packed_sum.over(frame) for frame in frames]
            packed_counts |= {
                f"_before{first}": cumsums[1] - cumsums[0],
                f"_after{first}": cumsums[3] - cumsums[2],
            }
        return pairs_df.withColumns(packed_counts).select(
            *df.columns, score.alias("score")
        )

    return discretised.sliding(add_score, MAX_PATTERN_WINDOW, MAX_PATTERN_WINDOW).drop(
        "_low", "_high", "_width"
    )


def ema_derivative_score(series: Sequences, alpha: float = 0.2) -> Sequences:
    """Score how far the level and slope deviate from their exponential moving averages.

    Appends ``level_score``, ``slope_score`` and the combined ``score``.
    """
    decay = 1 - alpha
    # A value's deviation from its EMA is an exponentially weighted sum of all earlier differences. Each pass
    # below doubles the number of terms summed, until the next term's weight is below double precision.
    lags = [2**exponent for exponent in range(32) if decay ** (2**exponent) > 1e-18]

    def add_ema_deviations(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        def diff(column: Column) -> Column:
            return column - F.lag(column).over(window_spec)

        deviations = df.withColumns(
            {"_level": diff(F.col("value")), "_micros": diff(F.unix_micros("ts"))}
        )
        deviations = deviations.withColumn(
            "_slope", diff(F.abs("_level") / (F.col("_micros") / 1e6))
        )
        deviations = deviations.withColumns(
            {
                "_level": decay * F.coalesce("_level", F.lit(0)),
                "_slope": decay * F.coalesce("_slope", F.lit(0)),
            }
        )
        for lag in lags:
            lagged = {
                name: F.lag(name, lag, 0.0).over(window_spec)
                for name in ("_level", "_slope")
            }
            deviations = deviations.withColumns(
                {name: F.col(name) + term * decay**lag for name, term in lagged.items()}
            )
        return deviations.select(
            *df.columns,
            F.abs("_level").alias("_level"),
            F.abs("_slope").alias("_slope"),
        )

    with_stats = series.sliding(add_ema_deviations, before=sum(lags) + 2).with_totals(
        _level_sd=F.stddev_pop("value"), _slope_sd=F.stddev_pop("_slope")
    )
    combined_score = F.greatest(
        "level_score",
        LEVEL_WEIGHT * F.col("level_score") + SLOPE_WEIGHT * F.col("slope_score"),
        F.when(
            F.col("level_score") > SIGNIFICANT_LEVEL, F.col("slope_score")
        ).otherwise(0),
    )
    scored = with_stats.with_columns(
        level_score=F.when(F.col("_level_sd") < MIN_DEVIATION, 0).otherwise(
            F.col("_level") / F.col("_level_sd")
        ),
        slope_score=F.when(F.col("_slope_sd") < MIN_DEVIATION, 0).otherwise(
            F.col("_slope") / F.col("_slope_sd")
        ),
    ).with_columns(score=combined_score)
    with_peak = scored.drop("_level", "_slope", "_level_sd", "_slope_sd").with_totals(
        _peak=F.max("score")
    )
    return with_peak.with_columns(
        score=F.when(F.col("score") < NOISE_FRACTION * F.col("_peak"), 0).otherwise(
            F.col("score")
        )
    ).drop("_peak")


def anomaly_intervals(series: Sequences, threshold: float | None = None) -> DataFrame:
    """Return the ``runs`` of anomalous points, choosing the ``scorer`` by series length.

    If ``threshold`` is not set, bitmap scores are anomalous above 10% of the series' peak score,
    and EMA scores above 3.
    """
    long_series = bitmap_score(
        series.groups_where(F.col("length") >= MIN_PATTERN_POINTS)
    )
    short_series = ema_derivative_score(
        series.groups_where(F.col("length") < MIN_PATTERN_POINTS)
    )
    if threshold is None:
        intervals = (
            runs(
                long_series.with_totals(_peak=F.max("score")),
                10 * F.col("score") > F.col("_peak"),
            ),
            runs(short_series, F.col("score") > 3),
        )
    else:
        intervals = runs(long_series, F.col("score") > threshold), runs(
            short_series, F.col("score") > threshold
        )
    return (
        intervals[0]
        .withColumn("scorer", F.lit("bitmap"))
        .unionByName(intervals[1].withColumn("scorer", F.lit("ema")))
    )


def runs(scored: Sequences, is_anomaly: Column) -> DataFrame:
    """Return one row per run of consecutive anomalies, with its time range, ``points`` count and maximum ``score``."""
    # Gaps and islands: the number of preceding normal points is constant within a run.
    anomalies = (
        scored.with_columns(_place=F.col("pos"))
        .where(is_anomaly)
        .with_columns(_run=F.col("_place") - F.col("pos"))
    )
    aggregations = [
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("points"),
        F.max("score").cast("double").alias("score"),
    ]
    return anomalies.rows.groupBy(*scored.by, "_run").agg(*aggregations).drop("_run")
