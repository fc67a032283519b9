"""Default job settings for span metrics and scrape metrics. Jobs accept overrides as arguments."""

from tidegauge.model import OTHER_LABELS, TEXT_LABELS, PerMetric

CALLS = "calls_total"
DURATION_COUNT = "duration_milliseconds_count"
DURATION_SUM = "duration_milliseconds_sum"
DURATION_BUCKET = "duration_milliseconds_bucket"
SCRAPE_DURATION = "scrape_duration_seconds"

SERVER_SPAN = "SPAN_KIND_SERVER"

# Analysis period, in UTC. Models that score new points are trained on data before HISTORY_END.
PERIOD_START = "2025-03-01 00:00:00"
HISTORY_END = "2025-03-13 00:00:00"
RAW_SAMPLES_START = "2025-03-15 00:00:00"
PERIOD_END = "2025-03-17 00:00:00"
# Time range for remote reads, and the model retraining schedule.
REMOTE_START = "2025-03-02 00:00:00"
REMOTE_END = "2025-03-16 00:00:00"
RETRAINING_TIMES = ("2025-03-05 00:00:00", "2025-03-09 00:00:00", "2025-03-13 00:00:00")

# Detector hyperparameters with per-metric overrides.
ZSCORE_THRESHOLD = PerMetric(0.1, {SCRAPE_DURATION: 2.0})
BAND_DEVIATIONS = PerMetric(2.0, {CALLS: 3.0})
ROLLING_WINDOW = PerMetric(10, {SCRAPE_DURATION: 5})
SVM_NU = PerMetric(0.0001, {DURATION_BUCKET: 0.01})
INPUT_WINDOW = PerMetric(10, {DURATION_BUCKET: 20})
LSTM_BATCH = PerMetric(32, {DURATION_BUCKET: 100})
AUTOENCODER_THRESHOLD_SPLIT = PerMetric("train", {DURATION_BUCKET: "test"})

# Seasonal periods, in points: a short one for residual scores, and an hour of 15-second steps for decompositions.
RESIDUAL_PERIOD = 5
HOURLY_PERIOD = 240
# Candidate seasonal periods, in seconds: hourly, daily and weekly.
SEASONS_S = (3_600, 86_400, 604_800)
# Candidate ARIMA (p, d, q) orders.
ARIMA_ORDERS = ((0, 1, 0), (1, 1, 0), (0, 0, 1), (1, 1, 1), (2, 1, 2))

# Labels used as model features. Scrape metrics only have host labels.
SPAN_LABELS = tuple(label for label in TEXT_LABELS if label != "le")
HOST_LABELS = ("instance", "job")
FOREST_LABELS = PerMetric(SPAN_LABELS, {SCRAPE_DURATION: HOST_LABELS})
FOREST_USES_STATUS = PerMetric(True, {SCRAPE_DURATION: False})
ENDPOINT_LABELS = PerMetric(
    ("http_method", "http_route", "http_status_code"), {SCRAPE_DURATION: HOST_LABELS}
)
# All feature columns of a metric table.
TABLE_FEATURES = ("value", "status", "ts", *TEXT_LABELS, OTHER_LABELS)
