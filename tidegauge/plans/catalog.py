"""Job registry for the CLI, keyed by name. Every public function in a job module is registered as a job."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidegauge.plans import (
    cleaning,
    dashboards,
    detection,
    extraction,
    features,
    forecasts,
    metric_queries,
    models,
    payloads,
    streams,
    workflows,
)

_MODULES = (
    extraction,
    dashboards,
    payloads,
    metric_queries,
    cleaning,
    features,
    detection,
    models,
    forecasts,
    streams,
    workflows,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
