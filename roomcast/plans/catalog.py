"""Registry that maps query names to their functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roomcast.plans import (
    alerts,
    forecasts,
    history,
    hourly,
    ingest,
    monitoring,
    notifications,
    predictions,
    registry,
    serving,
    weather,
)

_MODULES = (
    ingest,
    registry,
    weather,
    history,
    hourly,
    predictions,
    forecasts,
    alerts,
    notifications,
    serving,
    monitoring,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
