"""Job registry for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.plans import (
    baselines,
    end_to_end,
    features,
    forecasts,
    horizons,
    inputs,
    panel,
    sales,
    searches,
    streams,
    training,
    updates,
)

_JOB_MODULES = (
    inputs,
    panel,
    features,
    sales,
    baselines,
    searches,
    training,
    horizons,
    end_to_end,
    forecasts,
    updates,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions taking ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
