"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.queries import (
    accuracy,
    baselines,
    boosted,
    demand,
    features,
    loading,
    planner,
    replenishment,
    runs,
    stock,
    streams,
    updates,
)

TOPIC_MODULES = (
    runs,
    loading,
    updates,
    features,
    baselines,
    boosted,
    accuracy,
    replenishment,
    stock,
    planner,
    demand,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
