"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarnview.plans import (
    analysis,
    customers,
    drills,
    feed_health,
    load,
    merges,
    orders,
    sales,
    upkeep,
    view,
    words,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sales,
    customers,
    orders,
    view,
    merges,
    upkeep,
    words,
    feed_health,
    analysis,
    drills,
    load,
)


def all_plans() -> dict[str, Plan]:
    """Return every public ``(spark, data_dir)`` function in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
