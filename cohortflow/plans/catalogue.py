"""Registry of analysis plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortflow.plans import (
    cohorts,
    features,
    intake,
    networks,
    samples,
    scoring,
    training,
    visits,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules."""
    return {
        name: function
        for module in (
            intake,
            cohorts,
            features,
            visits,
            samples,
            training,
            scoring,
            networks,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
