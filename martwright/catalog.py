"""Registry of named queries that can be run against a data directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics import queries as analytics
from martwright.models import queries as models
from martwright.monitoring import queries as monitoring
from martwright.plans import queries as plans
from martwright.quality import queries as quality
from martwright.sources import queries as sources
from martwright.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions in `modules` whose first parameters are `spark` and `sf_dir`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }


QUERIES = discover_queries(
    plans, sources, models, quality, analytics, monitoring, streaming
)
