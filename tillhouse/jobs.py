"""Registry of jobs by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from tillhouse.currency import queries as currency
from tillhouse.incremental import queries as incremental
from tillhouse.learning import queries as learning
from tillhouse.marts import queries as marts
from tillhouse.models import queries as models
from tillhouse.monitoring import queries as monitoring
from tillhouse.privacy import queries as privacy
from tillhouse.quality import queries as quality
from tillhouse.sources import queries as sources

# Every public function of a ``queries`` module is a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        sources,
        models,
        currency,
        quality,
        privacy,
        incremental,
        monitoring,
        marts,
        learning,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
