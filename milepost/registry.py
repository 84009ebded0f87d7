"""Query registry: the public functions of each package's `queries` module, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from milepost.incremental import queries as incremental
from milepost.jobs import queries as jobs
from milepost.learning import queries as learning
from milepost.quality import queries as quality
from milepost.reports import queries as reports

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: obj
    for module in (jobs, incremental, quality, reports, learning)
    for name, obj in vars(module).items()
    if inspect.isfunction(obj) and obj.__module__ == module.__name__ and name[0] != "_"
}
