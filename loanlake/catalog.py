"""Registry of named queries, built from the public functions in the imported ``queries`` modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanlake.audits import queries as audits
from loanlake.features import queries as features
from loanlake.jobs import queries as jobs
from loanlake.models import queries as models
from loanlake.portfolio import queries as portfolio
from loanlake.uploads import queries as uploads

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (jobs, uploads, audits, portfolio, features, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
