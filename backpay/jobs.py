"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from backpay.plans import (
    claims,
    deliveries,
    enrichment,
    exports,
    harmonize,
    leads,
    national,
    national_table,
    rebuild,
    refresh,
    reports,
    transforms,
)
from backpay.streaming import jobs as streams

_MODULES = (
    rebuild,
    refresh,
    harmonize,
    deliveries,
    exports,
    transforms,
    claims,
    national_table,
    enrichment,
    national,
    reports,
    leads,
    streams,
)

# A job is any public function defined in these modules whose first parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
