"""Query registry. A query is a public function whose first parameters are ``(spark, source)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelflift.analytics import (
    advertising,
    baselines,
    demand,
    lift,
    lift_statistics,
    promotions,
)
from shelflift.governance import coverage, entities, events, history, repairs
from shelflift.incremental import refresh
from shelflift.learning import acceptance, meaning, sales_model, spellings
from shelflift.plans import tables, views
from shelflift.quality import (
    alerts,
    anomalies,
    data_tests,
    duplicates,
    feeds,
    orphans,
    profile,
    validation,
)

_MODULES = (
    *(advertising, baselines, demand, lift, lift_statistics, promotions),
    *(acceptance, meaning, sales_model, spellings),
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and inspect.getfullargspec(function).args[:2] == ["spark", "source"]
}
