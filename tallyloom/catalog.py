"""Registry of the queries that can be run on a directory of input tables, keyed by name."""

from __future__ import annotations

import inspect
from types import ModuleType

from tallyloom.bank import queries as bank
from tallyloom.drilldowns import bank as bank_drilldowns
from tallyloom.drilldowns import retail as retail_drilldowns
from tallyloom.drilldowns import subscriptions as subscription_drilldowns
from tallyloom.plans import ledger, payments, quality, reports, revenue
from tallyloom.retail import queries as retail
from tallyloom.sources.tables import Query
from tallyloom.streaming import queries as streaming
from tallyloom.subscriptions import queries as subscriptions


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules`` whose first parameters match ``Query``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


ANALYSES = discover_queries(retail, subscriptions, bank, quality)
DRILLDOWNS = discover_queries(
    retail_drilldowns, subscription_drilldowns, bank_drilldowns
)
JOBS = discover_queries(reports, revenue, payments, ledger, streaming)
QUERIES = JOBS | ANALYSES | DRILLDOWNS
