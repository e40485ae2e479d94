"""Registry of jobs by name. Each job takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans.agents import jobs as agents
from tallyhouse.plans.audits import jobs as audits
from tallyhouse.plans.mart import jobs as mart
from tallyhouse.plans.models import jobs as models
from tallyhouse.plans.refunds import jobs as refunds
from tallyhouse.plans.revenue import jobs as revenue
from tallyhouse.plans.subscriptions import jobs as subscriptions
from tallyhouse.plans.updates import jobs as updates
from tallyhouse.streaming import jobs as streaming

JOB_REGISTRY: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        mart,
        revenue,
        agents,
        subscriptions,
        refunds,
        audits,
        updates,
        streaming,
        models,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_docstring_summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(func).splitlines()[0]
