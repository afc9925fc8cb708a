"""Registry that maps job names to job functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from farewind.plans.catalogs import jobs as catalogs
from farewind.plans.daily import jobs as daily
from farewind.plans.dashboard import jobs as dashboard
from farewind.plans.fares import jobs as fares
from farewind.plans.feeds import jobs as feeds
from farewind.plans.loads import jobs as loads
from farewind.plans.marts import jobs as marts
from farewind.plans.models import jobs as models
from farewind.plans.network import jobs as network
from farewind.plans.quality import jobs as quality
from farewind.plans.rates import jobs as rates
from farewind.plans.schedule import jobs as schedule
from farewind.plans.weather import jobs as weather
from farewind.streaming import jobs as streaming

_MODULES = (
    daily,
    feeds,
    loads,
    marts,
    catalogs,
    quality,
    dashboard,
    fares,
    rates,
    weather,
    schedule,
    network,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_MODULES, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
