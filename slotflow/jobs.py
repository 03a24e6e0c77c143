"""Registry, keyed by name, of all jobs that require only a Spark session and a source directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from slotflow.learning import churn, demand, no_shows, segments
from slotflow.plans import publish, views
from slotflow.quality import (
    audits,
    deliveries,
    drift,
    failures,
    files,
    freshness,
    keys,
    report,
    sources,
)
from slotflow.reports import (
    availability,
    bookings,
    coaching,
    competition,
    finance,
    members,
    occupancy,
    weather,
)
from slotflow.sources import inference, landing
from slotflow.streaming import bookings as booking_streams
from slotflow.streaming import finance as finance_streams
from slotflow.streaming import members as member_streams
from slotflow.streaming import weather as weather_streams
from slotflow.warehouse import build, from_exports, history, refresh, replay

_MODULES = (
    *(
        landing,
        inference,
        views,
        publish,
        build,
        from_exports,
        refresh,
        replay,
        history,
    ),
    *(failures, report, sources, files, keys, freshness, deliveries, drift, audits),
    *(
        bookings,
        availability,
        occupancy,
        weather,
        members,
        coaching,
        competition,
        finance,
    ),
    *(demand, no_shows, churn, segments),
    *(booking_streams, weather_streams, member_streams, finance_streams),
)


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required_params = [p.name for p in parameters if p.default is p.empty]
    return required_params == ["spark", "source_dir"] and not func.__name__.startswith(
        "_"
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: func
    for module in _MODULES
    for name, func in vars(module).items()
    if inspect.isfunction(func) and func.__module__ == module.__name__ and _is_job(func)
}
