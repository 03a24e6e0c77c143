"""The model dependency graph (DAG). All dependencies between plans are declared here."""

import hashlib
import inspect
import re
import sys
from collections.abc import Callable
from functools import cache
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from slotflow.config import ClubConfig
from slotflow.plans import activities, courts, dimensions, staging
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.sources import raw

_LIBRARY_IMPORT_PATTERN = re.compile(
    r"^from (slotflow[\w.]*) import (\([^)]*|.*)", re.MULTILINE
)


class Model(NamedTuple):
    """A plan function and its input relations. A function with no inputs receives the SparkSession."""

    build: Callable[..., DataFrame]
    inputs: list[str]

    def settings(self, config: ClubConfig) -> dict[str, Any]:
        """Map the function's keyword-only parameters to the config values of the same name."""
        return {
            name: getattr(config, name)
            for name in inspect.getfullargspec(self.build).kwonlyargs
        }


STAGING = {
    "stg_reservations": Model(staging.with_clock_text, ["readable_bookings"]),
    "stg_club_members": Model(staging.stage_members, ["roster_loads"]),
    "stg_weather": Model(staging.stage_weather, ["weather_data"]),
    "stg_coaches": Model(staging.stage_coaches, ["coaches"]),
    "stg_tournaments": Model(staging.stage_tournaments, ["tournaments"]),
    "stg_products": Model(staging.stage_products, ["products"]),
    "stg_lessons": Model(staging.stage_lessons, ["lessons"]),
    "stg_tournament_entries": Model(
        staging.stage_tournament_entries, ["tournament_entries"]
    ),
    "stg_tournament_matches": Model(staging.stage_matches, ["tournament_matches"]),
    "stg_invoices": Model(staging.stage_invoices, ["invoices"]),
    "stg_invoice_line_items": Model(
        staging.stage_invoice_lines, ["invoice_line_items"]
    ),
    "stg_sales_transactions": Model(staging.stage_sales, ["sales_transactions"]),
    "stg_equipment_rentals": Model(staging.stage_rentals, ["equipment_rentals"]),
}

# Records rejected and values set to null during staging.
QUARANTINE = {
    "unreadable_bookings": Model(staging.unreadable_bookings, ["staged_bookings"]),
    "lost_member_values": Model(staging.lost_member_values, ["club_members"]),
    "lost_weather_values": Model(staging.lost_weather_values, ["weather_data"]),
    "rejected_dump_records": Model(raw.rejected_dump_records, ["export_files"]),
}

INTERMEDIATE = {
    "staged_bookings": Model(staging.stage_bookings, ["court_usage"]),
    "readable_bookings": Model(staging.readable_bookings, ["staged_bookings"]),
    "roster_loads": Model(staging.stage_roster_loads, ["club_members"]),
    "member_states": Model(dimensions.member_states, ["roster_loads"]),
    "bookings": Model(courts.bookings, ["readable_bookings"]),
    "played_bookings": Model(courts.played_bookings, ["bookings"]),
    "booking_times": Model(courts.booking_times, ["readable_bookings"]),
    "timeline_bookings": Model(courts.timeline_bookings, ["booking_times"]),
    "court_days": Model(courts.court_days, ["court_usage"]),
    "slots": Model(courts.slots, ["bookings", "court_days"]),
    "hourly_usage": Model(courts.hourly_utilization, ["fct_court_usage"]),
    "hourly_weather": Model(courts.hourly_weather, ["stg_weather"]),
}

MEMBER_HISTORY = "snap_club_members"

MODELS = {
    **STAGING,
    **QUARANTINE,
    **INTERMEDIATE,
    MEMBER_HISTORY: Model(dimensions.member_history, ["member_states"]),
    "dim_calendar": Model(dimensions.calendar, []),
    "dim_members": Model(dimensions.members, ["roster_loads"]),
    "dim_coaches": Model(dimensions.coaches, ["stg_coaches"]),
    "dim_tournaments": Model(dimensions.tournaments, ["stg_tournaments"]),
    "dim_products": Model(dimensions.products, ["stg_products"]),
    "bridge_member_reservations": Model(
        courts.member_bookings, ["bookings", "stg_club_members"]
    ),
    "fct_reservations": Model(courts.reservations, ["bookings"]),
    "fct_court_usage": Model(courts.court_usage, ["slots"]),
    "fct_daily_court_stats": Model(courts.daily_utilization, ["fct_court_usage"]),
    "fct_weather": Model(courts.weather, ["stg_weather"]),
    "fct_hourly_weather_usage": Model(
        courts.hourly_weather_usage, ["hourly_usage", "hourly_weather"]
    ),
    "fct_reservation_events": Model(
        courts.reservation_events, ["played_bookings", "dim_members"]
    ),
    "fct_lessons": Model(
        activities.lessons, ["stg_lessons", "dim_coaches", "dim_members"]
    ),
    "fct_tournament_entries": Model(
        activities.tournament_entries,
        ["stg_tournament_entries", "dim_tournaments", "dim_members"],
    ),
    "fct_matches": Model(
        activities.matches, ["stg_tournament_matches", "dim_tournaments"]
    ),
    "fct_invoices": Model(activities.invoices, ["stg_invoices", "dim_members"]),
    "fct_invoice_line_items": Model(
        activities.invoice_lines, ["stg_invoice_line_items", "stg_invoices"]
    ),
    "fct_sales_transactions": Model(
        activities.sales, ["stg_sales_transactions", "dim_products", "dim_members"]
    ),
    "fct_equipment_rentals": Model(
        activities.rentals, ["stg_equipment_rentals", "dim_products", "dim_members"]
    ),
}

# Tables that must stay consistent with another published table built independently from the same inputs.
_CONSISTENCY_DEPENDENCIES = {
    "bridge_member_reservations": "fct_reservations",
    "fct_court_usage": "fct_reservations",
    "fct_reservation_events": "fct_reservations",
    "fct_hourly_weather_usage": "fct_weather",
}


@cache
def upstream(name: str) -> frozenset[str]:
    """Return all relations and sources that ``name`` depends on, directly or transitively."""
    inputs = MODELS[name].inputs if name in MODELS else []
    return frozenset(inputs).union(*map(upstream, inputs))


@cache
def draws_on(name: str) -> frozenset[str]:
    """Return the ``upstream`` dependencies of ``name`` plus the published tables it must stay consistent with."""
    return upstream(name).union(
        _CONSISTENCY_DEPENDENCIES[table]
        for table in _CONSISTENCY_DEPENDENCIES.keys() & {name, *upstream(name)}
    )


def fingerprint(name: str, config: ClubConfig) -> str:
    """Hash the code, settings and table contracts of ``name`` and its upstream models.

    The hash covers every library module that those plans import, directly or transitively. Any edit to one of them
    changes it, even if the table is unaffected: an unnecessary rebuild is safe.
    """
    models = {m: MODELS[m] for m in sorted((upstream(name) | {name}) & MODELS.keys())}
    model_specs = [
        (
            model.build.__name__,
            model.inputs,
            model.settings(config),
            TABLE_CONTRACTS.get(m),
        )
        for m, model in models.items()
    ]
    source_code = _collect_library_source(
        {model.build.__module__ for model in models.values()}
    )
    return hashlib.sha256(
        repr((model_specs, sorted(source_code.items()))).encode()
    ).hexdigest()


def _collect_library_source(modules: set[str]) -> dict[str, str]:
    """Collect the source code of ``modules``, the ``raw`` reader module and their transitive library imports."""
    source_code = {}
    pending = [*modules, raw.__name__]
    while pending:
        if (module := pending.pop()) in sys.modules and module not in source_code:
            source_code[module] = inspect.getsource(sys.modules[module])
            for package, imported_names in _LIBRARY_IMPORT_PATTERN.findall(
                source_code[module]
            ):
                pending += [
                    package,
                    *(
                        f"{package}.{name}"
                        for name in re.findall(r"\w+", imported_names)
                    ),
                ]
    return source_code
