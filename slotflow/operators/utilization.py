"""Resource utilization metrics computed from timeline slots."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.functions import ColumnOrName
from slotflow.functions.numbers import percentage, sum_if


class SlotStates(NamedTuple):
    """Predicates for booked and free slots. Slots matching neither are excluded from all metrics."""

    booked: Column
    free: Column


def _minute_aggregates(states: SlotStates, minutes_col: str) -> list[Column]:
    return [
        sum_if(states.booked, minutes_col).alias("booked_minutes"),
        sum_if(states.booked | states.free, minutes_col).alias("available_minutes"),
    ]


def compute_slot_utilization(
    slots: DataFrame, keys: Sequence[ColumnOrName], states: SlotStates, minutes_col: str
) -> DataFrame:
    """Aggregate slot counts and minutes per key, with ``utilization_pct`` as booked over playable *slots*.

    ``available_slots`` counts free slots only, whereas ``available_minutes`` is all playable time.
    """
    totals = slots.groupBy(*keys).agg(
        F.count_if(states.booked).alias("booked_slots"),
        F.count_if(states.free).alias("available_slots"),
        F.count_if(states.booked | states.free).alias("total_playable_slots"),
        *_minute_aggregates(states, minutes_col),
    )
    return totals.withColumn(
        "utilization_pct", percentage("booked_slots", "total_playable_slots")
    )


def compute_minute_utilization(
    slots: DataFrame, keys: Sequence[ColumnOrName], states: SlotStates, minutes_col: str
) -> DataFrame:
    """Aggregate minutes per key, with ``utilization_pct`` as booked over playable *minutes*."""
    totals = slots.groupBy(*keys).agg(*_minute_aggregates(states, minutes_col))
    return totals.withColumn(
        "utilization_pct", percentage("booked_minutes", "available_minutes")
    )
