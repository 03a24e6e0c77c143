"""Spark jobs that turn a multi-venue tennis club's raw exports into a tested star schema and reports."""

from slotflow.config import ClubConfig
from slotflow.plans.club import Club
from slotflow.sources.tables import read_table

__all__ = ["Club", "ClubConfig", "read_table"]
