"""Deterministic keys derived from a row's own values, so they are stable across rebuilds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotflow.functions import ColumnOrName, as_column, built_once


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Return the hex MD5 of the parts joined with ``-``. Nulls become empty strings and keep their position."""
    return F.md5(
        F.array_join(
            F.array(*(as_column(part).cast("string") for part in parts)), "-", ""
        )
    )


@built_once
def readable_key(first: ColumnOrName, *rest: ColumnOrName) -> Column:
    """Join the parts with ``_``; null if any part is null. ``concat_ws`` would skip nulls and cause key collisions."""
    suffixes = (F.concat(F.lit("_"), as_column(part).cast("string")) for part in rest)
    return F.concat(as_column(first).cast("string"), *suffixes)
