"""Classification of weather conditions for outdoor tennis."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotflow.functions import ColumnOrName, as_column
from slotflow.functions.numbers import exceeds

# Thresholds for ideal playing weather: temperature in degrees Celsius, wind speed in km/h.
IDEAL_TEMPERATURE = (10, 35)
IDEAL_MAX_WIND = 20


def flag_ideal_weather(
    temperature: ColumnOrName, precipitation: ColumnOrName, wind: ColumnOrName
) -> Column:
    """Return whether the weather is mild, dry and calm.

    The result is false if any non-null measurement is out of range, otherwise null if a measurement is missing.
    """
    is_mild = as_column(temperature).between(*IDEAL_TEMPERATURE)
    return (
        is_mild & (as_column(precipitation) == 0) & (as_column(wind) <= IDEAL_MAX_WIND)
    )


def classify_weather(
    is_ideal: ColumnOrName, precipitation: ColumnOrName, alert_mm: float
) -> Column:
    """Classify weather as ``ideal``, ``heavy rain``, ``light rain``, ``other``, or ``unknown`` if data is insufficient."""
    return (
        F.when(as_column(is_ideal), "ideal")
        .when(exceeds(precipitation, alert_mm), "heavy rain")
        .when(exceeds(precipitation, 0), "light rain")
        .when(~as_column(is_ideal), "other")
        .otherwise("unknown")
    )
