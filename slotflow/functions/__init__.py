"""Column expressions for cleaning and deriving values, using only built-in Spark functions (no UDFs)."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, as Spark's own functions do. A ``Column`` is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per SparkContext when all its arguments are strings or integers.

    Building an expression costs one JVM call per node.
    """
    cached_build = lru_cache(
        lambda spark_context, *args, **kwargs: build(*args, **kwargs)
    )

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        if all(isinstance(value, str | int) for value in (*args, *kwargs.values())):
            return cached_build(SparkContext.getOrCreate(), *args, **kwargs)
        return build(*args, **kwargs)

    return wrapper
