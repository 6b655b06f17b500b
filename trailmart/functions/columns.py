"""Small helpers shared by the expression modules."""

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Builder = TypeVar("Builder", bound=Callable)


def reusable(build: Builder) -> Builder:
    """Memoize an expression builder. Calls with a Column argument bypass the cache.

    Expressions are immutable, and every operator in one is a call into the JVM. Without caching, jobs
    that build a new plan for each batch or step would spend noticeable time on those calls.
    """
    cached_build = functools.lru_cache(maxsize=256)(build)

    @functools.wraps(build)
    def wrapper(*args, **kwargs):
        is_cacheable = not any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL or `select`, so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


@reusable
def ordered_pair(a: ColumnOrName, b: ColumnOrName) -> tuple[Column, Column]:
    """Return two non-null user ids as user_left and user_right, in lexicographic order ("10" before "9")."""
    a = column(a).cast("string")
    b = column(b).cast("string")
    return F.least(a, b).alias("user_left"), F.greatest(a, b).alias("user_right")
