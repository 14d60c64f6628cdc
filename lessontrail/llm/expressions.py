"""Helpers for composing complex column expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark re-evaluates an expression at each reference inside a higher-order array function, even
    once per element, which makes otherwise linear work quadratic on long texts.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def let_all(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Bind each of ``values`` with ``let`` and pass them all to ``body``."""
    if not values:
        return body()
    return let(
        values[0], lambda bound: let_all(values[1:], lambda *rest: body(bound, *rest))
    )
