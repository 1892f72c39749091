"""Reuse of expensive subexpressions within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not share subexpressions across branches or lambdas, but it computes a lambda's argument once.
    """
    return F.get(F.transform(F.array(value), func), 0)
