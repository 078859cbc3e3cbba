"""Registry of queries by name. Each takes a session and a snapshot folder or warehouse root and returns a DataFrame."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.gold import queries as gold
from ledgerlake.instruments import queries as instruments
from ledgerlake.learning import queries as learning
from ledgerlake.plans import queries as plans
from ledgerlake.portfolio import queries as portfolio
from ledgerlake.quality import queries as quality
from ledgerlake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (plans, quality, instruments, gold, portfolio, streaming, learning)
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
