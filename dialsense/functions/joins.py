"""Joins to lookup tables.

A lookup has one row per campaign, channel, agent or user, however many calls
there are. It is sent to every task: the big table stays where it is, and no
task gets all rows of a busy or missing key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int | None = None) -> DataFrame:
    """Join `big` to a lookup without moving `big`."""
    return big.join(F.broadcast(small), on, how)
