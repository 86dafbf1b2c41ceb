"""Dealing rows out to tasks, as many as a table needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: So many rows of some hundred bytes are sorted or grouped in a small part of an executor's memory.
ROWS_PER_TASK = 200_000
#: Up to so many tasks, those that deal the rows out write each to its file at once (the default of
#: spark.shuffle.sort.bypassMergeThreshold). For more they would hold and sort all rows of their input.
MOST_TASKS = 200


def tasks_for(rows: DataFrame) -> int:
    """How many tasks ``rows`` need: the session's number of shuffle partitions, and more for larger tables.

    Beyond MOST_TASKS tasks get more rows each, which sorting and grouping can spill.
    Counts the rows, so it is meant for stored tables, whose files know how many they hold.
    """
    needed = min(-(-rows.count() // ROWS_PER_TASK), MOST_TASKS)
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), needed)
