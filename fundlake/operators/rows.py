"""Row selection that keeps a filter where it is written, and the sharing out of rows to tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About how many rows one task sorts or groups at once.
ROWS_PER_TASK = 500_000


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` (over ``df``'s own columns) holds.

    A plain ``where`` on computed columns is rewritten by the optimizer onto the
    source columns: every parsing rule then runs twice (once in the filter, once
    in the projection), and the filter can sink below a shuffle into the scan
    stage. Routing the rows through a zero-or-one-row generator keeps the rules
    evaluated once, after any shuffle the plan puts before them.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*df.columns)))))


def tasks_for(table: DataFrame) -> int:
    """How many tasks should share the rows of a stored table, so that each has about ``ROWS_PER_TASK`` at most.

    Adaptive execution merges tasks by their compressed bytes, and raw lines take some twenty times as much memory.
    It leaves a repartitioning to a given number of tasks as it is. Counting reads no columns.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


def distinct_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct rows of ``lines``, shared out by line to ``tasks`` tasks if given."""
    return (lines.repartition(tasks, "file_id", "line_no") if tasks else lines).distinct()
