"""How many tasks a step needs, so that each one's memory stays the same however large the table is."""

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks that get about ``ROWS_PER_TASK`` of the rows each, but at least one for every core."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
