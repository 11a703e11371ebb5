"""A step that the optimizer does not look through."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def barrier(df: DataFrame) -> DataFrame:
    """The same rows, passed through a generator.

    Later filters are not pushed below it, where they would repeat costly expressions, and the
    rows' partitioning is not carried over, so that a join on them shuffles both of its sides.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
