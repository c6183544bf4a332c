"""Names for helper columns beside a caller's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, followed by as many underscores as it takes to differ from every column, whatever its case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
