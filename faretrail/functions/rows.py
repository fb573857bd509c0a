"""Several rows from one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows_of(names: tuple[str, ...], *rows: tuple[Column, ...]) -> Column:
    """One output row, with columns of the given names, for each of rows."""
    return F.inline(F.array(*[F.struct(*[value.alias(name) for name, value in zip(names, row)]) for row in rows]))
