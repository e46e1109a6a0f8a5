"""Delivered cells that cannot be read as what their field should hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.functions import null_markers, parse_decimal
from creditlake.spec import DEFAULT_SPEC, ColumnSpec


def _unreadable(field: str, reason: str, wrong: Column, s: ColumnSpec) -> Column:
    """The cell as a struct if it is ``wrong``, else NULL; a missing cell is not wrong."""
    given = null_markers(field, s.markers).isNotNull()
    cell = F.struct(F.lit(field).alias("field"), F.col(field).alias("raw_value"), F.lit(reason).alias("reason"))
    return F.when(given & wrong, cell)


def unreadable_cells(raw: DataFrame, s: ColumnSpec = DEFAULT_SPEC, flags: tuple = tuple(spec.FLAG_COLS)) -> DataFrame:
    """One row per cell that is no number, no ``t`` or ``f``, or no known label where one belongs.

    Case and spaces matter.  Cells are picked out during the scan, so only the unreadable ones
    are shuffled, to count the ``deliveries`` of rows that came several times.
    """
    cells = [_unreadable(c, "number", parse_decimal(c, s.markers).isNull(), s) for c in s.numeric]
    cells += [_unreadable(c, "flag", ~F.col(c).isin("t", "f"), s) for c in flags]
    cells.append(_unreadable(s.label, "label", ~F.col(s.label).isin(s.positive, s.negative), s))
    found = raw.select(s.key, s.version, "landing_file", F.inline(F.array_compact(F.array(*cells))))
    copies = found.groupBy(s.key, s.version, "field").agg(
        F.any_value(F.struct("landing_file", "raw_value", "reason")).alias("cell"), F.count("*").alias("deliveries")
    )
    return copies.select(s.key, s.version, "cell.landing_file", "field", "cell.raw_value", "cell.reason", "deliveries")
