"""Cross-tabulations over observed keys, zero-filled.

A cross-tab is built from already aggregated cells (one row per key pair),
so the data itself is shuffled once, with map-side partial aggregation.
Completing the grid pivots the small cell table on the column key, whose
values come from a fixed rule set or from the cells, fills the holes and
unpivots back to long form. No cross join is needed: each grid row comes
from a row key that exists, crossed only with the column values present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_grid(cells: DataFrame, row_keys: Sequence[str], col_key: str,
                  categories: Sequence[str], fill: dict, by: Sequence[str] = ()) -> DataFrame:
    """Every (row key, present column value) pair of each ``by`` group.

    ``cells`` has one row per ``(*by, *row_keys, col_key)`` with value
    columns; ``categories`` lists every value ``col_key`` may take (a
    superset is fine). Missing cells get the ``fill`` values. A column value
    appears for a ``by`` group only if the group has a cell with it.
    """
    by = list(by)
    row_keys = list(row_keys)
    value_cols = [c for c in cells.columns if c not in (*by, *row_keys, col_key)]
    cats = list(dict.fromkeys(categories))
    wide = (cells.groupBy(*by, *row_keys)
            .pivot(col_key, cats)
            .agg(F.first(F.struct(*value_cols), ignorenulls=True)))
    long = wide.unpivot([*by, *row_keys], [F.col(f"`{c}`").alias(c) for c in cats],
                        col_key, "__cell")
    filled = long.select(*by, *row_keys, col_key, *[
        F.coalesce(F.col(f"__cell.{v}"), F.lit(fill[v])).alias(v) if v in fill
        else F.col(f"__cell.{v}").alias(v) for v in value_cols])
    present = cells.select(*by, col_key).distinct()
    return filled.join(present, on=[*by, col_key], how="left_semi")

