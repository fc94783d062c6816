"""Joining values of a key to its rows where a few keys hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows from which on a key is heavy: about one partition of narrow rows.
HEAVY_ROWS = 1_000_000
#: Tasks that heavy keys' rows are dealt over at most.
SPREAD = 4096


def with_key_values(rows: DataFrame, values: DataFrame, key: str, size: str, spread_by: str | Sequence[str],
                    heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row per ``key``; null where it has none.

    ``size`` is the column of ``values`` that counts the key's rows. Heavy keys get
    their values by a broadcast: there is at most one for every ``heavy_rows`` rows of
    the table. Their rows then pass the shuffle join, which all other keys need, dealt
    out by ``spread_by`` instead of meeting in one task. Rows without a key do too.
    """
    added = [c for c in values.columns if c != key]
    found = F.struct(*added)
    heavy = values.where(F.col(size) >= heavy_rows).select(F.col(key).alias("__heavy_key"), found.alias("__heavy"))
    light = values.where(F.col(size) < heavy_rows).select(F.concat(F.lit("="), key).alias("__light_key"),
                                                          found.alias("__light"))
    marked = rows.join(F.broadcast(heavy), F.col(key) == F.col("__heavy_key"), "left")
    spread = [spread_by] if isinstance(spread_by, str) else spread_by
    own = F.when(F.col("__heavy_key").isNull() & F.col(key).isNotNull(), F.concat(F.lit("="), key)).otherwise(
        F.concat(F.lit("#"), F.pmod(F.xxhash64(*spread), F.lit(SPREAD))))
    joined = marked.withColumn("__place", own).join(light, F.col("__place") == F.col("__light_key"), "left")
    return joined.select(*rows.columns, *[F.coalesce(f"__heavy.{c}", f"__light.{c}").alias(c) for c in added])
