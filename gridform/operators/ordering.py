"""Distributed ordering primitives: running totals, ordinals and rolling row frames.

A window ``partitionBy(key).orderBy(...)`` sends every row of one key to one
task, and a window without ``partitionBy`` sends the whole table to one task.
The keys of this library (a driver, a team, a circuit of one series) are bounded
by the races of that series, so their rows fit in one task and use that window.
An order over the whole table has no such bound and always takes the split path:

* ``running_totals`` range-partitions on ``(keys, order)``, so that a hot key is
  spread over many partitions, takes running sums inside each partition, and
  adds the totals of the earlier partitions of the same key. The partitioned
  rows are checkpointed first, so that both branches see the same partition
  ids even if an executor is lost and a stage is recomputed.
* ``ordinals`` is a running count: the 0-based position of each row within its
  key.
* ``rolling`` evaluates bounded row frames (for example the last five rows)
  within blocks of consecutive ordinals. Each block also carries the last rows
  of the block before it (a halo), so frames that cross a block boundary are
  whole, and no task holds more than one block plus its halo.

Orderings must be unique within a key; callers always end them with a key column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.session import reliable_checkpoint

PART = "_gf_part"
ORD = "_gf_ord"
BLOCK = "_gf_block"
HALO = "_gf_halo"

# Rows per block of a rolling frame on the split path.
DEFAULT_BLOCK_ROWS = 1 << 20

# Strategies: "auto" splits only an order without keys, "blocked" always splits,
# "window" always uses one window task per key.
STRATEGIES = ("auto", "blocked", "window")


def _split_needed(keys: Sequence[str], strategy: str) -> bool:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    return strategy == "blocked" or (strategy == "auto" and not keys)


def _names(cols: Sequence[str]) -> list[str]:
    return list(cols)


def running_totals(
    df: DataFrame,
    order: Sequence[str],
    values: dict[str, Column | str],
    keys: Sequence[str] = (),
    inclusive: bool = False,
    strategy: str = "auto",
) -> DataFrame:
    """Add, per key, the sum of each value over all earlier rows in ``order``.

    ``values`` maps output names to numeric columns. With ``inclusive`` the
    current row counts too. Keys must not be null; the order must be unique
    within a key. With keys this is a plain window; without, the rows are
    range-partitioned over many tasks.
    """
    keys = _names(keys)
    order = _names(order)
    vals = {out: (F.col(c) if isinstance(c, str) else c) for out, c in values.items()}
    upper = Window.currentRow if inclusive else -1
    if not _split_needed(keys, strategy):
        w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
        w = w.rowsBetween(Window.unboundedPreceding, upper)
        keep = [c for c in df.columns if c not in vals]
        return df.select(*keep, *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(out) for out, c in vals.items()])
    src = {out: f"_gf_v_{i}" for i, out in enumerate(vals)}
    ranged = (
        df.select("*", *[c.alias(src[out]) for out, c in vals.items()])
        .repartitionByRange(*keys, *order)
        .withColumn(PART, F.spark_partition_id())
    )
    ranged = reliable_checkpoint(ranged)

    w_local = (
        Window.partitionBy(PART, *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, upper)
    )
    local = ranged.select(
        "*",
        *[F.coalesce(F.sum(src[out]).over(w_local), F.lit(0)).alias(f"_gf_loc_{i}") for i, out in enumerate(vals)],
    )
    totals = ranged.groupBy(PART, *keys).agg(
        *[F.coalesce(F.sum(src[out]), F.lit(0)).alias(f"_gf_tot_{i}") for i, out in enumerate(vals)]
    )
    w_tot = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PART,
        *keys,
        *[F.coalesce(F.sum(f"_gf_tot_{i}").over(w_tot), F.lit(0)).alias(f"_gf_off_{i}") for i in range(len(vals))],
    )
    if not keys:
        # One row per partition: bounded by the partition count.
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, [PART, *keys])
    out_cols = [
        (F.col(f"_gf_off_{i}") + F.col(f"_gf_loc_{i}")).alias(out) for i, out in enumerate(vals)
    ]
    keep = [c for c in df.columns if c not in vals]
    return joined.select(*keep, *out_cols)


def ordinals(
    df: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    name: str = ORD,
    strategy: str = "auto",
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its key, by ``order``."""
    return running_totals(df, order, {name: F.lit(1)}, keys=keys, strategy=strategy).withColumn(name, F.col(name).cast("bigint"))


@dataclass(frozen=True)
class Frame:
    """One rolling aggregate over a row frame ``[lower, upper]`` relative to the row.

    ``func`` is ``"avg"``, ``"sum"``, ``"count"`` or ``"last_value"``; ``upper`` must be <= 0.
    A ``column`` of None counts rows.
    """

    name: str
    func: str
    column: str | Column | None
    lower: int
    upper: int = 0

    def expr(self, window) -> Column:
        if self.column is None:
            c = F.lit(1)
        else:
            c = F.col(self.column) if isinstance(self.column, str) else self.column
        w = window.rowsBetween(self.lower, self.upper)
        if self.func == "avg":
            return F.avg(c).over(w)
        if self.func == "sum":
            return F.sum(c).over(w)
        if self.func == "count":
            return F.count(c).over(w)
        if self.func == "last_value":
            return F.last(c, ignorenulls=False).over(w)
        raise ValueError(f"unknown frame function {self.func!r}")


def rolling(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    frames: Sequence[Frame],
    block_rows: int = DEFAULT_BLOCK_ROWS,
    keep_ordinal: bool = False,
    strategy: str = "auto",
) -> DataFrame:
    """Evaluate bounded rolling frames per key.

    With keys the frames are plain per-key windows. On the split path rows are numbered within their key (``ordinals``), cut into
    blocks of ``block_rows`` consecutive ordinals, and each block is extended
    with the last rows of the previous block, enough for the widest frame.
    The frames are then ordinary row windows over ``(keys, block)``. With
    ``keep_ordinal`` the row's position within its key stays as ``_gf_ord``.
    """
    keys = _names(keys)
    reach = max(-f.lower for f in frames)
    if any(f.upper > 0 for f in frames):
        raise ValueError("rolling frames may only look backwards")
    if reach >= block_rows:
        raise ValueError("frame is wider than a block")
    if not _split_needed(keys, strategy):
        out = rolling_simple(df, keys, order, frames)
        if keep_ordinal:
            w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
            out = out.withColumn(ORD, (F.row_number().over(w) - 1).cast("bigint"))
        return out
    numbered = ordinals(df, order, keys=keys, strategy="blocked").withColumn(BLOCK, F.floor(F.col(ORD) / block_rows))
    home = numbered.withColumn(HALO, F.lit(False))
    halo = (
        numbered.where(F.col(ORD) % block_rows >= block_rows - reach)
        .withColumn(BLOCK, F.col(BLOCK) + 1)
        .withColumn(HALO, F.lit(True))
    )
    w = Window.partitionBy(*keys, BLOCK).orderBy(ORD)
    out = home.unionByName(halo).select("*", *[f.expr(w).alias(f.name) for f in frames])
    out = out.where(~F.col(HALO)).drop(BLOCK, HALO)
    return out if keep_ordinal else out.drop(ORD)


def rolling_simple(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], frames: Sequence[Frame]
) -> DataFrame:
    """The same frames as ``rolling`` as plain per-key windows (one task per key).

    For keys whose rows are bounded, as those of this library are.
    """
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.select("*", *[f.expr(w).alias(f.name) for f in frames])
