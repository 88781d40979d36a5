"""Keys and idempotent loads: serial keys, first row per key, insert-if-absent.

``assign_serial_keys`` gives new rows increasing, dense ids after the current
maximum without a single-partition window: the rows are range-sorted, stamped
with their partition and position, checkpointed so the layout cannot change
on a retry, and each partition adds the row count of the partitions before it.
Only the per-partition counts (one row per partition) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are spread.
SPREAD = 16
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def current_max(df: DataFrame, key_col: str) -> int:
    """Largest existing key (0 for an empty table); a single scalar."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def assign_serial_keys(df: DataFrame, key_col: str, order_cols, start_after: int = 0) -> DataFrame:
    """Add ``key_col`` = start_after + 1, 2, ... following ``order_cols``.

    ``order_cols`` must identify rows uniquely, so the numbering is the same
    whenever it is recomputed.
    """
    order = _cols(order_cols)
    staged = (df.sort(*order)
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftrightunsigned(F.col("_pos"), _ROW_BITS)
    row = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    staged = staged.withColumn("_part", part).withColumn("_row", row)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_part", "_offset"))
    keyed = staged.join(F.broadcast(offsets), "_part")
    key = (F.lit(start_after) + F.col("_offset") + F.col("_row") + F.lit(1)).cast("bigint")
    return keyed.withColumn(key_col, key).drop("_pos", "_part", "_row", "_offset")


def number_by_keys(df: DataFrame, key_col: str, order_cols: list[str], start_after: int = 0, existing: DataFrame | None = None) -> DataFrame:
    """``assign_serial_keys`` for wide rows: only ``order_cols``, which no row may lack, are sorted and stored.

    The numbers are joined back by a hash table of them, so the rows themselves are neither
    sorted nor stored.  Rows whose ``order_cols`` are in ``existing`` are left out.
    """
    ids = df.select(*order_cols)
    if existing is not None:
        ids = insert_if_absent(ids, existing, order_cols)
    numbers = assign_serial_keys(ids, key_col, order_cols, start_after)
    return df.join(numbers.hint("shuffle_hash"), order_cols)


def assign_unique_keys(df: DataFrame, key_col: str, start_after: int = 0) -> DataFrame:
    """Add ``key_col`` with a value above ``start_after`` for each row, no two alike.

    Needs neither a sort nor a stored copy; the values have gaps.
    """
    return df.withColumn(key_col, F.monotonically_increasing_id() + F.lit(start_after + 1))


def first_per_key(df: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order_cols``.

    Written as an aggregation of ``min(struct(order, row))`` so that map-side
    partial aggregation absorbs a hot key before the shuffle.
    """
    rest = [c for c in df.columns if c not in key_cols]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c) for c in rest]).alias("_first")
    return (df.groupBy(*key_cols).agg(F.min(packed).alias("_first"))
            .select(*key_cols, *[F.col(f"_first.{c}").alias(c) for c in rest]))


def spread_lookup(rows: DataFrame, table: DataFrame, key: str, row_id: str, how: str = "left", copies: int = SPREAD) -> DataFrame:
    """Join ``table``, which has each ``key`` once, to ``rows`` so that no task gets all rows of one key.

    Rows are dealt over ``copies`` shares by ``row_id``, and each share has a copy of the table's row.
    Meant for tables that are small beside ``rows``.  The copies are shuffled, never broadcast: Spark
    estimates them at the size of the table alone.
    """
    shares = table.withColumn("_share", F.explode(F.array(*(F.lit(i) for i in range(copies)))))
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(row_id), F.lit(copies)).cast("int"))
    return dealt.join(shares.hint("shuffle_hash"), [key, "_share"], how).drop("_share")


def insert_if_absent(new_rows: DataFrame, existing: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows of ``new_rows`` whose key is not yet in ``existing`` (null-safe equality)."""
    cond = None
    left, right = new_rows.alias("_n"), existing.select(*key_cols).distinct().alias("_e")
    for c in key_cols:
        term = F.col(f"_n.{c}").eqNullSafe(F.col(f"_e.{c}"))
        cond = term if cond is None else cond & term
    return left.join(right, cond, "left_anti")
