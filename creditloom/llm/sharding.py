"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in SQL.

A key's shard follows from the key and the number of shards alone. When a shard is appended, it takes
its fair share of the keys from the others, and no other key moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    col,
    count,
    first,
    floor,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from creditloom.llm.rows import (
    column,
    content_hash,
    pack_rows,
    replicate_rows,
    get_shuffle_partitions,
    unpack_rows,
)
from creditloom.operators.ordering import running_sum, add_running_totals
from creditloom.runtime import broadcast_if_small, materialize

# The multiplier of the published generator, and its halves. The low one is signed, so that no product overflows.
_MULTIPLIER = 2862933555777941757
_MULTIPLIER_HIGH = (_MULTIPLIER + 2**31) >> 32
_MULTIPLIER_LOW = _MULTIPLIER - (_MULTIPLIER_HIGH << 32)
_LOW_32_BITS_MASK = 2**32 - 1

# A key jumps about ln(n) times. Even with 2**31 shards, the chance of more jumps than this is below 1e-50.
_MAX_JUMPS = 128
_CELLS_PER_TASK = 8
_CELL_COLUMNS = ["shard", "cell"]


def _next_lcg_state(state: Column) -> Column:
    """``state * multiplier + 1`` modulo 2**64, in halves because ANSI mode forbids wrapping around."""
    high = shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_BITS_MASK)
    low_product = low * _MULTIPLIER_LOW + 1
    high_product = (
        high * _MULTIPLIER_LOW + low * _MULTIPLIER_HIGH + shiftright(low_product, 32)
    )
    return shiftleft(high_product, 32).bitwiseOR(
        low_product.bitwiseAND(_LOW_32_BITS_MASK)
    )


def jump_hash(key: Column, n_shards: int) -> Column:
    """The shard of a 64-bit key, from 0; equal to that of any other implementation of the paper."""
    if not 0 < n_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def jump(walk: Column, _: Column) -> Column:
        target = floor(
            (walk.shard + 1) * (float(2**31) / (shiftrightunsigned(walk.state, 33) + 1))
        )
        landed = struct(
            _next_lcg_state(walk.state).alias("state"), target.alias("shard")
        )
        return when(target < n_shards, landed).otherwise(walk)

    start = struct(
        _next_lcg_state(key).alias("state"), lit(0).cast("long").alias("shard")
    )
    return aggregate(
        array_repeat(lit(0), min(n_shards - 1, _MAX_JUMPS)), start, jump
    ).shard.cast("int")


def _key_hash(key: str) -> Column:
    return xxhash64(column(key).cast("string"))


def shard_for_key(key: str, n_shards: int) -> Column:
    """The shard of a column's value. Values are hashed as text, so widening their type moves none; nulls share one."""
    return jump_hash(_key_hash(key), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", crowd: int = 100_000
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, which counts from 0 without gaps.

    Slots follow the hash of the key, so a shard is in a shuffled order that does not depend on how
    the input is partitioned. Rows with equal or null keys share a shard and take adjacent slots,
    ordered by a hash of their content. Texts play no other part and may be null, empty or long.

    No task numbers a whole shard: it is cut into cells by hash range, a scan of the keys alone
    counts the cells, and each cell numbers its rows from its offset. A cell that exceeds twice the
    mean by ``crowd`` rows holds a hot key, and is numbered by many tasks.
    """
    cell_bits = max(
        (_CELLS_PER_TASK * get_shuffle_partitions(df) // max(n_shards, 1)).bit_length(),
        1,
    )
    rows = pack_rows(
        df,
        shard=shard_for_key(key, n_shards),
        position=_key_hash(key),
        content=content_hash(df),
    )
    rows = rows.withColumn("cell", shiftright("position", 64 - cell_bits))

    sizes = rows.groupBy(*_CELL_COLUMNS).agg(count("*").alias("cell_rows"))
    first_slot = (
        f"{running_sum('cell_rows', ['shard'], 'cell')} - cell_rows AS first_slot"
    )
    cells = materialize(sizes.selectExpr("*", first_slot), "shard-cells")
    largest, mean = (
        figure or 0
        for figure in cells.agg(F.max("cell_rows"), avg("cell_rows")).first()
    )
    rows = rows.join(broadcast_if_small(cells), _CELL_COLUMNS)
    limit = 2 * mean + crowd

    place = row_number().over(
        Window.partitionBy(*_CELL_COLUMNS).orderBy("position", "content")
    )
    slot = (col("first_slot") + place - 1).alias("slot")
    numbered = rows.filter(col("cell_rows") <= limit).select("row", "shard", slot)
    if largest > limit:
        numbered = numbered.unionByName(
            _assign_skewed_slots(rows.filter(col("cell_rows") > limit), largest)
        )
    return unpack_rows(numbered, "shard", "slot")


def _assign_skewed_slots(rows: DataFrame, largest: int) -> DataFrame:
    """Give the same slots as a window would: count identical rows, sum the counts in slices, and expand them again."""
    order = ["position", "content"]
    counted = rows.groupBy(*_CELL_COLUMNS, "first_slot", *order).agg(
        first("row").alias("row"), count("*").alias("n")
    )
    copies = replicate_rows(
        add_running_totals(counted, ["n"], order, by=_CELL_COLUMNS), "n", largest
    )
    return copies.selectExpr(
        "row", "shard", "first_slot + running_n - n + copy AS slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder: a subfolder per shard, a range of slots per file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
