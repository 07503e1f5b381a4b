"""Tell most rows whose key stands in no given table, without moving them.

A join by key moves every row, even if few find a partner. ``maybe_listed``
looks keys up in a bitmap of their hashes instead, so that only rows that may
find one need to move. The bitmap has a bounded size: with very many keys it
lets more rows through, and the join after it stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that the bitmap has for each key, bits in one of its slices, and the most slices.
BITS, SLICE, MOST = 16, 1 << 15, 1 << 11


def maybe_listed(rows: DataFrame, keys: DataFrame, on: str, name: str = "maybe") -> DataFrame:
    """``rows`` with ``name``: false only where no row of ``keys`` has the same ``on``.

    ``keys`` is read twice, so it should be a written table.
    """
    slices = min(MOST, keys.count() * BITS // SLICE + 1)
    number = F.xxhash64(on)
    part, place = F.pmod(number, F.lit(slices)), F.pmod(F.shiftrightunsigned(number, 32), F.lit(SLICE))
    bits = keys.groupBy(part.alias("_slice")).agg(F.bitmap_construct_agg(place).alias("_bits")).select("_slice", F.transform(
        F.sequence(F.lit(1), F.lit(SLICE // 8)), lambda k: F.conv(F.hex(F.substring("_bits", k, F.lit(1))), 16, 10).cast("short")).alias("_bits"))
    held = F.getbit(F.get("_bits", F.floor(place / 8).cast("int")), F.pmod(place, F.lit(8)).cast("int")) == 1
    found = rows.join(F.broadcast(bits), part == F.col("_slice"), "left")
    return found.withColumn(name, F.coalesce(held, F.lit(False))).drop("_slice", "_bits")
