"""Sets of hash values as bitmaps of bounded size, which every task can hold.

They tell which rows may have a partner before any row is moved. A value that two different keys
share by chance lets a row through needlessly; no row that has a partner is ever stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS_PER_ROW = 8
MOST_SLOTS = 1 << 28


def slot_of(key: Column, rows: int) -> Column:
    """A 64-bit hash as the number of one of 8 times ``rows`` slots; at most 268 million."""
    return F.pmod(key, F.lit(min(MOST_SLOTS, 1 << (SLOTS_PER_ROW * rows).bit_length())))


def bitmap_of(slots: DataFrame) -> DataFrame:
    """The values of ``slot`` as bitmaps of 32,768 slots each; 32 MB at most."""
    return (slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))


def matched(rows: DataFrame, bitmap: DataFrame) -> DataFrame:
    """``rows`` with ``matched``: whether ``bitmap`` has their ``slot``."""
    place = F.bitmap_bit_position("slot")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    bit = F.getbit(byte.cast("int"), (place % 8).cast("int"))
    # A bucket that can't be null spares Spark a test for null, which would compute the slot again.
    return (rows.withColumn("bucket", F.coalesce(F.bitmap_bucket_number("slot"), F.lit(-1)))
            .join(F.broadcast(bitmap), "bucket", "left")
            .withColumn("matched", F.coalesce(bit == 1, F.lit(False))).drop("bucket", "bits"))
