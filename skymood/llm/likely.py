"""Find rows that may match a table of ids, so that a join moves only these."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # of the bitmap that is broadcast: 8 MB, whatever the number of ids


def mark_likely(frame: DataFrame, ids: DataFrame, key: str, into: str) -> DataFrame:
    """Add whether the row's ``key`` may be among ``ids`` (one column of the same type).

    True for every key among them and, by chance, for some others, the more the
    more ids there are; an exact join of the marked rows must follow. False for
    a null key.
    """
    spot = lambda column: F.pmod(F.xxhash64(column), F.lit(BITS))
    bitmaps = (ids.select(spot(F.col(ids.columns[0])).alias("spot"))
               .groupBy(F.bitmap_bucket_number("spot").alias(f"{into}_part"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias(f"{into}_bits")))
    at = F.bitmap_bit_position(spot(F.col(key)))
    byte = F.conv(F.hex(F.substring(f"{into}_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (frame.withColumn(f"{into}_part", F.bitmap_bucket_number(spot(F.col(key))))
            .join(F.broadcast(bitmaps), f"{into}_part", "left")
            .withColumn(into, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)) & F.col(key).isNotNull())
            .drop(f"{into}_part", f"{into}_bits"))
