"""Documents dealt into blocks of a few megabytes, the unit that block-wise operators work on.

A block is small enough for one task's memory and large enough to combine what
its documents have in common before anything is shuffled.  Blocks depend on the
rows alone, so a table can be dealt again and its rows are where they were.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes per block, on average.
BLOCK_BYTES = 4 << 20


def block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Number of blocks for the texts of ``docs``, from the exact sum of their sizes."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(total / block_bytes))


def place_of(*values: Column | str) -> Column:
    """A number from 0 to 2**63 - 1 for the values; different values spread evenly."""
    return F.shiftrightunsigned(F.xxhash64(*values), 1)


def block_of(place: Column | str, blocks: int) -> Column:
    """Block of a place. Higher places are in the same or higher blocks, however many blocks there are."""
    upper = F.shiftright(place, 32)
    return F.shiftright(upper * F.lit(blocks).cast("long"), 31).cast("int")


def text_blocks(docs: DataFrame, blocks: int, by_id: bool = False) -> DataFrame:
    """Columns block, place, doc_id, text (UTF-8 bytes; null text is empty), for every row of ``docs``.

    Rows are dealt by id and text, so many rows under one id do not fill a block.
    With ``by_id``, all rows of an id are in the block of ``place_of`` that id (as a
    long), and only rows without an id are dealt by their texts.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit(""))
    place = F.when(doc_id.isNotNull(), place_of(doc_id)).otherwise(place_of(text)) if by_id else place_of(doc_id, text)
    rows = docs.select(place.alias("place"), doc_id.alias("doc_id"), text.cast("binary").alias("text"))
    return rows.select(block_of("place", blocks).alias("block"), "place", "doc_id", "text")
