"""A Bloom filter of a table's keys, built and probed by built-in expressions.

All bits of a key lie in one 64-bit word. So the filter is a ``bit_or`` aggregate, and a probe is one lookup.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift.storage.scratch import materialize
from sessionlift.storage.tables import RowFilter, all_rows

_WANTED_BITS_PER_KEY = 16
_LEAST_BITS_PER_KEY = 2
_MAX_BITS_SET = 6
_WORD_BITS, _BLOCK_WORDS = 64, 32
_BLOCK_BYTES = 8 * _BLOCK_WORDS + 64


def build_bloom_filter(
    stored: DataFrame, keys: Sequence[str], max_bytes: int
) -> RowFilter:
    """A filter that keeps every row whose key occurs in ``stored``, null or not, and about one in 200 of the others.

    It takes a little over two bytes per key, however long the keys are, and never over ``max_bytes``, which every
    executor must hold. With less room it lets more rows through; when it would let most through, it is left out.
    """
    count = max(stored.count(), 1)
    types = [stored.schema[key].dataType for key in keys]
    block_bits = _WORD_BITS * _BLOCK_WORDS
    blocks = min(
        math.ceil(count * _WANTED_BITS_PER_KEY / block_bits), max_bytes // _BLOCK_BYTES
    )
    bits_per_key = blocks * block_bits / count
    if bits_per_key < _LEAST_BITS_PER_KEY:
        return all_rows

    values = [F.col(key).try_cast(kind) for key, kind in zip(keys, types)]
    word = F.pmod(F.xxhash64(F.lit(1), *values), F.lit(blocks * _BLOCK_WORDS))
    draws = F.xxhash64(F.lit(2), *values)
    block = F.floor(word / _BLOCK_WORDS)
    slot = (word % _BLOCK_WORDS).cast("int")
    set_bits = min(round(bits_per_key * math.log(2)), _MAX_BITS_SET)
    places = (
        F.shiftright(draws, 6 * n).bitwiseAND(_WORD_BITS - 1).cast("int")
        for n in range(set_bits)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places
    )
    mask = reduce(lambda earlier, bit: earlier.bitwiseOR(bit), bits)

    words = stored.groupBy(block.alias("_bloom_block"), slot.alias("slot")).agg(
        F.bit_or(mask).alias("bits")
    )
    used = words.groupBy("_bloom_block").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias("used")
    )
    dense = F.expr(
        f"transform(sequence(0, {_BLOCK_WORDS - 1}), slot -> coalesce(used[slot], 0)) AS _bloom_words"
    )
    table = F.broadcast(materialize(used.select("_bloom_block", dense)))

    def narrow(df: DataFrame) -> DataFrame:
        has_bits = F.col("_bloom_words")[slot].bitwiseAND(mask) == mask
        return df.join(table, (block == F.col("_bloom_block")) & has_bits, "left_semi")

    return narrow
