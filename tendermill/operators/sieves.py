"""Bloom filters that rule out unmatched rows without a shuffle when a table is too large to broadcast.

The filter is an array of 64-bit words in which each key of the table sets a few bits of one word. It has no false
negatives and a false positive rate of a few percent, so an exact join must follow. Its size is capped; beyond the cap
the false positive rate rises, which affects performance but not correctness.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 8
MAX_WORDS = 1 << 21
_BITS_PER_KEY = 4
# The array is assembled from pages so that no single task sorts all the words.
_WORDS_PER_PAGE = 1 << 12


class Sieve:
    """SQL builder for a null-safe Bloom filter on the columns `keys`, sized for about `expected_items` values."""

    def __init__(self, keys: Sequence[str], expected_items: int):
        self._words = min(MAX_WORDS, max(1, math.ceil(expected_items / KEYS_PER_WORD)))
        # The constant makes this hash independent of the one used to bucket the same keys.
        key_hash = f"xxhash64(0, {', '.join(keys)})"
        self.word = (
            f"int(shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {self._words})"
        )
        bits = (
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
        self.mask = f"({' | '.join(bits)})"

    def of(self, table: str) -> str:
        """Return a scalar query that builds the filter's word array from the keys in `table`."""
        return f"""
            SELECT flatten(sort_array(collect_list(struct(page, bits))).bits)
            FROM (
                SELECT word DIV {_WORDS_PER_PAGE} AS page, sort_array(collect_list(struct(word, bits))).bits AS bits
                FROM (
                    SELECT word, bit_or(bits) AS bits
                    FROM (
                        SELECT {self.word} AS word, {self.mask} AS bits FROM {table}
                        UNION ALL
                        SELECT int(id), 0L FROM range({self._words})
                    )
                    GROUP BY word
                )
                GROUP BY word DIV {_WORDS_PER_PAGE}
            )"""

    def lets_through(self, table: str) -> str:
        """Return a SQL condition testing whether a row's key may be in `table`. Never null, with no false negatives."""
        return f"((get(({self.of(table)}), {self.word}) & {self.mask}) <=> {self.mask})"


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `table` and rows that definitely do not. `table` should be materialized."""
    is_candidate = may_match(df, table, keys)
    return df.filter(is_candidate), df.filter(~is_candidate)


def may_match(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> Column:
    """Return the Bloom filter condition that `split_by_bloom_filter` applies to `df`. It is never null."""
    # Cast the keys to match `df`, since equal values only hash equally if they have the same type.
    table = table.select(
        *(F.col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    bloom_filter = Sieve(keys, table.count())
    words = table.sparkSession.sql(bloom_filter.of("{table}"), table=table).scalar()
    return (
        F.get(words, F.expr(bloom_filter.word))
        .bitwiseAND(F.expr(bloom_filter.mask))
        .eqNullSafe(F.expr(bloom_filter.mask))
    )
