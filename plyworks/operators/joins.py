"""Join a large fact table with potentially skewed keys to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.sources.scratch import checkpoint, checkpoint_as_parquet

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 10_000  # any key outside the top 10,000 holds at most 0.01% of the rows
STREAMING_SALT_BUCKETS = 64
BLOOM_KEYS_PER_WORD = 4
MOST_WORDS = 1 << 20  # 64-bit words; caps the broadcast size of a `KeyBloomFilter`


def fits_broadcast(lookup: DataFrame) -> bool:
    """Estimate the size of a table of string and numeric columns, and check that it is small enough to broadcast."""
    row_bytes = F.lit(16 * len(lookup.columns)).cast("bigint")
    for name, sql_type in lookup.dtypes:
        if sql_type == "string":
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


class KeyBloomFilter:
    """A broadcast Bloom filter over a single-column key table, used to prune non-matching rows before a shuffle.

    There are no false negatives. False positives are possible, and become more likely once the filter
    reaches its size limit, so an exact check must follow.
    """

    def __init__(self, keys: DataFrame):
        self._size = min(keys.count() // BLOOM_KEYS_PER_WORD + 1, MOST_WORDS)
        word_index, mask = self._place(keys[0])
        self._words = checkpoint_as_parquet(
            keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        """Return a key's word index and the mask of its three bits within that word."""
        key_hash, mask = F.xxhash64(key), F.lit(0)
        for shift in (0, 6, 12):
            bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            )
        return F.shiftrightunsigned(key_hash, 18) % self._size, mask

    def mark(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add a boolean column per keyword argument, false only if the value is null or definitely not a key."""
        for name, value in values.items():
            word_index, mask = self._place(value)
            df = df.withColumn("_word", word_index).join(
                F.broadcast(self._words), "_word", "left"
            )
            might_contain = value.isNotNull() & F.col("_bits").bitwiseAND(
                mask
            ).eqNullSafe(mask)
            df = df.withColumn(name, might_contain).drop("_word", "_bits")
        return df


class LookupJoin:
    """A strategy for joining lookup tables to a fact table on `key`, planned once and reusable across iterations.

    If the lookups are `small` (see `fits_broadcast`), they are broadcast and the facts are not shuffled.
    Otherwise each hot key is salted by the hash of `spread_by`, with a salt count proportional to its row
    count, and only the lookup rows of hot keys are replicated. Streaming input cannot be counted in
    advance, so every key gets the same number of salts.

    If a stored table already has row counts per key, pass it as `facts` and its count column as `weight`.
    """

    def __init__(
        self,
        facts: DataFrame,
        key: str,
        spread_by: Sequence[str],
        small: bool,
        weight: str | None = None,
    ):
        self._key = key
        self._spread_by = spread_by
        self._small = small
        self._hot = None
        if not small and not facts.isStreaming:
            counts = (
                facts.select(key, weight) if weight else facts.groupBy(key).count()
            ).toDF("hot_key", "rows")
            top_keys = (
                counts.filter(F.col("rows") > ROWS_PER_SALT)
                .orderBy(F.desc("rows"), "hot_key")
                .limit(MAX_HOT_KEYS)
            )
            hot_keys = top_keys.select(
                "hot_key", F.ceil(F.col("rows") / ROWS_PER_SALT).alias("salts")
            )
            self._hot = hot_keys if weight else checkpoint(hot_keys)

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            with_salt_counts = df.withColumn("salts", F.lit(STREAMING_SALT_BUCKETS))
        else:
            with_salt_counts = df.join(
                F.broadcast(self._hot),
                F.col(self._key).eqNullSafe(F.col("hot_key")),
                "left",
            )
        return (
            with_salt_counts.fillna({"salts": 1})
            .withColumn("salt", salt)
            .drop("hot_key", "salts")
        )

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self._small:
            return facts.join(F.broadcast(lookup), self._key, how)
        salted_facts = self._salted(
            facts, F.pmod(F.xxhash64(*self._spread_by), F.col("salts"))
        )
        replicated_lookup = self._salted(
            lookup, F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        )
        return salted_facts.join(replicated_lookup, [self._key, "salt"], how).drop(
            "salt"
        )
