"""Balanced, stable sharding by consistent hashing, using only built-in Spark functions.

Implements Maglev hashing (Eisenbud et al., 2016). Each key hashes to a slot, and a lookup table
maps slots to shards. Slot counts of equally weighted shards differ by at most one, and adding or
removing a shard moves very few documents between the other shards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, xxhash64

from habitscope.functions.columns import array_literal
from habitscope.llm.documents import DOC_ID

SHARD = "shard"
SLOT = "slot"
# Caps the broadcast table, whose size is independent of the data. Enough for 40,000 shards.
MAX_SLOTS = 2**22


@dataclass(frozen=True)
class ShardLayout:
    """Sharding configuration: weights by shard ID, and a prime number of `slots`.

    With 100 slots per shard, each shard is within 1% of its target share. Changing `slots` remaps
    every row.
    """

    weights: Mapping[int, float]
    slots: int = 65_537

    def __post_init__(self) -> None:
        if not self.weights or min(self.weights.values()) <= 0:
            raise ValueError("A layout needs at least one shard, and positive weights")
        if not max(len(self.weights), 2) <= self.slots <= MAX_SLOTS:
            raise ValueError(
                f"A layout needs a slot per shard, and at most {MAX_SLOTS} slots"
            )
        if any(
            self.slots % divisor == 0
            for divisor in range(2, math.isqrt(self.slots) + 1)
        ):
            raise ValueError(f"The number of slots must be prime, unlike {self.slots}")

    @classmethod
    def even(cls, num_shards: int, slots: int = 65_537) -> ShardLayout:
        return cls(dict.fromkeys(range(num_shards), 1), slots)

    def lookup_table(self) -> list[int]:
        """Build the slot-to-shard table, giving each shard in turn its next preferred free slot."""
        permutations = {shard: self.preferences(shard) for shard in self.weights}
        table: list[int | None] = [None] * self.slots
        for shard in islice(self._turns(), self.slots):
            table[next(slot for slot in permutations[shard] if table[slot] is None)] = (
                shard
            )
        return table

    def preferences(self, shard: int) -> Iterator[int]:
        """Iterate over all slots in the shard's preference order.

        The slot count is prime, so any stride produces a full permutation.
        """
        digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
        quotient, offset = divmod(digest, self.slots)
        stride = quotient % (self.slots - 1) + 1
        return ((offset + rank * stride) % self.slots for rank in range(self.slots))

    def _turns(self) -> Iterator[int]:
        """Yield shards in weighted round-robin order.

        A shard with half the maximum weight is skipped every other round.
        """
        max_weight = max(self.weights.values())
        relative_weights = {
            shard: self.weights[shard] / max_weight for shard in sorted(self.weights)
        }
        for round_index in count():
            for shard, weight in relative_weights.items():
                if math.ceil((round_index + 1) * weight) > math.ceil(
                    round_index * weight
                ):
                    yield shard


def with_shards(df: DataFrame, layout: ShardLayout, key: str = DOC_ID) -> DataFrame:
    """Add or replace the `slot` and `shard` columns using a broadcast join.

    Assignment depends only on the key cast to a string. Rows with equal keys, including null, go to
    the same shard, and duplicate rows are preserved. Empty input returns an empty result.
    """
    slot_mapping = posexplode(array_literal(layout.lookup_table(), "int")).alias(
        SLOT, SHARD
    )
    lookup_df = df.sparkSession.range(0, 1, 1, 1).select(slot_mapping)
    slot = pmod(xxhash64(col(key).cast("string")), lit(layout.slots)).cast("int")
    sharded_df = (
        df.withColumn(SLOT, slot)
        .drop(SHARD)
        .alias("rows")
        .join(broadcast(lookup_df), SLOT)
    )
    return sharded_df.select("rows.*", SHARD)


def write_shards(
    df: DataFrame, layout: ShardLayout, path: str, key: str = DOC_ID
) -> DataFrame:
    """Write the output of `with_shards` as Parquet partitioned by shard, and read it back.

    The rebalance shuffle lets Spark split a large shard across tasks and files. Within each file,
    rows are sorted by slot, independent of their input order.
    """
    sharded_df = with_shards(df, layout, key)
    rebalanced_df = sharded_df.hint("rebalance", SHARD).sortWithinPartitions(
        SHARD, SLOT
    )
    rebalanced_df.write.parquet(path, partitionBy=SHARD, compression="zstd")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
