"""Document sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table. Shards claim
their first free slot in round-robin order, so slots are evenly distributed. A shard's preferences
depend only on its id, so adding or removing a shard moves few documents between the others.
"""

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

# Hard limit on the size of the lookup table, because it is broadcast.
MAX_SLOTS = 1 << 22


@dataclass(frozen=True)
class ShardTable:
    """A lookup table that maps ``slots`` to integer ``shards``. Use at least 100 slots per shard.

    A row's slot depends only on its ``key`` column and on ``seed``, never on other rows. Rows with
    equal keys go to the same shard, as do all rows with a null key.
    """

    shards: Iterable[int]
    slots: int = 65_537
    key: str = "doc_id"
    seed: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(self, "shards", tuple(sorted(set(self.shards))))
        if not 0 < len(self.shards) <= self.slots <= MAX_SLOTS:
            raise ValueError(
                f"need at least one shard, a slot for each, and at most {MAX_SLOTS}"
            )
        if self.slots < 2 or any(
            self.slots % n == 0 for n in range(2, math.isqrt(self.slots) + 1)
        ):
            raise ValueError(
                "the number of slots must be prime, or a shard would not try them all"
            )

    @cached_property
    def owners(self) -> list[int]:
        """The shard assigned to each slot."""
        owners: list[int | None] = [None] * self.slots
        round_robin = cycle(
            [(shard, self._preferences(shard)) for shard in self.shards]
        )
        for shard, preferences in islice(round_robin, self.slots):
            owners[next(slot for slot in preferences if owners[slot] is None)] = shard
        return owners

    def place(self, docs: DataFrame) -> DataFrame:
        """Add a ``shard`` column to ``docs``, replacing any existing column of that name."""
        temp_name = f"place_{uuid.uuid4().hex}"
        entry = col(temp_name)
        table = pa.table(
            {"slot": range(self.slots), "shard": pa.array(self.owners, pa.int32())}
        )
        lookup = docs.sparkSession.createDataFrame(table).select(
            struct("*").alias(temp_name)
        )
        # Cast the key to a string so that its hash does not depend on the integer width.
        slot = pmod(xxhash64(lit(self.seed), col(self.key).cast("string")), self.slots)
        joined = docs.join(broadcast(lookup), slot == entry.slot)
        return joined.withColumn("shard", entry.shard).drop(temp_name)

    def moves(self, docs: DataFrame, target: "ShardTable") -> DataFrame:
        """Return the keys that ``target`` reassigns, with ``from_shard`` and ``to_shard``."""
        before = self.place(docs.select(self.key)).withColumnRenamed(
            "shard", "from_shard"
        )
        after = target.place(before).withColumnRenamed("shard", "to_shard")
        return after.filter("from_shard <> to_shard")

    def write(self, docs: DataFrame, path: str) -> DataFrame:
        """Write each shard to ``path/shard=N`` and read the rows back. ``path`` must not exist.

        A shard that is too large for one task is written as several files, each sorted by key.
        """
        sharded = self.place(docs)
        rebalanced = sharded.hint("rebalance", "shard").sortWithinPartitions(
            "shard", self.key
        )
        rebalanced.write.partitionBy("shard").parquet(path, compression="zstd")
        return docs.sparkSession.read.schema(sharded.schema).parquet(path)

    def _preferences(self, shard: int) -> Iterator[int]:
        """Generate slots by offset and stride. The prime table size guarantees a permutation."""
        digest = hashlib.sha256(f"{self.seed}:{shard}".encode()).digest()
        offset = int.from_bytes(digest[:16]) % self.slots
        stride = int.from_bytes(digest[16:]) % (self.slots - 1) + 1
        return ((offset + step * stride) % self.slots for step in range(self.slots))
