"""Batched shuffle for records that are too small and numerous to shuffle as individual rows."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from kerbline.llm.batches import Batches, map_batches

Messages = Iterable[tuple[int, bytes]]

MESSAGE_SCHEMA = "address BIGINT, payload BINARY"
# Above this many buckets, a task processes several buckets sequentially.
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class Exchange:
    """Multi-stage shuffle that routes all records in a bucket to the same task.

    A message consists of an address and a payload. It holds records for the ``width`` adjacent
    buckets where ``bucket // width`` equals the address. A sender emits at most ``fan_out``
    messages per batch, so messages stay large for any bucket count. With more than ``fan_out``
    buckets, they pass through intermediate stages that each divide the width by ``fan_out``.

    Every stage receives its input in a deterministic order, so a task retried after executor
    loss produces the same output as its first attempt.
    """

    buckets: int
    fan_out: int = 512

    @property
    def width(self) -> int:
        """The number of buckets covered by each first-stage message."""
        width = 1
        while width * self.fan_out < self.buckets:
            width *= self.fan_out
        return width

    def parcels(
        self, df: DataFrame, pack: Callable[[Batches, int], Iterable[Messages]]
    ) -> DataFrame:
        """Build first-stage messages by calling ``pack`` with the input batches and the width."""

        def pack_partition(batches: Batches) -> Batches:
            for messages in pack(batches, self.width):
                yield from messages_to_table(messages).to_batches()

        return map_batches(
            df.sortWithinPartitions(*df.columns), pack_partition, MESSAGE_SCHEMA
        )

    def deliver(
        self,
        messages: DataFrame,
        repack: Callable[[list[bytes], int], Messages],
        reducer: Callable[[list[bytes]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle messages to their buckets and apply ``reducer`` to each bucket's payloads.

        Intermediate stages call ``repack`` on about as many payloads as ``reducer`` receives.
        """

        def make_repacker(width: int) -> Callable:
            return lambda group: messages_to_table(
                repack(sorted(group["payload"].to_pylist()), width)
            )

        width = self.width
        while width > 1:
            salted = messages.withColumn("lane", pmod(xxhash64("payload"), lit(width)))
            width //= self.fan_out
            messages = salted.groupBy("address", "lane").applyInArrow(
                make_repacker(width), MESSAGE_SCHEMA
            )
        n_tasks = min(self.buckets, _MAX_TASKS)
        address = col("address").cast("int")
        by_bucket = messages.repartitionById(n_tasks, address).sortWithinPartitions(
            "address"
        )
        return map_batches(
            by_bucket, lambda batches: _reduce_buckets(batches, reducer), schema
        )


def _reduce_buckets(
    batches: Batches, reducer: Callable[[list[bytes]], pa.Table]
) -> Batches:
    messages = (message for batch in batches for message in batch.to_pylist())
    for _, bucket in groupby(messages, itemgetter("address")):
        yield from reducer(
            sorted(message["payload"] for message in bucket)
        ).to_batches()


def messages_to_table(messages: Messages) -> pa.Table:
    rows = list(messages)
    return pa.table(
        {
            "address": pa.array([address for address, _ in rows], pa.int64()),
            "payload": pa.array([payload for _, payload in rows], pa.binary()),
        }
    )
