"""Shuffle batches of arrays instead of individual rows.

A corpus has too many words to store one per Spark row. Instead, each block of documents partitions its distinct keys
by shard, and keys with the same destination are batched into one compressed message. Keys are deduplicated within each
block, so frequent keys do not cause shard skew.

As the shard count grows, each block has fewer keys per shard. To keep messages from shrinking to single keys, each task
sends to at most `FAN_OUT` addresses. Above that limit, relays merge messages from many senders for a range of shards
and repartition them. Each additional hop multiplies the number of reachable shards by `FAN_OUT`.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from spendmart.llm.blocks import BLOCK_BYTES, OutputSchema, split_into_blocks
from spendmart.llm.ragged import (
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
    runs,
    to_strings,
)

# Arrays of integers or byte strings. Unsigned integers are delta-encoded, so sorted keys compress well.
Arrays = Sequence[np.ndarray | pa.LargeBinaryArray]
# Shards and relays have non-negative addresses; blocks have negative addresses.
MESSAGE_SCHEMA = "address bigint, content binary"
FAN_OUT = 256
PLAIN_BYTES = 256


@dataclass(frozen=True)
class Mail:
    """Record batches to route. Batch `i` holds the next `sizes[i]` records of `columns` and is sent from `senders[i]`
    to `recipients[i]`.
    """

    recipients: np.ndarray
    senders: np.ndarray
    sizes: np.ndarray
    columns: Arrays

    @staticmethod
    def write(sender: int, recipients: np.ndarray, columns: Arrays) -> "Mail":
        """Batch records by their entry in `recipients`. Records with the same recipient must be contiguous."""
        starts = np.flatnonzero(run_starts(recipients))
        sizes = np.diff(starts, append=len(recipients))
        return Mail(
            recipients[starts].astype(np.int64),
            np.full(len(starts), sender),
            sizes,
            columns,
        )

    @staticmethod
    def open(messages: pa.Table) -> "Mail":
        recipients, senders, sizes, *columns = concatenate_columns(
            unpack(content.as_py()) for content in messages["content"]
        )
        return Mail(recipients, senders, sizes, columns)

    def reply(self, columns: Arrays, only: np.ndarray | None = None) -> "Mail":
        """Address each record's entry in `columns` back to its sender, optionally filtered by the mask `only`."""
        if only is None:
            return Mail(self.senders, self.recipients, self.sizes, columns)
        sizes = row_sums(only, lengths_to_offsets(self.sizes), np.int64)
        filtered_columns = [column.take(np.flatnonzero(only)) for column in columns]
        return Mail(
            self.senders[sizes > 0],
            self.recipients[sizes > 0],
            sizes[sizes > 0],
            filtered_columns,
        )

    def ordered_by(self, keys: np.ndarray) -> "Mail":
        if (keys[:-1] <= keys[1:]).all():
            return self
        order = np.argsort(keys, kind="stable")
        record_indices = concat_ranges(
            lengths_to_offsets(self.sizes)[order], self.sizes[order]
        )
        columns = [column.take(record_indices) for column in self.columns]
        return Mail(
            self.recipients[order], self.senders[order], self.sizes[order], columns
        )


class ShuffleRoute:
    """Routes messages to about `count` recipients, using as many shuffle hops as needed."""

    def __init__(self, count: int):
        hops = max(1, math.ceil(math.log(max(count, 1), FAN_OUT)))
        self._count = count
        self._parcel = OutputSchema(MESSAGE_SCHEMA)
        # After each hop, a batch is at one of `span` relays that together serve `span` recipients.
        self._spans = [
            math.ceil(count ** (1 / hops)) ** remaining
            for remaining in reversed(range(hops))
        ]

    def post(self, batches: Mail, origin: int, hop: int = 0) -> list[list]:
        """Serialize `batches` into the address and content columns of the messages sent by the task at `origin`."""
        span = self._spans[hop]
        addresses = (
            batches.recipients
            if span == 1
            else batches.recipients % self._count // span * span + origin % span
        )
        batches, messages = batches.ordered_by(addresses), {}
        offsets = lengths_to_offsets(batches.sizes)
        for address, group in runs(np.sort(addresses)):
            records = (
                column[offsets[group.start] : offsets[group.stop]]
                for column in batches.columns
            )
            messages[address] = serialize_arrays(
                [
                    batches.recipients[group],
                    batches.senders[group],
                    batches.sizes[group],
                    *records,
                ]
            )
        return [list(messages), list(messages.values())]

    def send(self, batches: Mail | None, key: tuple, hop: int = 0) -> pa.Table:
        """Return the output of `post` as an Arrow table, using the grouping `key` as the origin."""
        return self._parcel.table(
            [self.post(batches, key[0].as_py(), hop)] if batches else []
        )

    def deliver(self, messages_df: DataFrame) -> GroupedData:
        """Shuffle messages through the relay hops and group them by recipient."""

        def make_relay(hop: int) -> Callable[[tuple, pa.Table], pa.Table]:
            return lambda key, messages: self.send(
                Mail.open(messages) if key[0].as_py() >= 0 else None, key, hop
            )

        for hop in range(1, len(self._spans)):
            messages_df = messages_df.groupBy("address").applyInArrow(
                make_relay(hop), MESSAGE_SCHEMA
            )
        return messages_df.groupBy("address")


@dataclass(frozen=True)
class ShardedJoin:
    """Joins keys extracted from texts with a table of `shard_count` shards, which may be too large to broadcast.

    `ask(block)` returns the block context needed by `finish`, the shard of each lookup request in ascending order, and
    the request columns. `answer(requests, stored)` runs once per shard with the deserialized messages stored for that
    shard, and returns columns with one response per request.
    `finish(context, responses)` receives a block's responses in request order and returns its output `columns`.
    """

    ask: Callable[[pa.RecordBatch], tuple[Arrays, np.ndarray, Arrays]]
    answer: Callable[[Arrays, list[Arrays]], Arrays]
    finish: Callable[[Arrays, Arrays], Iterable]
    columns: str
    shard_count: int
    block_bytes: int = BLOCK_BYTES

    def run(
        self, texts: DataFrame, text_bytes: int, lookup_df: DataFrame | None = None
    ) -> DataFrame:
        """Run the join on `texts`, whose estimated size is `text_bytes`. The text itself is never shuffled."""
        message_schema = OutputSchema(MESSAGE_SCHEMA)
        result_schema = OutputSchema(self.columns)
        to_shards = ShuffleRoute(self.shard_count)
        to_blocks = ShuffleRoute(math.ceil(text_bytes / self.block_bytes))

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_index, block in enumerate(
                split_into_blocks(batches, "text", self.block_bytes)
            ):
                seed = TaskContext.get().partitionId() << 32 | block_index
                address = -1 - (
                    xxhash.xxh3_64_intdigest(block["doc_id"].to_numpy().tobytes(), seed)
                    >> 1
                )
                context, shards, requests = self.ask(block)
                yield message_schema.batch(
                    [[address], [serialize_arrays([np.array([len(shards)]), *context])]]
                )
                yield message_schema.batch(
                    to_shards.post(Mail.write(address, shards, requests), address)
                )

        def handle_requests(
            key: tuple, messages: pa.Table, lookup_table: pa.Table | None = None
        ) -> pa.Table:
            if key[0].as_py() < 0 or not len(messages):
                return to_blocks.send(None, key)
            requests = Mail.open(messages)
            payloads = lookup_table["content"].to_pylist() if lookup_table else []
            return to_blocks.send(
                requests.reply(
                    self.answer(requests.columns, list(map(unpack, payloads)))
                ),
                key,
            )

        def assemble_results(
            key: tuple, metadata: pa.Table, messages: pa.Table
        ) -> pa.Table:
            if key[0].as_py() >= 0:
                return result_schema.table([])
            responses = (
                Mail.open(messages) if len(messages) else Mail.write(0, np.zeros(0), [])
            )
            request_count, *context = (
                unpack(metadata["content"][0].as_py())
                if len(metadata) == 1
                else [[None]]
            )
            if request_count[0] != responses.sizes.sum():
                raise RuntimeError(
                    "the documents changed while they were read; write them to a table first"
                )
            return result_schema.table(
                [self.finish(context, responses.ordered_by(responses.senders).columns)]
            )

        # Sorting keeps blocks deterministic across task retries. Both consumers of `requests_df` share one shuffle.
        requests_df = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
            send_requests, MESSAGE_SCHEMA
        )
        if lookup_df is None:
            responses_df = to_shards.deliver(requests_df).applyInArrow(
                lambda key, messages: handle_requests(key, messages), MESSAGE_SCHEMA
            )
        else:
            responses_df = (
                to_shards.deliver(requests_df)
                .cogroup(lookup_df.groupBy("address"))
                .applyInArrow(handle_requests, MESSAGE_SCHEMA)
            )
        return (
            requests_df.groupBy("address")
            .cogroup(to_blocks.deliver(responses_df))
            .applyInArrow(assemble_results, result_schema.struct)
        )


def serialize_arrays(arrays: Arrays) -> bytes:
    buffer = io.BytesIO()
    compressor = zstandard.ZstdCompressor(level=1)

    def write_array(values: np.ndarray, type_code: str) -> None:
        # Group bytes of equal significance (byte shuffling), so small numbers compress well.
        planes = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        )
        if values.nbytes <= PLAIN_BYTES:
            content = planes.tobytes()
        else:
            stream = compressor.compressobj(size=values.nbytes)
            flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
            content = b"".join(
                [
                    stream.compress(plane.tobytes()) + stream.flush(flush_mode)
                    for plane in planes
                ]
            )
            content += stream.flush()
        buffer.write(
            type_code.encode()
            + values.nbytes.to_bytes(4)
            + len(content).to_bytes(4)
            + content
        )

    for array in arrays:
        if isinstance(array, pa.Array):
            data, offsets = from_strings(array)
            write_array(data, "S")
            write_array(np.diff(offsets).astype(np.int32), "i")
        else:
            write_array(
                (
                    np.diff(array, prepend=array.dtype.type(0))
                    if array.dtype.kind == "u"
                    else array
                ),
                array.dtype.char,
            )
    return buffer.getvalue()


def unpack(content: bytes) -> list:
    buffer = io.BytesIO(content)
    decompressor = zstandard.ZstdDecompressor()
    arrays = []

    def read_array(dtype: np.dtype) -> np.ndarray:
        size = int.from_bytes(buffer.read(4))
        payload = buffer.read(int.from_bytes(buffer.read(4)))
        planes = np.frombuffer(
            payload if size <= PLAIN_BYTES else decompressor.decompress(payload),
            np.uint8,
        )
        return planes.reshape(dtype.itemsize, -1).T.copy().reshape(-1).view(dtype)

    while type_code := buffer.read(1).decode():
        if type_code == "S":
            data = read_array(np.dtype(np.uint8))
            lengths = read_array(np.dtype(buffer.read(1).decode()))
            arrays.append(to_strings(data, lengths_to_offsets(lengths)))
        else:
            values = read_array(np.dtype(type_code))
            arrays.append(
                np.cumsum(values, dtype=values.dtype)
                if values.dtype.kind == "u"
                else values
            )
    return arrays


def concatenate_columns(parts: Iterable[Arrays]) -> list:
    """Concatenate the arrays of all `parts` by column position."""
    return [
        (
            pa.concat_arrays(arrays)
            if isinstance(arrays[0], pa.Array)
            else np.concatenate(arrays)
        )
        for arrays in zip(*parts, strict=True)
    ]
