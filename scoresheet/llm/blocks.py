"""Corpus-wide lookups for jobs that generate roughly one key per word.

One Spark row per key would shuffle many times the corpus size. Instead, documents are grouped into
*blocks*. Each block pre-aggregates its keys and sends one row of sorted, compressed arrays to each
key range, or *shard*. Spark groups these requests by shard to compute the responses, then groups
the responses by block. Keys are deduplicated within each block, so frequent words and passages do
not cause skew.

Batching stays efficient as long as each block has about ten times more keys than there are blocks.
That holds up to a few terabytes of text at the default block size, and up to 100 TB with 128 MB.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoresheet.llm.words import run_starts, sizes_to_offsets
from scoresheet.sources.storage import materialize

# A task needs about fifteen times a block's text size in memory.
BLOCK_BYTES = 16 << 20

Arrays = Sequence[np.ndarray]

_MESSAGE_SCHEMA = "block bigint, part bigint, shard bigint, data binary"


def pack(arrays: Arrays) -> bytes:
    """Serialise and compress arrays, split into byte planes so unused high bytes compress well."""
    planes = [
        (
            array.dtype.str,
            array.shape,
            array.ravel().view(np.uint8).reshape(-1, array.itemsize).T,
        )
        for array in arrays
    ]
    return zstandard.compress(
        pickle.dumps([(*meta, data.tobytes()) for *meta, data in planes])
    )


def unpack(data: bytes) -> list[np.ndarray]:
    """Decompress and deserialise arrays written by ``pack``."""
    arrays = []
    for dtype, shape, planes in pickle.loads(zstandard.decompress(data)):
        planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
        arrays.append(planes.T.ravel().view(dtype).reshape(shape))
    return arrays


def _concat_messages(messages: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the concatenated arrays of all messages, and each message's offsets into them."""
    payloads = [unpack(data.as_buffer()) for data in messages["data"]]
    offsets = sizes_to_offsets([len(payload[0]) for payload in payloads])
    return [np.concatenate(column) for column in zip(*payloads)], offsets


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's 0-based dense rank, and the index of one occurrence per distinct key."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(starts, dtype=np.int32) - 1
    return ranks, order[starts]


def map_blocks(
    tables: Sequence[DataFrame], step: Callable[..., dict[str, object]], schema: str
) -> DataFrame:
    """Call ``step(block, *arrays)`` for each block with its arrays from each of ``tables``.

    The first table contains the blocks, as ``block`` and packed ``data`` columns. The others
    contain responses from ``exchange_messages``. ``step`` returns the columns of ``schema``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    num_tables = len(tables)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["data"]):
                yield pa.record_batch(
                    step(block, unpack(data.as_buffer())), schema=arrow_schema
                )

    def process_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("part", "ascending"), ("shard", "ascending")])
        origins = group["origin"].to_numpy()
        arrays = [
            _concat_messages(group.filter(origins == i))[0] for i in range(num_tables)
        ]
        return pa.table(step(group["block"][0].as_py(), *arrays), schema=arrow_schema)

    blocks, *responses = tables
    if not responses:
        return blocks.select("block", "data").mapInArrow(process_batches, schema)
    tagged = (
        table.select("block", "part", "shard", "data", F.lit(origin).alias("origin"))
        for origin, table in enumerate(
            [blocks.withColumns({"part": F.lit(0), "shard": F.lit(0)}), *responses]
        )
    )
    return (
        reduce(DataFrame.union, tagged)
        .groupBy("block")
        .applyInArrow(process_group, schema)
    )


def exchange_messages(
    tables: Sequence[DataFrame],
    request_fn: Callable[..., Iterable[Arrays]],
    response_fn: Callable[..., Arrays],
    num_shards: int,
) -> DataFrame:
    """Shuffle each block's key lookups to shards and return the responses as a reliable checkpoint.

    ``request_fn(*arrays)`` yields requests: ascending, uniformly distributed 64-bit keys, followed
    by arrays with one entry per key. ``response_fn`` receives one shard's requests, concatenated
    across all blocks, and returns arrays of the same length. ``map_blocks`` passes the responses
    back to each block in request order.
    """
    num_shards = max(num_shards, tables[0].sparkSession.sparkContext.defaultParallelism)

    def partition_requests(block: int, *arrays: Arrays) -> dict[str, list]:
        messages = {"block": [], "part": [], "shard": [], "data": []}
        for part, (keys, *columns) in enumerate(request_fn(*arrays)):
            shard = ((keys >> 32) * num_shards) >> 32
            for start, end in itertools.pairwise(
                [*np.flatnonzero(run_starts(shard)), len(keys)]
            ):
                deltas = np.diff(keys[start:end], prepend=np.uint64(0))
                data = pack([deltas, *(column[start:end] for column in columns)])
                for column, value in zip(
                    messages.values(), (block, part, int(shard[start]), data)
                ):
                    column.append(value)
        return messages

    def process_shard(requests: pa.Table) -> pa.Table:
        (keys, *columns), offsets = _concat_messages(requests)
        spans = list(itertools.starmap(slice, itertools.pairwise(offsets)))
        for span in spans:
            np.cumsum(keys[span], out=keys[span])
        responses = response_fn(keys, *columns)
        data = pa.array(
            [pack([array[span] for array in responses]) for span in spans], pa.binary()
        )
        return requests.drop_columns("data").append_column("data", data)

    requests = map_blocks(tables, partition_requests, _MESSAGE_SCHEMA)
    return materialize(
        requests.groupBy("shard").applyInArrow(process_shard, _MESSAGE_SCHEMA)
    )
