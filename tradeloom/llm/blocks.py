"""Documents in blocks, and packed numbers, for lookups in a table too large for one task.

Sending each word of each document through a shuffle would move several times the input.
Here documents are gathered into blocks. A block sends each distinct entry once, to the shard
that owns it; the shard answers for all blocks, and the answers meet the block's documents
again. Packed numbers keep these parcels small.

Both sides are pure functions of the table, so lost executors only repeat their own blocks;
the table must give the same rows when read again, and a block whose answers do not fit its
entries must stop the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext

from tradeloom.llm.phrases import slices

BLOCK_CHARS = 8_000_000


def pack(numbers: np.ndarray) -> bytes:
    """Integers as compressed planes: first all lowest bytes, and so on."""
    planes = np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").reshape(-1)


def blocks(batches: Iterator[pa.RecordBatch], chars: int = BLOCK_CHARS) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Consecutive rows with up to about so many characters of text together, and the block's number."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for part in slices(batches, chars):
        length = pc.sum(pc.utf8_length(part["text"])).as_py() or 0
        if held and size + length > chars:
            yield number, pa.concat_batches(held)
            number, held, size = number + 1, [], 0
        held.append(part)
        size += length
    if held:
        yield number, pa.concat_batches(held)
