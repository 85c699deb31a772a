"""Utilities for Python functions that process Arrow batches inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that they ship with the tasks that call them.

    Executors then need NumPy and PyArrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``batch_size`` rows, preserving order; only the last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + batch.num_rows >= batch_size:
            full_batch = pa.concat_batches(
                [*buffer, batch.slice(0, batch_size - buffered_rows)]
            )
            batch = batch.slice(batch_size - buffered_rows)
            buffer = []
            buffered_rows = 0
            yield full_batch
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffered_rows:
        yield pa.concat_batches(buffer)


def compress_batch(batch: pa.RecordBatch) -> bytes:
    """Serialise and compress a batch into a single binary value for a shuffle or a file.

    Bytes are transposed with a stride of eight to group the mostly equal bytes of 64-bit numbers.
    """
    ipc_sink = pa.BufferOutputStream()
    compressed_sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(ipc_sink, batch.schema) as writer:
        writer.write_batch(batch)
    with pa.CompressedOutputStream(compressed_sink, "zstd") as stream:
        stream.write(
            np.frombuffer(ipc_sink.getvalue(), np.uint8).reshape(-1, 8).T.tobytes()
        )
    return compressed_sink.getvalue().to_pybytes()


def decompress_batch(payload: bytes) -> pa.RecordBatch:
    """Restore a batch from the output of :func:`compress_batch`."""
    with pa.CompressedInputStream(pa.BufferReader(payload), "zstd") as stream:
        ipc_bytes = np.frombuffer(stream.read(), np.uint8).reshape(8, -1).T.tobytes()
    return pa.ipc.open_stream(ipc_bytes).read_next_batch()


register_module_by_value(__name__)
