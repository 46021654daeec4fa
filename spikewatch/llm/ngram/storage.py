"""Serialize integer arrays as compact shuffle payloads and as memory-mappable files."""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs

_HEADER_DTYPE = np.dtype("<u4")


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialize equal-length columns of non-negative integers, compressing them one byte plane at a time."""
    downcast = [
        column.astype(np.min_scalar_type(column.max(initial=0)).newbyteorder("<"))
        for column in columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [
        np.array(
            [
                len(downcast),
                len(downcast[0]),
                *(column.itemsize for column in downcast),
            ],
            _HEADER_DTYPE,
        ).tobytes()
    ]
    for column in downcast:
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            parts += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, compressor.flush()])


def unpack_columns(cell: bytes) -> list[np.ndarray]:
    """Deserialize ``pack_columns`` output, returning each column in the smallest unsigned dtype that fits."""
    num_columns, num_rows = np.frombuffer(cell, _HEADER_DTYPE, 2).tolist()
    widths = np.frombuffer(cell, _HEADER_DTYPE, 2 + num_columns)[2:].tolist()
    data = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(cell[(2 + num_columns) * _HEADER_DTYPE.itemsize :])
    )
    planes = iter(np.frombuffer(data, np.uint8).reshape(sum(widths), num_rows))
    return [
        np.column_stack([next(planes) for _ in range(width)]).ravel().view(f"<u{width}")
        for width in widths
    ]


def write_arrays(
    filesystem: fs.FileSystem, path: str, arrays: Mapping[str, np.ndarray]
) -> None:
    """Write an Arrow file via a temporary path and rename, so task retries and speculative execution are safe."""
    table = pa.table(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write(table)
    filesystem.move(temp_path, path)


def load_arrays(filesystem: fs.FileSystem, path: str) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays. Locally mounted files are memory-mapped; others are fetched."""
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
