"""Files of named NumPy arrays in shared storage, which workers memory-map for zero-copy reads.

File layout: magic bytes, the JSON header length, the header, and the arrays, each aligned to 64 bytes.
"""

import json
import math
import os
import posixpath
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.scratch import new_scratch_path

_SIGNATURE = b"TRARRAY1"
_ALIGNMENT = 64

Arrays = Mapping[str, np.ndarray]


def make_folder(spark: SparkSession, purpose: str, folder: str | None = None) -> str:
    """Create a new directory, by default in the shared scratch space, and return its fully qualified path."""
    filesystem = HadoopFileSystem(spark)
    folder = filesystem.qualified(folder or new_scratch_path(spark, purpose))
    if filesystem.exists(folder):
        raise FileExistsError(f"{folder} exists already")
    filesystem.make_folder(folder)
    return folder


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def save(location: str, arrays: Arrays) -> None:
    """Write an array file atomically. A retried task can safely overwrite the same file."""
    header, offset = {}, 0
    for name, array in arrays.items():
        header[name] = (array.dtype.str, array.shape, offset)
        offset += array.nbytes + -array.nbytes % _ALIGNMENT
    header_bytes = json.dumps(header).encode()
    header_bytes += b" " * (-(16 + len(header_bytes)) % _ALIGNMENT)

    filesystem, path = _resolve(location)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(
            _SIGNATURE + len(header_bytes).to_bytes(8, "little") + header_bytes
        )
        for array in arrays.values():
            stream.write(np.ascontiguousarray(array).reshape(-1).view(np.uint8))
            stream.write(bytes(-array.nbytes % _ALIGNMENT))
    filesystem.move(temp_path, path)


def _deserialize_arrays(content: pa.Buffer, location: str) -> Arrays:
    if content[:8].to_pybytes() != _SIGNATURE:
        raise ValueError(f"{location} is not an array file")
    data_start = 16 + int.from_bytes(content[8:16].to_pybytes(), "little")
    return {
        name: np.frombuffer(
            content, dtype, math.prod(shape), data_start + offset
        ).reshape(shape)
        for name, (dtype, shape, offset) in json.loads(
            content[16:data_start].to_pybytes()
        ).items()
    }


def read(location: str) -> Arrays:
    """Read an array file for one-time use. Local files are memory-mapped; remote files are loaded into memory."""
    filesystem, path = _resolve(location)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as stream:
        return _deserialize_arrays(stream.read_buffer(), location)


def mapped(location: str) -> Arrays:
    """Memory-map a model file's arrays so that an executor's workers share one copy in the page cache.

    Remote files are first cached in the executor's ``SparkFiles`` directory. Each new executor downloads its own copy.
    """
    filesystem, path = _resolve(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        return read(location)
    cache_path = os.path.abspath(
        SparkFiles.get(f"{xxhash.xxh3_128_hexdigest(location.encode())}.arrays")
    )
    if not os.path.exists(cache_path):
        save(cache_path, read(location))
    return read(cache_path)
