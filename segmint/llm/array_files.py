"""Sorted integer arrays: packed for shuffles, and stored in shared files that workers map."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def pack(values: np.ndarray) -> bytes:
    """A sorted array of unsigned 64-bit integers as compressed differences, byte by byte."""
    steps = np.diff(values, prepend=np.uint64(0))
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unpack(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.empty(0, dtype=np.uint64)
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel(), dtype=np.uint64)


def pack_counts(values: np.ndarray) -> bytes:
    return pa.compress(values.astype("<u4").tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unpack_counts(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, decompressed_size=4 * n, codec="zstd", asbytes=True), dtype="<u4") if n else np.empty(0, dtype="<u4")


def _place(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri) if ":/" in uri else (LocalFileSystem(), uri)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array to ``folder``; a repeated task replaces the file as a whole."""
    fs, path = _place(folder)
    fs.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with fs.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values))
    fs.move(part, f"{path}/{name}")


def map_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """The stored array, memory-mapped. From storage that cannot be mapped it is first copied to
    an unnamed temporary file, which goes when the array does."""
    fs, path = _place(f"{folder}/{name}")
    size = fs.get_file_info(path).size
    if not size:
        return np.empty(0, dtype=dtype)
    if isinstance(fs, LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    copy = tempfile.TemporaryFile()
    with fs.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
    copy.flush()
    return np.memmap(copy, dtype=dtype, mode="r")
