"""Numpy arrays in a shared folder: tasks write them, and workers map them into memory."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.llm.storage import temporary_folder

#: Keys in one file of a shared set.
SET_SHARD = 20_000_000


def _local(path: str) -> str | None:
    """The plain path of a mounted folder, or None for a store such as HDFS or S3."""
    return path if path.startswith("/") else "/" + path[5:].lstrip("/") if path.startswith("file:") else None


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write ``array`` as little-endian values; a repeated task replaces its file as a whole."""
    data, draft = np.ascontiguousarray(array), f"{folder}/.{name}-{uuid.uuid4().hex}"
    if path := _local(draft):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        data.tofile(path)
        os.replace(path, _local(f"{folder}/{name}"))
        return
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(draft)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path) as out:
        out.write(memoryview(data).cast("B"))
    store.move(path, re.sub(r"/[^/]*$", f"/{name}", path))


def map_array(folder: str, name: str, dtype) -> np.ndarray:
    """Map a written array. From a store it is first copied to a local file, which is removed at once.

    The map stays when the file is closed, so maps take no file handles.
    """
    path = _local(f"{folder}/{name}")
    if path:
        return _mapped(path, dtype)
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    with tempfile.NamedTemporaryFile() as copy:
        with store.open_input_stream(path) as data:
            while block := data.read(1 << 24):
                copy.write(block)
        copy.flush()
        return _mapped(copy.name, dtype)


def write_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write several arrays as one file."""
    row = pa.RecordBatch.from_arrays(
        [pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), pa.array(a)) for a in arrays.values()], list(arrays))
    data = pa.BufferOutputStream()
    with pa.ipc.new_file(data, row.schema) as file:
        file.write_batch(row)
    write_array(folder, name, np.frombuffer(data.getvalue(), np.uint8))


def map_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """Map the arrays of one file, as ``map_array`` does."""
    row = pa.ipc.open_file(pa.py_buffer(map_array(folder, name, np.uint8))).get_batch(0)
    return {column: row[column].values.to_numpy() for column in row.schema.names}


def _mapped(path: str, dtype) -> np.ndarray:
    if not os.path.getsize(path):
        return np.zeros(0, dtype)
    with pa.memory_map(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of the 64-bit keys."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


class SharedKeys:
    """Sorted 64-bit keys in files of a shared folder, one for each range, mapped when first used."""

    def __init__(self, folder: str, name: str, shards: int):
        self.folder, self.name, self.shards, self._open = folder, name, shards, {}

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def find(self, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each file: its number, the rows of ``wanted`` that it holds, and their places in it."""
        order = np.argsort(wanted)
        keys = wanted[order]
        edges = np.searchsorted(shard_of(keys, self.shards), np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(edges)).tolist():
            if s not in self._open:
                self._open[s] = map_array(self.folder, f"{self.name}-{s}.keys", np.uint64)
            held, mine = self._open[s], keys[edges[s]:edges[s + 1]]
            if len(held):
                at = np.minimum(np.searchsorted(held, mine), len(held) - 1)
                same = held[at] == mine
                yield s, order[edges[s]:edges[s + 1]][same], at[same]

    def contains(self, wanted: np.ndarray) -> np.ndarray:
        out = np.zeros(len(wanted), bool)
        for _, rows, _ in self.find(wanted):
            out[rows] = True
        return out


def share_keys(keys: DataFrame, name: str) -> SharedKeys:
    """Write a frame's only column, of longs, as a set that Python workers can look up."""
    keys = keys.toDF("key")
    shards = 1 + keys.count() // SET_SHARD
    folder = temporary_folder(keys.sparkSession, name)
    for s in range(shards):
        write_array(folder, f"{name}-{s}.keys", np.zeros(0, np.uint64))  # a range may stay empty

    def write(table: pa.Table) -> pa.Table:
        write_array(folder, f"{name}-{table['shard'][0].as_py()}.keys",
                    np.unique(table["key"].to_numpy().view(np.uint64)))
        return table.select(["shard"]).slice(0, 1)

    top = F.shiftrightunsigned("key", 32)
    (keys.select("key", F.shiftright(top * shards, 32).cast("int").alias("shard"))
     .groupBy("shard").applyInArrow(write, "shard int").collect())
    return SharedKeys(folder, name, shards)
