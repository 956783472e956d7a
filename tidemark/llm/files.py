"""Read and write single files in any store that pyarrow reaches (local and
mounted folders, HDFS, object stores), from tasks as well as from the driver."""

from __future__ import annotations

import re

from pyarrow import fs


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    path = re.sub(r"^file:/*", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def make_folder(path: str) -> None:
    store, at = _locate(path)
    store.create_dir(at, recursive=True)


def open_to_write(path: str):
    store, at = _locate(path)
    return store.open_output_stream(at, compression=None)


def open_to_read(path: str):
    store, at = _locate(path)
    return store.open_input_file(at)


def read_all(path: str) -> bytes:
    with open_to_read(path) as f:
        return f.read()
