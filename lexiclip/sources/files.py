"""Files with names of their own, written by many tasks.

Spark's writers choose the names of their files.  Where a consumer expects a
document at a fixed address, each task writes its rows' files itself, into any
store that Arrow's file systems reach (local or mounted folders, HDFS, object
stores).  A file is written beside its address first and then moved there, so a
repeated task or run replaces it whole.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``address`` and the path in it."""
    address = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/*", "/", address))
    return fs.FileSystem.from_uri(address) if ":/" in address else (fs.LocalFileSystem(), address)


def replace_file(address: str, content: bytes | pa.Buffer) -> None:
    """Write a whole file at once; readers see the old one or the new one, never a part."""
    store, path = open_store(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        out.write(content)
    store.move(part, path)


def read_file(address: str) -> bytes | None:
    """The content of a file, None if there is none."""
    store, path = open_store(address)
    if store.get_file_info(path).type != fs.FileType.File:
        return None
    with store.open_input_stream(path, compression=None) as file:
        return file.read()


def write_files(files: DataFrame, root: str) -> int:
    """Write each row's ``content`` (string) to ``{root}/{name}``; returns the number of files.

    ``name`` is a relative path, each given once.  Other files under ``root``
    stay as they are.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("name"), batch.column("content")):
                replace_file(f"{root}/{name.as_py()}", content.as_buffer())
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    written = files.select("name", "content").mapInArrow(write, "n long")
    return written.groupBy().sum("n").first()[0] or 0
