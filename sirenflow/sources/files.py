"""Reading parts of stored files inside tasks, on local disks, HDFS or object stores."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.fs as pafs


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it.

    Spark's names for S3 (``s3a``, ``s3n``) mean the same store as ``s3``.
    """
    if path.startswith(("file:", "/")):
        return pafs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_input(path: str) -> pa.NativeFile:
    """Open a file for reads at any position."""
    store, inner = filesystem(path)
    return store.open_input_file(inner)
