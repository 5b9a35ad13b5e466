"""Files that tasks write themselves, on any file system that pyarrow knows."""

from __future__ import annotations

import posixpath

import pyarrow as pa
from pyarrow import fs


def _system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("s3://" + path[6:] if path.startswith("s3a://") else path)


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, given its URI or absolute path; its folder is made."""
    system, inner = _system(path)
    system.create_dir(posixpath.dirname(inner), recursive=True)
    return system.open_output_stream(inner)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any place."""
    system, inner = _system(path)
    return system.open_input_file(inner)
