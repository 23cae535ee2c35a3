"""Opening files of the shared folder from inside Spark tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if local := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path):
        return fs.LocalFileSystem(), local[1]
    return fs.FileSystem.from_uri(path)


def create_file(path: str):
    """Open a new file for writing, with its folder."""
    system, inner = file_system(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    # Without this, names like x.gz would be compressed once more.
    return system.open_output_stream(inner, compression=None)


def open_file(path: str):
    """Open a file for reading at any position."""
    system, inner = file_system(path)
    return system.open_input_file(inner)
