"""Binary files in a folder that all executors share: a local path or any store that pyarrow opens."""

from __future__ import annotations

import re

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def _at(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def create(uri: str) -> NativeFile:
    """A new file to write, with the folders above it."""
    store, path = _at(uri)
    store.create_dir(path.rpartition("/")[0])
    return store.open_output_stream(path)


def open_random(uri: str) -> NativeFile:
    """A stored file to read from any position."""
    store, path = _at(uri)
    return store.open_input_file(path)
