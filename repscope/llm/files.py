"""Files that tasks write and read themselves, in any store that pyarrow reaches.

A task writes under a name of its own and reports it; readers only open reported files.
So a retried or doubled task never damages a result. Folders must be shared by all
executors.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it; ``file:`` and plain paths are local mounts."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def new_file(folder: str, kind: str) -> str:
    """A name in ``folder`` that no other task or attempt uses."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}.{kind}"


def create(path: str):
    """Open ``path`` for writing bytes; makes its folder."""
    store, inner = locate(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def open_stream(path: str):
    """Open ``path`` for reading from start to end."""
    store, inner = locate(path)
    return store.open_input_stream(inner, compression=None)


def open_anywhere(path: str):
    """Open ``path`` for reading at any place."""
    store, inner = locate(path)
    return store.open_input_file(inner)
