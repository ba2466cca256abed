"""Writing and reading binary files of their own format from tasks, in the store that executors share."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file named by a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri)


@contextmanager
def committed_file(folder: str, name: str):
    """A stream whose content appears as ``folder/name`` only once it is complete.

    A repeated or speculative task writes its own attempt and moves it over the earlier one, so a
    lost executor never leaves half a file under the final name.
    """
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    attempt = f"{path}/_attempt-{uuid.uuid4().hex}"
    with store.open_output_stream(attempt) as out:
        yield out
    store.move(attempt, f"{path}/{name}")


def list_files(folder: str, suffix: str) -> list[tuple[str, int]]:
    """Names and sizes of the finished files of a folder, by name."""
    store, path = open_store(folder)
    found = store.get_file_info(fs.FileSelector(path))
    return sorted((f.base_name, f.size) for f in found if f.is_file and f.base_name.endswith(suffix))
