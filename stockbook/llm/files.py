"""Files that tasks write themselves, in a folder that the whole cluster shares.

A task writes under a temporary name and renames the finished file, so a
retried or doubled task only ever replaces a file by its equal, and readers
go by the manifest that Spark writes once every task is done.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def located(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; a path without a scheme is a local one."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


@contextmanager
def committed(path: str) -> Iterator[BinaryIO]:
    """A file to write that appears at ``path`` when it is complete."""
    system, place = located(path)
    system.create_dir(os.path.dirname(place), recursive=True)
    context = TaskContext.get()
    draft = f"{place}.{context.taskAttemptId() if context else 0}.tmp"
    with system.open_output_stream(draft) as out:
        yield out
    system.move(draft, place)


@contextmanager
def opened(path: str) -> Iterator[pa.NativeFile]:
    """A file to read at any position."""
    system, place = located(path)
    with system.open_input_file(place) as found:
        yield found
