"""Files that tasks write and read themselves, in a folder that all executors share."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


def _resolve_filesystem(folder_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder_uri))


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a task can be run twice."""
    file_system, folder = _resolve_filesystem(folder_uri)
    file_system.create_dir(folder)
    draft = f"{folder}/_{name}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(draft) as stream:
        yield stream
    file_system.move(draft, f"{folder}/{name}")


def read_file(
    folder_uri: str, name: str, position: int = 0, size: int | None = None
) -> bytes:
    """``size`` bytes of a file from ``position`` on, or all the rest."""
    file_system, folder = _resolve_filesystem(folder_uri)
    with file_system.open_input_file(f"{folder}/{name}") as source:
        source.seek(position)
        return source.read(size)
