"""Binary files that tasks write and read themselves, as streams.

Tasks open them through Arrow, so they must be on HDFS, S3, Google or Azure storage, or on a disk
that all machines have mounted. Paths are fully qualified Hadoop paths.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext

_WRITE_BUFFER_BYTES = 2**20


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """A file, open for reading at any offset."""
    storage, own = _resolve_filesystem(path)
    return storage.open_input_file(own)


def part_file_name(nth: int, suffix: str) -> str:
    """A name for this task's ``nth`` file, which sorts by partition and is the same in a retry."""
    return f"part-{TaskContext.get().partitionId():07d}-{nth:05d}{suffix}"


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A stream that gets its name once it is complete, so that nobody sees half of a file."""
    storage, root = _resolve_filesystem(folder)
    draft = f"{root}/.{name}.{TaskContext.get().taskAttemptId()}"
    storage.create_dir(root)
    with storage.open_output_stream(draft, None, _WRITE_BUFFER_BYTES) as file:
        yield file
    storage.move(draft, f"{root}/{name}")
