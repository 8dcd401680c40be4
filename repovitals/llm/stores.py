"""Files that tasks read and write themselves, in any store that PyArrow can open."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext

_GZIP_WBITS = 16 + zlib.MAX_WBITS


def get_task_attempt_name() -> str:
    """A file name of the running task attempt alone, so that a retry never meets its files."""
    return f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"


class GzipMemberWriter:
    """Appends gzip members to a file, each of which can later be read on its own."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Write one member and return its offset and length."""
        offset = self.size
        self.size += self._stream.write(
            zlib.compress(content, zlib.Z_BEST_SPEED, _GZIP_WBITS)
        )
        return offset, self.size - offset


@contextmanager
def writing_members(folder: str, name: str) -> Iterator[GzipMemberWriter]:
    """Write a file under a folder's URI. It ends in ``.open`` until it is complete."""
    system, root = _resolve_filesystem(folder)
    path = f"{root}/{name}"
    system.create_dir(path.rpartition("/")[0])
    with system.open_output_stream(f"{path}.open", None, buffer_size=1 << 20) as stream:
        yield GzipMemberWriter(stream)
    system.move(f"{path}.open", path)


class GzipMemberReader:
    """Reads single gzip members by byte range, keeping the last file open."""

    def __init__(self, folder: str) -> None:
        self._system, self._root = _resolve_filesystem(folder)
        self._name, self._file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        """The content of one member."""
        if name != self._name:
            self._name, self._file = name, self._system.open_input_file(
                f"{self._root}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )
