"""List and read the files in a folder tree, regardless of their names.

Spark's built-in file sources skip empty files and names that start with `_` or `.`, and fail on names with a
colon, so tasks list the folders and read the files directly.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial

from pyarrow import NativeFile
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession

from voxelmill.cluster import (
    to_qualified_uri,
    resolve_task_file_system,
    count_task_slots,
)
from voxelmill.functions.kernels import create_local_df, map_partitions

# Object stores serve a few large requests much faster than many small ones.
PAGE_BYTES = 2 << 20
PAGES_HELD = 16


class StorageError(RuntimeError):
    """A storage failure that does not imply the file is invalid. The task should be retried."""


def list_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Recursively list the files ending in `suffix`: file_path (relative to `root`), modified_at and size."""
    uri = to_qualified_uri(spark, root)

    def walk(entries: Iterator) -> Iterator[tuple]:
        fs, base_path = resolve_task_file_system(uri)
        for entry in entries:
            entry_info = fs.get_file_info(entry.path)
            is_folder = entry_info.type == FileType.Directory
            for file in (
                fs.get_file_info(FileSelector(entry.path, recursive=True))
                if is_folder
                else [entry_info]
            ):
                if file.is_file and file.path.endswith(suffix):
                    yield file.path.removeprefix(base_path).lstrip(
                        "/"
                    ), *get_file_signature(file)

    driver_fs, root_path = resolve_task_file_system(uri)
    top_level_paths = create_local_df(
        spark,
        [(info.path,) for info in driver_fs.get_file_info(FileSelector(root_path))],
        "path string",
    )
    schema = "file_path string, modified_at timestamp_ntz, size bigint"
    return map_partitions(
        top_level_paths.repartition(count_task_slots(spark), "path"), walk, schema
    )


def files_under(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Like `list_files`, but also read each file's full `content`."""
    uri = to_qualified_uri(spark, root)

    def read_files(rows: Iterator) -> Iterator[tuple]:
        fs, base_path = resolve_task_file_system(uri)
        for row in rows:
            with fs.open_input_file(f"{base_path}/{row.file_path}") as source:
                yield *row, source.read()

    paths = list_files(spark, root, suffix).repartition(
        count_task_slots(spark), "file_path"
    )
    return map_partitions(paths, read_files, "content binary", paths.columns)


def get_file_signature(info: FileInfo) -> tuple[datetime, int] | None:
    """Return the (modified_at, size) pair used for change detection, or None if the file no longer exists."""
    return (
        (info.mtime.astimezone(UTC).replace(tzinfo=None), info.size)
        if info.is_file
        else None
    )


class PagedFile:
    """A seekable reader for files of any size that keeps only a few pages in an LRU cache.

    Only storage failures raise `StorageError`; invalid offsets in a corrupt file never do.
    """

    def __init__(self, source: NativeFile):
        self._page = lru_cache(PAGES_HELD)(partial(_read_page, source))
        self._size, self._position = source.size(), 0

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("a position before the start of the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        start = self._position
        stop = self._size if size < 0 else min(self._position + size, self._size)
        page_offsets = range(start - start % PAGE_BYTES, stop, PAGE_BYTES)
        content = b"".join(
            self._page(offset)[max(start - offset, 0) : stop - offset]
            for offset in page_offsets
        )
        self._position += len(content)
        return content


def _read_page(source: NativeFile, first: int) -> bytes:
    try:
        return source.read_at(PAGE_BYTES, first)
    except OSError as error:
        raise StorageError(str(error)) from error
