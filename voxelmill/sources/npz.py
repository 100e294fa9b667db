"""Decode a case's npz archive slab by slab, so that memory usage scales with slab size rather than image size."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import repeat
from typing import IO, NamedTuple

import numpy as np
from numpy.lib import format as npy

from voxelmill.functions.geometry import TILE
from voxelmill.sources.folders import PagedFile, StorageError

SLAB_BYTES = 16 << 20
MAX_STREAMS = 256

_READ_BYTES = 1 << 18


class InvalidCaseFileError(ValueError):
    """Raised when a case file is invalid. The message is the rejection reason."""


class Slab(NamedTuple):
    """A slice of an image (channels, Z, Y, X) and its mask (Z, Y, X), starting at `origin`."""

    origin: tuple[int, int, int]
    data: np.ndarray
    seg: np.ndarray | None


def case_slabs(
    content: bytes | PagedFile | None, part: int = 0, num_parts: int = 1
) -> Iterator[Slab]:
    """Yield a file's slabs, each with as many full layers of tiles as fit in `SLAB_BYTES` (at least one).

    A file is valid only if all its slabs can be read, since `InvalidCaseFileError` may be raised mid-iteration.
    Parallel readers each take one `part` of the slabs; the last reads to the end, which verifies the checksums.
    """
    if not content:
        raise InvalidCaseFileError("empty_file")
    try:
        with zipfile.ZipFile(
            content if isinstance(content, PagedFile) else io.BytesIO(content)
        ) as archive:
            readers = {
                name: _NpzArrayReader(archive, name)
                for name in ("data.npy", "seg.npy")
                if name in archive.namelist()
            }
            yield from _iter_validated_slabs(
                readers.get("data.npy"), readers.get("seg.npy"), part, num_parts
            )
    except (InvalidCaseFileError, MemoryError, StorageError):
        raise
    except Exception as error:
        raise InvalidCaseFileError("undecodable") from error


def _iter_validated_slabs(
    data: _NpzArrayReader | None, seg: _NpzArrayReader | None, part: int, num_parts: int
) -> Iterator[Slab]:
    if data is None:
        raise InvalidCaseFileError("no_image")
    if data.dtype.name != "float32" or len(data.shape) != 4 or min(data.shape) < 1:
        raise InvalidCaseFileError("bad_image")
    if seg is not None and (
        seg.dtype.name != "int16" or seg.shape != (1, *data.shape[1:])
    ):
        raise InvalidCaseFileError("bad_mask")

    # Slicing along the slowest-varying axis gives the fewest and longest contiguous reads.
    axes_by_stride = (3, 2, 1) if data.fortran_order else (1, 2, 3)
    axis = next(
        (axis for axis in axes_by_stride if data.shape[axis] > TILE[axis - 1]),
        axes_by_stride[0],
    )
    layer_bytes = data.n_bytes // data.shape[axis] * TILE[axis - 1]
    thickness = max(SLAB_BYTES // layer_bytes, 1) * TILE[axis - 1]
    starts = range(0, data.shape[axis], thickness)
    part_starts = starts[
        len(starts) * part // num_parts : len(starts) * (part + 1) // num_parts
    ]
    masks = repeat([None]) if seg is None else seg.slabs(axis, part_starts)
    for image, mask, start in zip(data.slabs(axis, part_starts), masks, part_starts):
        if not np.isfinite(image).all():
            raise InvalidCaseFileError("non_finite_image")
        yield Slab(tuple(start * (axis == dim) for dim in (1, 2, 3)), image, mask[0])


class _NpzArrayReader:
    """Streaming reader for one array in an archive. It never unpickles, or preallocates from the untrusted header."""

    def __init__(self, archive: zipfile.ZipFile, name: str):
        self._archive, self._name = archive, name
        with archive.open(name) as stream:
            read_header = (
                npy.read_array_header_1_0
                if npy.read_magic(stream) == (1, 0)
                else npy.read_array_header_2_0
            )
            self.shape, self.fortran_order, self.dtype = read_header(stream)
            self._start = stream.tell()
        self.n_bytes = math.prod(self.shape) * self.dtype.itemsize
        if (
            self.dtype.hasobject
            or self._start + self.n_bytes != archive.getinfo(name).file_size
        ):
            raise ValueError(f"{name} is not a plain array of the shape that it claims")

    def slabs(self, axis: int, starts: range) -> Iterator[np.ndarray]:
        """Yield the slabs along `axis` that begin at `starts`, each up to `starts.step` planes thick.

        A slab spans one contiguous byte range per index of the slower-varying axes, e.g. one per channel. Each range
        gets its own forward-only stream. Above `MAX_STREAMS` ranges, a single stream rescans the file for every slab.
        """
        shape, axis = (
            (self.shape[::-1], 3 - axis) if self.fortran_order else (self.shape, axis)
        )
        num_ranges = math.prod(shape[:axis])
        length = shape[axis]
        thickness = starts.step
        plane_bytes = self.n_bytes // (num_ranges * length)
        num_streams = (
            num_ranges if thickness < length and num_ranges <= MAX_STREAMS else 1
        )
        with ExitStack() as stack:
            streams = [
                stack.enter_context(self._archive.open(self._name))
                for _ in range(num_streams)
            ]
            for start in starts:
                num_planes, buffer = min(thickness, length - start), bytearray()
                for range_idx in range(num_ranges):
                    offset = self._start + (range_idx * length + start) * plane_bytes
                    _append_stream_range(
                        buffer,
                        streams[range_idx % num_streams],
                        offset,
                        num_planes * plane_bytes,
                    )
                slab = np.frombuffer(buffer, self.dtype).reshape(
                    *shape[:axis], num_planes, *shape[axis + 1 :]
                )
                yield slab.T if self.fortran_order else slab


def _append_stream_range(
    buffer: bytearray, stream: IO[bytes], offset: int, size: int
) -> None:
    """Append a byte range of a compressed stream to `buffer`, decompressing and skipping earlier data in chunks."""
    if stream.tell() > offset:
        stream.seek(0)
    while (position := stream.tell()) < offset + size:
        chunk = stream.read(
            min(
                (offset if position < offset else offset + size) - position, _READ_BYTES
            )
        )
        if not chunk:
            raise EOFError("the array is cut off")
        if position >= offset:
            buffer += chunk
