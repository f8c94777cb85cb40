"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard decoder can still read the file sequentially.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers, checksum flag and record layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
SEEK_TABLE_ENTRY = struct.Struct("<III")
SEEK_TABLE_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file is truncated, malformed or fails checksum validation."""


class FrameWriter:
    """Appends frames to a stream; `finish` writes the metadata and the seek table."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        """Compress `content` and append it as an independent frame."""
        self._append(self._compressor.compress(content), content)

    def finish(self, note: bytes) -> None:
        """Write the `note` metadata as a checksummed skippable frame, then the seek table."""
        compressed_metadata = zstandard.ZstdCompressor(write_checksum=True).compress(
            note
        )
        self._append(_build_skippable_frame(SKIPPABLE_MAGIC, compressed_metadata), b"")
        footer = SEEK_TABLE_FOOTER.pack(
            len(self._table) // SEEK_TABLE_ENTRY.size, HAS_CHECKSUMS, FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._table) + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += SEEK_TABLE_ENTRY.pack(
            len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Provides random access to the individual frames of a file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - SEEK_TABLE_FOOTER.size
        if footer_offset < 0:
            raise CorruptFileError("The file is too short to hold a seek table")
        n_frames, flags, magic = SEEK_TABLE_FOOTER.unpack(
            file.read_at(SEEK_TABLE_FOOTER.size, footer_offset)
        )
        table_offset = footer_offset - n_frames * SEEK_TABLE_ENTRY.size
        if magic != FOOTER_MAGIC or flags != HAS_CHECKSUMS or table_offset < 0:
            raise CorruptFileError(
                "The file doesn't end in a seek table with checksums"
            )
        table = np.frombuffer(
            file.read_at(n_frames * SEEK_TABLE_ENTRY.size, table_offset), "<u4"
        ).reshape(n_frames, 3)
        self._stored, self.sizes, self._checksums = table.astype(np.int64).T
        self._positions = np.cumsum(self._stored) - self._stored
        if self._stored.sum() + SKIPPABLE_HEADER.size != table_offset:
            raise CorruptFileError("The seek table doesn't add up to the file's size")

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content after validating its size and checksum."""
        content = self._decompress(index)
        if (
            len(content) != self.sizes[index]
            or _checksum(content) != self._checksums[index]
        ):
            raise CorruptFileError(f"Frame {index} doesn't match its checksum")
        return content

    def note(self) -> bytes:
        """Return the metadata written by `FrameWriter.finish`."""
        return self._decompress(len(self.sizes) - 1, skip=SKIPPABLE_HEADER.size)

    def _decompress(self, index: int, skip: int = 0) -> bytes:
        compressed = self._file.read_at(
            self._stored[index] - skip, self._positions[index] + skip
        )
        try:
            return self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {index} can't be decompressed: {error}"
            ) from error


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
