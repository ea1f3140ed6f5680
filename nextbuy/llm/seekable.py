"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers for the seek table frame and footer, and the flag for frame checksums.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_TABLE_HEADER_FORMAT = "<II"  # magic, payload size
_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``; no record spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int = 3) -> None:
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._frame = bytearray()
        self._entries = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        table = b"".join(self._entries) + footer
        self._sink.write(
            struct.pack(_TABLE_HEADER_FORMAT, _TABLE_MAGIC, len(table)) + table
        )

    def _end_frame(self) -> None:
        if self._frame:
            frame, self._frame = self._frame, bytearray()
            compressed = self._compressor.compress(frame)
            self._sink.write(compressed)
            self._entries.append(
                struct.pack(
                    _ENTRY_FORMAT, len(compressed), len(frame), _checksum(frame)
                )
            )


class SeekableReader:
    """Reads individual frames using the seek table at the end of the file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = source.size() - footer_size
        footer = (
            source.read_at(footer_size, footer_offset)
            if footer_offset >= 0
            else bytes(footer_size)
        )
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        table_size = n_frames * struct.calcsize(_ENTRY_FORMAT)
        table = source.read_at(table_size, footer_offset - table_size)
        self._entries = list(struct.iter_unpack(_ENTRY_FORMAT, table))
        self._starts = list(
            accumulate((size for size, _, _ in self._entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        compressed_size, size, checksum = self._entries[index]
        frame = zstandard.decompress(
            self._source.read_at(compressed_size, self._starts[index]), size
        )
        if _checksum(frame) != checksum:
            raise ValueError(f"frame {index} does not match its checksum")
        return frame


def _checksum(frame: bytes) -> int:
    return xxhash.xxh64_intdigest(frame) & 0xFFFFFFFF
