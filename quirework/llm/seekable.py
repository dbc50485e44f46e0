"""Read and write the Zstandard seekable format: independent frames and a trailing seek table.

The seek table is a skippable frame, so any Zstandard tool can decompress the file as one stream.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from quirework.llm.arrays import slice_by_size, lengths_to_offsets
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Magic numbers and record layouts of the seekable format, version 0.1.0.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
HEADER_FORMAT = "<II"  # Skippable magic number, size of the rest of the seek table.
ENTRY_FORMAT = (
    "<III"  # Compressed size, decompressed size, checksum of the decompressed data.
)
FOOTER_FORMAT = "<IBI"  # Frame count, flags, seekable magic number.

BYTES_PER_READ = 4 << 20


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to a stream. Call ``finish`` to write the seek table and complete the file."""

    def __init__(self, stream: pa.NativeFile, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def append(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += struct.pack(
            ENTRY_FORMAT, len(frame), len(content), _checksum(content)
        )

    def finish(self) -> None:
        n_frames = len(self._entries) // struct.calcsize(ENTRY_FORMAT)
        table = self._entries + struct.pack(
            FOOTER_FORMAT, n_frames, CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(HEADER_FORMAT, SKIPPABLE_MAGIC, len(table)) + table
        )


class FrameReader:
    """Reads only the seek table and the requested frames. Raises ``OSError`` on corrupt data."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        header_size, entry_size, footer_size = map(
            struct.calcsize, (HEADER_FORMAT, ENTRY_FORMAT, FOOTER_FORMAT)
        )
        n_frames, *flags_and_magic = struct.unpack(
            FOOTER_FORMAT, self._last_bytes(footer_size)
        )
        if flags_and_magic != [CHECKSUM_FLAG, SEEKABLE_MAGIC]:
            raise OSError("The file does not end in a seek table with checksums")
        table = self._last_bytes(header_size + n_frames * entry_size + footer_size)
        entries = (
            np.frombuffer(table[header_size:-footer_size], "<u4")
            .reshape(n_frames, 3)
            .astype(np.int64)
        )
        compressed_sizes, self.sizes, self._checksums = entries.T
        self._bounds = lengths_to_offsets(compressed_sizes)
        expected = (SKIPPABLE_MAGIC, len(table) - header_size, file.size() - len(table))
        if (*struct.unpack_from(HEADER_FORMAT, table), self._bounds[-1]) != expected:
            raise OSError("The seek table does not describe this file")

    def read(self, frame_indices: np.ndarray) -> Iterator[bytes]:
        """Yield the requested frames decompressed, coalescing reads of adjacent frames."""
        for run in np.split(
            frame_indices, np.flatnonzero(np.diff(frame_indices) != 1) + 1
        ):
            for chunk in slice_by_size(self.sizes[run], BYTES_PER_READ):
                yield from self._read_run(run[chunk.start], run[chunk.stop - 1] + 1)

    def _read_run(self, start_frame: int, stop_frame: int) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        offsets = (
            self._bounds[start_frame : stop_frame + 1] - self._bounds[start_frame]
        ).tolist()
        compressed = memoryview(
            self._file.read_at(offsets[-1], self._bounds[start_frame])
        )
        for frame_index, start, end in zip(
            range(start_frame, stop_frame), offsets, offsets[1:]
        ):
            try:
                content = decompressor.decompress(compressed[start:end])
            except zstandard.ZstdError as error:
                raise OSError(f"Frame {frame_index} cannot be decompressed") from error
            if _checksum(content) != self._checksums[frame_index]:
                raise OSError(f"Frame {frame_index} fails its checksum")
            yield content

    def _last_bytes(self, n_bytes: int) -> bytes:
        if n_bytes > self._file.size():
            raise OSError("The file is too short for its seek table")
        return self._file.read_at(n_bytes, self._file.size() - n_bytes)
