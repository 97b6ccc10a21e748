"""Read and write files in the Zstandard seekable format, with one labelled frame per record.

    frame ... frame | skippable frame: the labels, as JSON | skippable frame: the seek table

The seek table lists each frame's compressed size, uncompressed size and checksum. Any Zstandard
tool can decompress a whole file into the concatenated records; ``FrameReader`` provides random
access to individual records.
"""

import json
from struct import calcsize, pack, unpack
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and checksum flag defined by the Zstandard frame and seekable formats.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_FRAME_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class FrameWriter:
    """Writes records sequentially to a stream. Call ``finish`` to make the file readable."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()
        self.labels: list = []
        self.plain_bytes = 0

    def add(self, label: int | str | None, record: bytes) -> None:
        self._write(self._compressor.compress(record), record)
        self.labels.append(label)
        self.plain_bytes += len(record)

    def finish(self) -> None:
        self._write(
            _pack_skippable_frame(
                _SKIPPABLE_FRAME_MAGIC, json.dumps(self.labels).encode()
            ),
            b"",
        )
        footer = pack(
            _FOOTER,
            len(self._table) // calcsize(_ENTRY),
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        )
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_FRAME_MAGIC, self._table + footer)
        )

    def _write(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._table += pack(
            _ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )


class FrameReader:
    """Loads file metadata eagerly and records on demand. Raises ``ValueError`` on corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        table_end = file.size() - calcsize(_FOOTER)
        if table_end < 0:
            raise ValueError("The file has no seek table")
        num_frames, flags, magic = unpack(
            _FOOTER, file.read_at(calcsize(_FOOTER), table_end)
        )
        table_size = num_frames * calcsize(_ENTRY)
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) or table_size > table_end:
            raise ValueError("The file has no seek table")
        table = np.frombuffer(file.read_at(table_size, table_end - table_size), "<u4")
        frame_sizes, uncompressed_sizes, self._checksums = table.reshape(
            -1, 3
        ).T.astype(np.int64)
        self._offsets = [0, *np.cumsum(frame_sizes).tolist()]
        if self._offsets[-1] + calcsize(_HEADER) + table_size != table_end:
            raise ValueError("The seek table does not fit the file")
        self.plain_offsets = np.cumsum(uncompressed_sizes) - uncompressed_sizes
        self.labels = json.loads(self._frame(num_frames - 1)[calcsize(_HEADER) :])

    def record(self, index: int) -> bytes:
        try:
            record = zstandard.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {index} is damaged") from error
        if _checksum(record) != self._checksums[index]:
            raise ValueError(f"Frame {index} is damaged")
        return record

    def _frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        return self._file.read_at(end - start, start)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return pack(_HEADER, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF
