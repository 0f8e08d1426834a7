"""Read and write shards of token IDs in the Zstandard seekable format.

============================  =================================================================
data frames                   little-endian IDs; each frame is independent and has one document
index (skippable frame)       checksum, token ID width, and each document's ID and frame count
seek table (skippable frame)  per-frame compressed size, raw size and checksum, then the footer
============================  =================================================================

Any Zstandard tool can decompress a shard to the raw token IDs. Checksums are the low 32 bits of
an XXH64. The index checksum also covers the seek table entries for the data frames.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and the checksum flag of the Zstandard seekable format.
_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE, _FOOTER = "<II", "<IBI"
_SKIPPABLE_SIZE, _FOOTER_SIZE = map(struct.calcsize, (_SKIPPABLE, _FOOTER))
_FRAME_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("has_id", "?"), ("doc_id", "<i8"), ("n_frames", "<u4")])
_READ_BYTES = 4 * 2**20
_VERIFY_BATCH_SIZE = 1024


class CorruptShardError(ValueError):
    """Raised when a shard fails an integrity check."""


@dataclass(frozen=True)
class ShardLayout:
    """Shard storage settings. A shard ends after the document that reaches either shard limit."""

    id_bytes: int = 4
    level: int = 3
    frame_tokens: int = 2**18
    shard_bytes: int = 2**29
    shard_documents: int = 2**19


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE, magic, len(payload)) + payload


def write_shard(
    file: BinaryIO,
    documents: Iterable[tuple[int | None, np.ndarray]],
    layout: ShardLayout,
) -> tuple[int | None, int | None, int, int]:
    """Write documents, which must be sorted by ID, until the shard is full.

    Returns the first and last document IDs, the document count and the token count.
    """
    compress = zstandard.ZstdCompressor(layout.level).compress
    doc_ids = []
    index = []
    frames = []
    n_tokens = 0
    n_bytes = 0
    for doc_id, ids in documents:
        if int(ids.max(initial=0)) >> 8 * layout.id_bytes:
            raise ValueError(
                f"id {ids.max()} does not fit into {layout.id_bytes} bytes"
            )
        starts = range(0, len(ids), layout.frame_tokens)
        for start in starts:
            raw = (
                ids[start : start + starts.step]
                .astype(f"<u{layout.id_bytes}")
                .tobytes()
            )
            compressed_size = file.write(compress(raw))
            frames.append((compressed_size, len(raw), _checksum(raw)))
            n_bytes += compressed_size
        doc_ids.append(doc_id)
        index.append((doc_id is not None, doc_id or 0, len(starts)))
        n_tokens += len(ids)
        if n_bytes >= layout.shard_bytes or len(index) >= layout.shard_documents:
            break
    index_bytes = bytes([layout.id_bytes]) + np.array(index, _DOCUMENT_DTYPE).tobytes()
    checksum = _checksum(
        index_bytes + np.array(frames, _FRAME_DTYPE).tobytes()
    ).to_bytes(4, "little")
    frames.append(
        (
            file.write(_build_skippable_frame(_INDEX_MAGIC, checksum + index_bytes)),
            0,
            _checksum(b""),
        )
    )
    footer = struct.pack(_FOOTER, len(frames), _CHECKSUM_FLAG, _FOOTER_MAGIC)
    file.write(
        _build_skippable_frame(
            _TABLE_MAGIC, np.array(frames, _FRAME_DTYPE).tobytes() + footer
        )
    )
    return doc_ids[0], doc_ids[-1], len(doc_ids), n_tokens


class ShardReader:
    """Random-access reader for an open shard. Only the index and seek table are read up front."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        table_end = file.seek(0, 2) - _FOOTER_SIZE
        n_frames, *signature = struct.unpack(
            _FOOTER, self._read(table_end, table_end + _FOOTER_SIZE)
        )
        if signature != [_CHECKSUM_FLAG, _FOOTER_MAGIC] or not n_frames:
            raise CorruptShardError("the file does not end in a seek table")
        table_start = table_end - n_frames * _FRAME_DTYPE.itemsize
        table = np.frombuffer(self._read(table_start, table_end), _FRAME_DTYPE)
        self._frames = table[:-1]
        index_end = table_start - _SKIPPABLE_SIZE
        index = self._read(
            index_end - int(table["stored"][-1]) + _SKIPPABLE_SIZE, index_end
        )
        if int.from_bytes(index[:4], "little") != _checksum(
            index[4:] + self._frames.tobytes()
        ):
            raise CorruptShardError("the index or the seek table fails its checksum")
        self._id_type = np.dtype(f"<u{index[4]}")
        entries = np.frombuffer(index[5:], _DOCUMENT_DTYPE)
        self._doc_ids = entries["doc_id"][entries["has_id"]]
        self._n_without_id = len(entries) - len(self._doc_ids)
        self._first_frames, self._offsets, self._plain_offsets = (
            np.append(0, sizes.cumsum(dtype=np.int64))
            for sizes in (
                entries["n_frames"],
                self._frames["stored"],
                self._frames["plain"],
            )
        )

    def __len__(self) -> int:
        return len(self._first_frames) - 1

    def _read(self, start: int, end: int) -> bytes:
        if not 0 <= start <= end:
            raise CorruptShardError("the file is shorter than its seek table says")
        self._file.seek(start)
        return self._file.read(end - start)

    def _unpacked(self, first: int, stop: int) -> Iterator[bytes]:
        """Decompress and verify a range of frames, reading a few megabytes at a time."""
        decompressor = zstandard.ZstdDecompressor()
        offsets = self._offsets[first : stop + 1].tolist()
        buffer, buffer_start = b"", 0
        for frame, start, end in zip(range(first, stop), offsets, offsets[1:]):
            if end > buffer_start + len(buffer):
                buffer_start = start
                readahead_end = min(start + _READ_BYTES, offsets[-1])
                buffer = self._read(start, max(end, readahead_end))
            compressed = buffer[start - buffer_start : end - buffer_start]
            _, size, checksum = self._frames[frame].item()
            try:
                raw = zstandard.frame_content_size(
                    compressed
                ) == size and decompressor.decompress(compressed)
            except zstandard.ZstdError as error:
                raise CorruptShardError(f"frame {frame} cannot be unpacked") from error
            if not raw or _checksum(raw) != checksum:
                raise CorruptShardError(f"frame {frame} fails its checksum")
            yield raw

    def places_of(self, doc_id: int) -> range:
        """Return the positions in the shard of the documents with this ID."""
        first, stop = (
            int(self._doc_ids.searchsorted(doc_id, side)) for side in ("left", "right")
        )
        return range(self._n_without_id + first, self._n_without_id + stop)

    def _doc_id(self, position: int) -> int | None:
        id_index = position - self._n_without_id
        return int(self._doc_ids[id_index]) if id_index >= 0 else None

    def _start(self, position: int) -> int:
        return (
            int(self._plain_offsets[self._first_frames[position]])
            // self._id_type.itemsize
        )

    def summary(self) -> tuple[int | None, int | None, int, int]:
        """Return the same summary that ``write_shard`` returned for this shard."""
        return (
            self._doc_id(0),
            self._doc_id(len(self) - 1),
            len(self),
            self._start(len(self)),
        )

    def documents(
        self, positions: range
    ) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield the document ID, token offset and token IDs for each consecutive position."""
        frame_bounds = self._first_frames[positions.start : positions.stop + 1].tolist()
        frames = self._unpacked(frame_bounds[0], frame_bounds[-1])
        for position, first, stop in zip(positions, frame_bounds, frame_bounds[1:]):
            ids = np.frombuffer(b"".join(islice(frames, stop - first)), self._id_type)
            yield self._doc_id(position), self._start(position), ids

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in ``[start, stop)``, reading only the frames that contain them."""
        width = self._id_type.itemsize
        offsets = self._plain_offsets
        if not 0 <= start < stop <= offsets[-1] // width:
            raise IndexError(f"the file has no tokens from {start} to {stop}")
        first = int(offsets.searchsorted(start * width, "right")) - 1
        raw = b"".join(self._unpacked(first, int(offsets.searchsorted(stop * width))))
        byte_offset = start * width - int(offsets[first])
        return np.frombuffer(raw, self._id_type, stop - start, byte_offset)

    def damaged_documents(self) -> Iterator[tuple[int | None, int, int, str]]:
        """Verify all frames and yield each corrupt document's ID, offset, length and error."""
        position = 0
        while position < len(self):
            try:
                for _ in self.documents(
                    range(position, min(position + _VERIFY_BATCH_SIZE, len(self)))
                ):
                    position += 1
            except CorruptShardError as error:
                start, end = self._start(position), self._start(position + 1)
                yield self._doc_id(position), start, end - start, str(error)
                position += 1
