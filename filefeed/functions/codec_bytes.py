"""Per-file codec helpers, called on executors inside Arrow-batched UDFs.

Each codec maps to a standard library or PyArrow routine; the snappy containers
wrap PyArrow's raw snappy blocks. Decoding is strict: input that does not decode
completely raises, and the caller routes that file to ``failure``. Decoders take the
most bytes that they may return and stop with an error beyond, so a small file that would
expand without end never fills a worker's memory.
"""

from __future__ import annotations

from collections.abc import Callable

import bz2
import gzip
import lzma
import struct
import zlib

import numpy as np
import pyarrow as pa

SNAPPY_JAVA_MAGIC = b"\x82SNAPPY\x00"
SNAPPY_FRAMED_ID = b"\xff\x06\x00\x00sNaPpY"
FRAME_CHUNK = 65536
CASTAGNOLI = 0x82F63B78
UNLIMITED = 1 << 62


def _crc32c_table() -> list[int]:
    table = []
    for n in range(256):
        c = n
        for _ in range(8):
            c = (c >> 1) ^ CASTAGNOLI if c & 1 else c >> 1
        table.append(c)
    return table


_CRC_TABLE = _crc32c_table()


def _read_column(registers: np.ndarray, column: np.ndarray | int) -> np.ndarray:
    """CRC registers after each has read one more byte."""
    return _CRC_STEPS[(registers ^ column) & 0xFF] ^ (registers >> 8)


def _skip_tables() -> list[list[int]]:
    """For each byte of a register, what it becomes after ``CRC_ROW`` zero bytes."""
    tables = []
    for shift in (0, 8, 16, 24):
        registers = np.arange(256, dtype=np.uint32) << np.uint32(shift)
        for _ in range(CRC_ROW):
            registers = _read_column(registers, 0)
        tables.append(registers.tolist())
    return tables


CRC_ROW = 256
_CRC_STEPS = np.array(_CRC_TABLE, np.uint32)
_CRC_SKIPS = _skip_tables()


def crc32c(data: bytes) -> int:
    """CRC-32C of ``data``, in rows of 256 bytes that numpy reads side by side.

    A register is linear in what it has read: leading zeros leave an empty one unchanged, and
    the starting value equals inverting the first four bytes.
    """
    if len(data) < 4:
        crc = 0xFFFFFFFF
        for b in data:
            crc = _CRC_TABLE[(crc ^ b) & 0xFF] ^ (crc >> 8)
        return crc ^ 0xFFFFFFFF
    padding = -len(data) % CRC_ROW
    rows = np.zeros(padding + len(data), np.uint8)
    rows[padding:] = np.frombuffer(data, np.uint8)
    rows[padding:padding + 4] ^= 0xFF
    columns = np.ascontiguousarray(rows.reshape(-1, CRC_ROW).T).astype(np.uint32)
    registers = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        registers = _read_column(registers, column)
    a, b, c, d = _CRC_SKIPS
    crc = 0
    for register in registers.tolist():
        crc = a[crc & 0xFF] ^ b[crc >> 8 & 0xFF] ^ c[crc >> 16 & 0xFF] ^ d[crc >> 24] ^ register
    return crc ^ 0xFFFFFFFF


def _masked_crc(data: bytes) -> int:
    c = crc32c(data)
    return (((c >> 15) | (c << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def _raw_snappy_length(block: bytes) -> int:
    """Uncompressed length from a raw snappy block's leading varint."""
    n, shift = 0, 0
    for i, b in enumerate(block[:5]):
        n |= (b & 0x7F) << shift
        if not b & 0x80:
            return n
        shift += 7
    raise ValueError("bad snappy length")


def _snappy(data: bytes) -> bytes:
    return pa.compress(data, codec="snappy", asbytes=True)


def _left(most: int, n: int) -> int:
    """How many of ``most`` bytes are left after ``n``; raises if there are fewer."""
    if n > most:
        raise ValueError("output exceeds its limit")
    return most - n


def _unsnappy(block: bytes, most: int) -> bytes:
    n = _raw_snappy_length(block)
    _left(most, n)
    return pa.decompress(block, decompressed_size=n, codec="snappy", asbytes=True)


def _snappy_java(data: bytes) -> bytes:
    out = [SNAPPY_JAVA_MAGIC, struct.pack(">ii", 1, 1)]
    for i in range(0, len(data), 32 * 1024):
        block = _snappy(data[i:i + 32 * 1024])
        out += [struct.pack(">i", len(block)), block]
    return b"".join(out)


def _unsnappy_java(data: bytes, most: int) -> bytes:
    if not data.startswith(SNAPPY_JAVA_MAGIC) or len(data) < 16:
        raise ValueError("not a snappy-java stream")
    pos, out = 16, []
    while pos < len(data):
        if pos + 4 > len(data):
            raise ValueError("truncated snappy-java block header")
        (n,) = struct.unpack(">i", data[pos:pos + 4])
        block = data[pos + 4:pos + 4 + n]
        if len(block) != n:
            raise ValueError("truncated snappy-java block")
        out.append(_unsnappy(block, most))
        most = _left(most, len(out[-1]))
        pos += 4 + n
    return b"".join(out)


def _snappy_framed(data: bytes) -> bytes:
    out = [SNAPPY_FRAMED_ID]
    for i in range(0, max(len(data), 1), FRAME_CHUNK):
        piece = data[i:i + FRAME_CHUNK]
        body = struct.pack("<I", _masked_crc(piece)) + _snappy(piece)
        out += [b"\x00", len(body).to_bytes(3, "little"), body]
    return b"".join(out)


def _unsnappy_framed(data: bytes, most: int) -> bytes:
    if not data.startswith(SNAPPY_FRAMED_ID):
        raise ValueError("not a framed snappy stream")
    pos, out = len(SNAPPY_FRAMED_ID), []
    while pos < len(data):
        if pos + 4 > len(data):
            raise ValueError("truncated frame header")
        kind, n = data[pos], int.from_bytes(data[pos + 1:pos + 4], "little")
        body = data[pos + 4:pos + 4 + n]
        if len(body) != n:
            raise ValueError("truncated frame")
        if kind in (0x00, 0x01):
            piece = _unsnappy(body[4:], most) if kind == 0x00 else body[4:]
            most = _left(most, len(piece))
            if _masked_crc(piece) != struct.unpack("<I", body[:4])[0]:
                raise ValueError("frame checksum mismatch")
            out.append(piece)
        elif kind < 0x80 and kind != 0xFF and kind not in (0xFE,):
            raise ValueError("unskippable frame")
        pos += 4 + n
    return b"".join(out)


def _snappy_hadoop(data: bytes) -> bytes:
    out = []
    for i in range(0, max(len(data), 1), 256 * 1024):
        piece = data[i:i + 256 * 1024]
        block = _snappy(piece)
        out += [struct.pack(">II", len(piece), len(block)), block]
    return b"".join(out)


def _streams(data: bytes, most: int, decoder: Callable, padding: int = 0) -> bytes:
    """Decode streams that follow each other; anything else after a stream raises. Zeros may
    follow in multiples of ``padding`` bytes."""
    out = []
    while data:
        d = decoder()
        out.append(d.decompress(data, most + 1))
        most = _left(most, len(out[-1]))
        if not d.eof:
            raise ValueError("incomplete stream")
        data = d.unused_data
        if padding:
            rest = data.lstrip(b"\0")
            if (len(data) - len(rest)) % padding:
                raise ValueError("trailing data after a stream")
            data = rest
    return b"".join(out)


def _one_stream(data: bytes, most: int, decoder: Callable) -> bytes:
    """Decode a single stream; anything after it raises."""
    d = decoder()
    out = d.decompress(data, most + 1)
    _left(most, len(out))
    if not d.eof or d.unused_data:
        raise ValueError("incomplete stream or trailing data")
    return out


def _lz4_frame(data: bytes) -> bytes:
    return pa.compress(data, codec="lz4", asbytes=True)


def _unlz4_frame(data: bytes, most: int) -> bytes:
    stream = pa.CompressedInputStream(pa.BufferReader(data), "lz4")
    if most == UNLIMITED:
        return stream.read()
    out = []
    while piece := stream.read(1 << 20):
        most = _left(most, len(piece))
        out.append(piece)
    return b"".join(out)


COMPRESSORS = {
    "gzip": lambda d: gzip.compress(d, mtime=0),
    "deflate": zlib.compress,
    "bzip2": bz2.compress,
    "xz-lzma2": lambda d: lzma.compress(d, format=lzma.FORMAT_XZ),
    "lzma": lambda d: lzma.compress(d, format=lzma.FORMAT_ALONE),
    "lz4-framed": _lz4_frame,
    "snappy": _snappy_java,
    "snappy framed": _snappy_framed,
    "snappy-hadoop": _snappy_hadoop,
}

DECOMPRESSORS = {
    "gzip": lambda d, most: _streams(d, most, lambda: zlib.decompressobj(zlib.MAX_WBITS + 16), padding=1),
    "deflate": lambda d, most: _one_stream(d, most, zlib.decompressobj),
    "bzip2": lambda d, most: _streams(d, most, bz2.BZ2Decompressor),
    "xz-lzma2": lambda d, most: _streams(d, most, lambda: lzma.LZMADecompressor(lzma.FORMAT_XZ), padding=4),
    "lzma": lambda d, most: _one_stream(d, most, lambda: lzma.LZMADecompressor(lzma.FORMAT_ALONE)),
    "lz4-framed": _unlz4_frame,
    "snappy": _unsnappy_java,
    "snappy framed": _unsnappy_framed,
}


def compress(codec: str, data: bytes) -> bytes:
    return COMPRESSORS[codec](data)


def decompress(codec: str, data: bytes, max_output: int | None = None) -> bytes:
    """Decode ``data`` completely (concatenated gzip, bzip2 and xz streams included);
    empty or partial input raises, as does output beyond ``max_output`` bytes."""
    if not data:
        raise ValueError("empty input is not a compressed stream")
    return DECOMPRESSORS[codec](data, UNLIMITED if max_output is None else max_output)
