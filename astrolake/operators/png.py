"""Decoding of PNG bytes to 8-bit RGB pixel arrays, used inside Arrow batch functions.

Stored images are PNG whatever their key's extension says. A file decodes only when it
is complete: the signature, every chunk and its CRC, a header, image data that inflates
to exactly the rows the header promises, and valid row filters. Grey images give
r = g = b; an alpha channel is dropped without blending; a palette is expanded; 16-bit
samples keep their high byte. Anything else raises :class:`UndecodableImage`.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel of each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

# Adam7 interlace passes: (x start, y start, x step, y step).
_ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4),
          (1, 0, 2, 2), (0, 1, 1, 2)]


class UndecodableImage(ValueError):
    """The bytes are not a complete, decodable image."""


def _chunks(data: bytes):
    if data[:8] != PNG_SIGNATURE:
        raise UndecodableImage("not a PNG signature")
    pos, n = 8, len(data)
    while True:
        if pos + 8 > n:
            raise UndecodableImage("truncated chunk header")
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > n:
            raise UndecodableImage("truncated chunk")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[end - 4:end])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise UndecodableImage("bad chunk checksum")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end


def _unfilter(raw: np.ndarray, height: int, row_bytes: int, bpp: int) -> np.ndarray:
    """Undo the per-row PNG filters; ``raw`` holds ``height`` rows of 1 + row_bytes."""
    rows = raw.reshape(height, row_bytes + 1)
    kinds = rows[:, 0]
    if kinds.max(initial=0) > 4:
        raise UndecodableImage("bad row filter")
    data = rows[:, 1:].astype(np.int32)
    out = np.zeros((height, row_bytes), dtype=np.int32)
    prev = np.zeros(row_bytes, dtype=np.int32)
    for y in range(height):
        line = data[y]
        k = kinds[y]
        if k == 0:
            cur = line
        elif k == 1:
            cur = np.empty(row_bytes, dtype=np.int32)
            for c in range(bpp):
                cur[c::bpp] = np.cumsum(line[c::bpp]) & 0xFF
        elif k == 2:
            cur = (line + prev) & 0xFF
        elif k == 3:
            cur = _sequential(line.tolist(), prev.tolist(), bpp, average=True)
        else:
            cur = _sequential(line.tolist(), prev.tolist(), bpp, average=False)
        out[y] = cur
        prev = out[y]
    return out.astype(np.uint8)


def _sequential(line: list, prev: list, bpp: int, average: bool) -> np.ndarray:
    cur = [0] * len(line)
    for i, x in enumerate(line):
        a = cur[i - bpp] if i >= bpp else 0
        b = prev[i]
        if average:
            cur[i] = (x + ((a + b) >> 1)) & 0xFF
        else:
            c = prev[i - bpp] if i >= bpp else 0
            p = a + b - c
            pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
            pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
            cur[i] = (x + pred) & 0xFF
    return np.asarray(cur, dtype=np.int32)


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Row bytes to an (h, w, channels) array of 8-bit samples (or palette indices)."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, : width * channels].reshape(h, width, channels)
    if depth == 16:
        return rows[:, : width * channels * 2].reshape(h, width, channels, 2)[..., 0]
    bits = np.unpackbits(rows, axis=1)
    per = bits[:, : width * depth].reshape(h, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    return (per * weights).sum(axis=2, dtype=np.uint16).astype(np.uint8).reshape(h, width, 1)


def decode_png(data: bytes) -> np.ndarray:
    """Decode PNG bytes to an ``(height, width, 3)`` uint8 RGB array."""
    if not data:
        raise UndecodableImage("empty")
    header = None
    palette = None
    idat = []
    ended = False
    for ctype, body in _chunks(bytes(data)):
        if header is None and ctype != b"IHDR":
            raise UndecodableImage("header missing")
        if ctype == b"IHDR":
            if len(body) != 13:
                raise UndecodableImage("bad header")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            ended = True
    if header is None or not idat or not ended:
        raise UndecodableImage("incomplete")
    width, height, depth, ctype, comp, filt, interlace = header
    if (width == 0 or height == 0 or ctype not in _CHANNELS or comp != 0 or filt != 0
            or interlace not in (0, 1) or depth not in (1, 2, 4, 8, 16)):
        raise UndecodableImage("unsupported header")
    channels = _CHANNELS[ctype]
    if ctype == 3 and palette is None:
        raise UndecodableImage("palette missing")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise UndecodableImage("bad image data") from exc
    if not inflater.eof:
        raise UndecodableImage("image data truncated")
    raw = np.frombuffer(raw, dtype=np.uint8)
    bits_pp = depth * channels
    bpp = max(1, bits_pp // 8)

    def pass_rows(w: int, h: int, offset: int):
        rb = (w * bits_pp + 7) // 8
        need = h * (rb + 1)
        if offset + need > raw.size:
            raise UndecodableImage("image data short")
        rows = _unfilter(raw[offset:offset + need], h, rb, bpp)
        return _samples(rows, w, channels, depth), offset + need

    if interlace == 0:
        img, used = pass_rows(width, height, 0)
    else:
        img = np.zeros((height, width, channels), dtype=np.uint8)
        used = 0
        for x0, y0, dx, dy in _ADAM7:
            w = (width - x0 + dx - 1) // dx if width > x0 else 0
            h = (height - y0 + dy - 1) // dy if height > y0 else 0
            if w == 0 or h == 0:
                continue
            sub, used = pass_rows(w, h, used)
            img[y0::dy, x0::dx] = sub
    if ctype == 3:
        idx = img[..., 0]
        if idx.max(initial=0) >= palette.shape[0]:
            raise UndecodableImage("palette index out of range")
        return palette[idx]
    if depth < 8 and ctype == 0:
        img = (img.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    if channels in (1, 2):
        return np.repeat(img[..., :1], 3, axis=2)
    return np.ascontiguousarray(img[..., :3])


def encode_png(rgb: np.ndarray) -> bytes:
    """Encode an ``(h, w, 3)`` uint8 array as an 8-bit RGB PNG (no row filters)."""
    h, w = rgb.shape[:2]
    rows = np.concatenate([np.zeros((h, 1), np.uint8),
                           np.ascontiguousarray(rgb, dtype=np.uint8).reshape(h, w * 3)], axis=1)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return (struct.pack(">I", len(body)) + kind + body
                + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF))

    header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return (PNG_SIGNATURE + chunk(b"IHDR", header)
            + chunk(b"IDAT", zlib.compress(rows.tobytes(), 6)) + chunk(b"IEND", b""))
