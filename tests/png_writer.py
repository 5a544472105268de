"""A small PNG writer for building test images (any row filter, optional palette)."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(
        ">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _filter_row(row: bytes, prev: bytes, kind: int, bpp: int) -> bytes:
    out = bytearray(len(row))
    for i, x in enumerate(row):
        a = row[i - bpp] if i >= bpp else 0
        b = prev[i]
        c = prev[i - bpp] if i >= bpp else 0
        if kind == 0:
            pred = 0
        elif kind == 1:
            pred = a
        elif kind == 2:
            pred = b
        elif kind == 3:
            pred = (a + b) >> 1
        else:
            p = a + b - c
            pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
            pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
        out[i] = (x - pred) & 0xFF
    return bytes([kind]) + bytes(out)


def encode_png(pixels: np.ndarray, color_type: int, filters=(0,), palette=None) -> bytes:
    """``pixels``: (h, w, channels) uint8 samples (indices for a palette image)."""
    h, w = pixels.shape[:2]
    channels = pixels.shape[2] if pixels.ndim == 3 else 1
    raw = pixels.reshape(h, w * channels).astype(np.uint8)
    prev = bytes(w * channels)
    body = b""
    for y in range(h):
        row = raw[y].tobytes()
        body += _filter_row(row, prev, filters[y % len(filters)], channels)
        prev = row
    out = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0))
    if palette is not None:
        out += _chunk(b"PLTE", np.asarray(palette, np.uint8).tobytes())
    out += _chunk(b"IDAT", zlib.compress(body)) + _chunk(b"IEND", b"")
    return out


# Adam7 passes: (x start, y start, x step, y step).
ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2),
         (0, 1, 1, 2)]


def encode_png_interlaced(pixels: np.ndarray, color_type: int = 2) -> bytes:
    """An Adam7-interlaced 8-bit PNG, each pass filtered with Paeth."""
    h, w = pixels.shape[:2]
    channels = pixels.shape[2]
    body = b""
    for x0, y0, dx, dy in ADAM7:
        sub = pixels[y0::dy, x0::dx]
        if sub.size == 0:
            continue
        sh, sw = sub.shape[:2]
        raw = sub.reshape(sh, sw * channels)
        prev = bytes(sw * channels)
        for y in range(sh):
            row = raw[y].tobytes()
            body += _filter_row(row, prev, 4, channels)
            prev = row
    out = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 1))
    return out + _chunk(b"IDAT", zlib.compress(body)) + _chunk(b"IEND", b"")
