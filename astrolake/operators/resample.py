"""Separable image resampling and the perceptual hash, in NumPy.

Resizing follows the usual convolution scheme for image libraries: each output pixel is
a normalised weighted sum of the input pixels under a filter kernel centred on it,
stretched by the scale factor when shrinking. The horizontal pass runs first and each
pass rounds to 8 bits, as 8-bit image libraries do.
"""

from __future__ import annotations

import math

import numpy as np

# ITU-R 601 luma weights used to convert RGB to grey, in 16-bit fixed point:
# 0.299, 0.587 and 0.114 scaled by 65536.
LUMA_FIXED = (19595, 38470, 7471)

# Side of the grey image the perceptual hash is computed from, and of its kept block.
HASH_SIZE = 32
HASH_BLOCK = 8


def _bicubic(x: np.ndarray) -> np.ndarray:
    a = -0.5
    x = np.abs(x)
    near = ((a + 2.0) * x - (a + 3.0)) * x * x + 1.0
    far = (((x - 5.0) * x + 8.0) * x - 4.0) * a
    return np.where(x < 1.0, near, np.where(x < 2.0, far, 0.0))


def _sinc(x: np.ndarray) -> np.ndarray:
    return np.sinc(x)


def _lanczos(x: np.ndarray) -> np.ndarray:
    return np.where((x >= -3.0) & (x < 3.0), _sinc(x) * _sinc(x / 3.0), 0.0)


def _bilinear(x: np.ndarray) -> np.ndarray:
    x = np.abs(x)
    return np.where(x < 1.0, 1.0 - x, 0.0)


FILTERS = {"bicubic": (_bicubic, 2.0), "lanczos": (_lanczos, 3.0), "bilinear": (_bilinear, 1.0)}

_WEIGHTS_CACHE: dict = {}
# Bytes of weight matrices that a Python worker keeps.
WEIGHTS_CACHE_BYTES = 64 << 20


def weights(in_size: int, out_size: int, kind: str) -> np.ndarray:
    """An ``(out_size, in_size)`` matrix of normalised filter weights."""
    key = (in_size, out_size, kind)
    cached = _WEIGHTS_CACHE.get(key)
    if cached is not None:
        return cached
    kernel, support = FILTERS[kind]
    scale = in_size / out_size
    stretch = max(scale, 1.0)
    reach = support * stretch
    w = np.zeros((out_size, in_size), dtype=np.float64)
    for i in range(out_size):
        center = (i + 0.5) * scale
        lo = max(int(center - reach + 0.5), 0)
        hi = min(int(center + reach + 0.5), in_size)
        xs = np.arange(lo, hi, dtype=np.float64)
        k = kernel((xs - center + 0.5) / stretch)
        total = k.sum()
        if total != 0.0:
            k = k / total
        w[i, lo:hi] = k
    if sum(m.nbytes for m in _WEIGHTS_CACHE.values()) + w.nbytes <= WEIGHTS_CACHE_BYTES:
        _WEIGHTS_CACHE[key] = w
    return w


def _round8(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(x + 0.5), 0, 255)


def resize(img: np.ndarray, width: int, height: int, kind: str = "bicubic") -> np.ndarray:
    """Resize an ``(h, w)`` or ``(h, w, c)`` uint8 image to ``(height, width)``."""
    h, w = img.shape[:2]
    out = img.astype(np.float64)
    if w != width:
        wx = weights(w, width, kind)
        out = _round8(np.tensordot(out, wx, axes=([1], [1])).swapaxes(1, -1)
                      if out.ndim == 3 else out @ wx.T)
    if h != height:
        wy = weights(h, height, kind)
        out = _round8(np.tensordot(wy, out, axes=([1], [0])))
    return out.astype(np.uint8)


def to_grey(rgb: np.ndarray) -> np.ndarray:
    """RGB to 8-bit grey with the fixed-point luma weights, rounded half up."""
    r, g, b = (rgb[..., i].astype(np.int64) for i in range(3))
    return ((r * LUMA_FIXED[0] + g * LUMA_FIXED[1] + b * LUMA_FIXED[2] + 0x8000) >> 16
            ).astype(np.uint8)


def _dct_matrix(n: int) -> np.ndarray:
    k = np.arange(n)[:, None]
    x = np.arange(n)[None, :]
    return 2.0 * np.cos(math.pi * k * (2 * x + 1) / (2 * n))


_DCT = _dct_matrix(HASH_SIZE)


def perceptual_hash(rgb: np.ndarray) -> str:
    """The 64-bit DCT perceptual hash as 16 lower-case hex digits.

    Grey image resized to 32x32 with a Lanczos kernel, unnormalised 2-D DCT-II, the
    top-left 8x8 block (DC term included), one bit per coefficient strictly above the
    block's median, bits row by row, most significant first.
    """
    grey = resize(to_grey(rgb), HASH_SIZE, HASH_SIZE, "lanczos").astype(np.float64)
    coeffs = (_DCT @ grey @ _DCT.T)[:HASH_BLOCK, :HASH_BLOCK]
    bits = (coeffs > np.median(coeffs)).flatten()
    value = 0
    for bit in bits:
        value = (value << 1) | int(bit)
    return f"{value:016x}"
