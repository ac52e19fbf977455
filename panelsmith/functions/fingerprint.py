"""FarmHash Fingerprint64 (farmhashna) as a vectorised Arrow UDF.

Spark ships ``hash`` (Murmur3) and ``xxhash64``, but the seeded measures are
defined on the FarmHash fingerprint, so that the same id gives the same value
on any machine. The hash runs on Arrow batches: the string buffers are read
straight into NumPy ``uint64`` arithmetic (no Python object per row), where
multiplication wraps modulo 2**64 as the algorithm requires (64-bit column
arithmetic in Spark raises on overflow under ANSI mode).

Strings are hashed in groups of equal byte length, so every read of the
algorithm is a column slice of a byte block. Inputs of up to 64 bytes, which
covers every decimal id with any salt, take this vectorised path; longer ones
use the scalar loop of the same algorithm.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so that executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The three multiplier constants of farmhashna.
K0 = 0xC3A5C85C97CB3127
K1 = 0xB492B66FBE98F273
K2 = 0x9AE16A3B2F90404F

_MASK = (1 << 64) - 1
_U = np.uint64


def _rot(v, s: int):
    return (v >> _U(s)) | (v << _U(64 - s))


def _shift_mix(v):
    return v ^ (v >> _U(47))


def _len16(u, v, mul):
    a = (u ^ v) * mul
    a ^= a >> _U(47)
    b = (v ^ a) * mul
    b ^= b >> _U(47)
    return b * mul


def _word(block: np.ndarray, at: int, width: int = 8) -> np.ndarray:
    """Little-endian unsigned reads of ``width`` bytes at byte ``at`` of every
    row of an (m, n) byte block."""
    dtype = "<u8" if width == 8 else "<u4"
    return np.ascontiguousarray(block[:, at : at + width]).view(dtype).ravel().astype(np.uint64)


def _hash_length(block: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of m strings of the same byte length n <= 64, given as an
    (m, n) byte block. With n fixed every read is at a constant offset."""
    m = block.shape[0]
    k0, k1, k2 = _U(K0), _U(K1), _U(K2)
    mul = k2 + _U(2 * n)
    with np.errstate(over="ignore"):
        if n == 0:
            return np.full(m, k2, dtype=np.uint64)
        if n < 4:
            a = block[:, 0].astype(np.uint64)
            b = block[:, n >> 1].astype(np.uint64)
            c = block[:, n - 1].astype(np.uint64)
            y = a + (b << _U(8))
            z = _U(n) + (c << _U(2))
            return _shift_mix(y * k2 ^ z * k0) * k2
        if n < 8:
            a = _word(block, 0, 4)
            return _len16(_U(n) + (a << _U(3)), _word(block, n - 4, 4), mul)
        if n <= 16:
            a = _word(block, 0) + k2
            b = _word(block, n - 8)
            c = _rot(b, 37) * mul + a
            d = (_rot(a, 25) + b) * mul
            return _len16(c, d, mul)
        if n <= 32:
            a = _word(block, 0) * k1
            b = _word(block, 8)
            c = _word(block, n - 8) * mul
            d = _word(block, n - 16) * k2
            return _len16(_rot(a + b, 43) + _rot(c, 30) + d, a + _rot(b + k2, 18) + c, mul)
        a = _word(block, 0) * k2
        b = _word(block, 8)
        c = _word(block, n - 8) * mul
        d = _word(block, n - 16) * k2
        y = _rot(a + b, 43) + _rot(c, 30) + d
        z = _len16(y, a + _rot(b + k2, 18) + c, mul)
        e = _word(block, 16) * mul
        f = _word(block, 24)
        g = (y + _word(block, n - 32)) * mul
        h = (z + _word(block, n - 24)) * mul
        return _len16(_rot(e + f, 43) + _rot(g, 30) + h, e + _rot(f + a, 18) + g, mul)


# Scalar version of the algorithm for inputs over 64 bytes, on Python ints.


def _srot(v: int, s: int) -> int:
    return ((v >> s) | (v << (64 - s))) & _MASK


def _slen16(u: int, v: int, mul: int) -> int:
    a = ((u ^ v) * mul) & _MASK
    a ^= a >> 47
    b = ((v ^ a) * mul) & _MASK
    b ^= b >> 47
    return (b * mul) & _MASK


def _sfetch(s: bytes, i: int) -> int:
    return int.from_bytes(s[i : i + 8], "little")


def _weak32(s: bytes, i: int, a: int, b: int) -> tuple[int, int]:
    w, x, y, z = (_sfetch(s, i + 8 * j) for j in range(4))
    a = (a + w) & _MASK
    b = _srot((b + a + z) & _MASK, 21)
    c = a
    a = (a + x + y) & _MASK
    b = (b + _srot(a, 44)) & _MASK
    return (a + z) & _MASK, (b + c) & _MASK


def _hash_long(s: bytes) -> int:
    n = len(s)
    seed = 81
    x = seed
    y = (seed * K1 + 113) & _MASK
    z = ((((y * K2 + 113) & _MASK) ^ (((y * K2 + 113) & _MASK) >> 47)) * K2) & _MASK
    v = (0, 0)
    w = (0, 0)
    x = (x * K2 + _sfetch(s, 0)) & _MASK
    end = ((n - 1) // 64) * 64
    last64 = end + ((n - 1) & 63) - 63
    i = 0
    while True:
        x = (_srot((x + y + v[0] + _sfetch(s, i + 8)) & _MASK, 37) * K1) & _MASK
        y = (_srot((y + v[1] + _sfetch(s, i + 48)) & _MASK, 42) * K1) & _MASK
        x ^= w[1]
        y = (y + v[0] + _sfetch(s, i + 40)) & _MASK
        z = (_srot((z + w[0]) & _MASK, 33) * K1) & _MASK
        v = _weak32(s, i, (v[1] * K1) & _MASK, (x + w[0]) & _MASK)
        w = _weak32(s, i + 32, (z + w[1]) & _MASK, (y + _sfetch(s, i + 16)) & _MASK)
        z, x = x, z
        i += 64
        if i == end:
            break
    mul = (K1 + ((z & 0xFF) << 1)) & _MASK
    i = last64
    w0 = (w[0] + ((n - 1) & 63)) & _MASK
    v0 = (v[0] + w0) & _MASK
    w0 = (w0 + v0) & _MASK
    v = (v0, v[1])
    w = (w0, w[1])
    x = (_srot((x + y + v[0] + _sfetch(s, i + 8)) & _MASK, 37) * mul) & _MASK
    y = (_srot((y + v[1] + _sfetch(s, i + 48)) & _MASK, 42) * mul) & _MASK
    x ^= (w[1] * 9) & _MASK
    y = (y + v[0] * 9 + _sfetch(s, i + 40)) & _MASK
    z = (_srot((z + w[0]) & _MASK, 33) * mul) & _MASK
    v = _weak32(s, i, (v[1] * mul) & _MASK, (x + w[0]) & _MASK)
    w = _weak32(s, i + 32, (z + w[1]) & _MASK, (y + _sfetch(s, i + 16)) & _MASK)
    z, x = x, z
    sm = y ^ (y >> 47)
    return _slen16(
        (_slen16(v[0], w[0], mul) + sm * K0 + z) & _MASK,
        (_slen16(v[1], w[1], mul) + x) & _MASK,
        mul,
    )


def _fingerprint_buffers(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Fingerprints of the strings ``data[offsets[i]:offsets[i+1]]``, hashed
    in groups of equal byte length."""
    starts = offsets[:-1]
    lengths = offsets[1:] - starts
    out = np.zeros(len(lengths), dtype=np.uint64)
    for n in np.unique(lengths):
        n = int(n)
        idx = np.flatnonzero(lengths == n)
        if n > 64:
            for k in idx:
                out[k] = _U(_hash_long(data[starts[k] : starts[k] + n].tobytes()))
            continue
        block = data[starts[idx][:, None] + np.arange(n)[None, :]]
        out[idx] = _hash_length(block, n)
    return out.view(np.int64)


def fingerprint_bytes(items: list[bytes]) -> np.ndarray:
    """Signed 64-bit fingerprints of a list of byte strings."""
    lengths = np.fromiter((len(b) for b in items), dtype=np.int64, count=len(items))
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    data = np.frombuffer(b"".join(items), dtype=np.uint8)
    return _fingerprint_buffers(data, offsets)


def fingerprint_arrow(values: pa.Array) -> pa.Array:
    """Fingerprints of the UTF-8 bytes of each string of an Arrow array, read
    straight from its offset and data buffers; NULL stays NULL."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if pa.types.is_string(values.type):
        values = values.cast(pa.large_string())
    n = len(values)
    if n == 0:
        return pa.array([], type=pa.int64())
    _, offset_buf, data_buf = values.buffers()
    offsets = np.frombuffer(offset_buf, dtype=np.int64)[values.offset : values.offset + n + 1]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    hashes = _fingerprint_buffers(data, offsets)
    nulls = values.is_null().to_numpy(zero_copy_only=False) if values.null_count else None
    return pa.array(hashes, type=pa.int64(), mask=nulls)


def fingerprint_strings(values: pd.Series) -> pd.Series:
    """Fingerprints of the UTF-8 bytes of each string; NULL stays NULL."""
    hashes = fingerprint_arrow(pa.array(values, type=pa.large_string(), from_pandas=True))
    result = pd.array(hashes.fill_null(0).to_numpy(), dtype="Int64")
    result[values.isna().to_numpy()] = pd.NA
    return pd.Series(result, index=values.index)


@F.arrow_udf(T.LongType())
def _fingerprint64_udf(values: pa.Array) -> pa.Array:
    return fingerprint_arrow(values)


def fingerprint64(col: Column) -> Column:
    """Signed 64-bit FarmHash Fingerprint64 of a string column's UTF-8 bytes."""
    return _fingerprint64_udf(col)
