"""Small numpy building blocks for the code that runs inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each integer (the SplitMix64 finaliser, which is one to one)."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` consecutive unsigned symbols."""
    count = max(len(symbols) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for shift in range(n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += symbols[shift : shift + count]
    return splitmix64(hashes)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_positions(lengths: Sequence[int] | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of several consecutive runs, the number of its run and its place in that run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of every run of equal neighbours."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and exclusive end of every maximal run of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_sorted(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value in the ascending array ``known``, or -1 if it is absent."""
    if not len(known):
        return np.full(np.shape(values), -1)
    places = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[places] == values, places, -1)


def compress(values: np.ndarray) -> bytes:
    """Integers as a zstd frame, byte plane by byte plane, so that unused high bytes cost nothing."""
    little_endian = np.ascontiguousarray(values, values.dtype.newbyteorder("<"))
    return zstandard.compress(
        little_endian.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress(frame: bytes, dtype: type) -> np.ndarray:
    """The integers that :func:`compress` was given."""
    little_endian = np.dtype(dtype).newbyteorder("<")
    planes = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(
        little_endian.itemsize, -1
    )
    return np.stack(planes, axis=1).view(little_endian).ravel()


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """An Arrow column of lists with the given lengths, cut from consecutive values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
