"""Sorted hashes and their counts in little space, for exchange between blocks of texts and ranges of hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_U = np.uint64


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as planes: all lowest bytes, then all second ones, and so on, as far as any is set.

    High bytes are mostly equal, so a shuffle compresses them well.
    """
    values = np.ascontiguousarray(values).view(_U)
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: pa.Scalar) -> np.ndarray:
    data = np.frombuffer(data.as_buffer(), np.uint8)
    planes = data[1:].reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :len(planes)] = planes.T
    return values.view(np.int64)[:, 0]


def pieces(edges, *values) -> list[pa.Array]:
    """Each of ``values`` cut at ``edges``, every piece packed."""
    return [pa.array([packed(v[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary()) for v in values]


def hash_ranges(block: pa.Scalar, hashes: np.ndarray, bits: int, **values: np.ndarray) -> pa.Table:
    """A block's sorted distinct ``hashes`` and their ``values``, a row for each range; hashes go as steps from one to the next."""
    edges = np.searchsorted(hashes, np.arange(1 << bits, dtype=_U) << _U(64 - bits)) if bits else np.zeros(1, np.int64)
    edges = np.append(edges, len(hashes))
    steps = np.diff(hashes, prepend=_U(0))
    steps[edges[:-1][edges[:-1] < edges[1:]]] = 0
    starts = np.append(hashes, _U(0))[edges[:-1]].view(np.int64)
    return pa.table([pa.repeat(block, 1 << bits), pa.array(np.arange(1 << bits)), pa.array(starts),
                     *pieces(edges, steps, *values.values())], ["block", "range", "start", "steps", *values])


def hashes_of(rows: pa.Table) -> list[np.ndarray]:
    """The hashes of each row of ``hash_ranges``."""
    return [_U(start) + np.cumsum(unpacked(steps).view(_U), dtype=_U)
            for start, steps in zip(rows["start"].to_numpy().view(_U), rows["steps"])]
