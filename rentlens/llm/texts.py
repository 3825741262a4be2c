"""Convert batches of texts to flat arrays of bytes, code points or words, with per-text bounds."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentlens.llm import ragged

WHITESPACE = b" \t\n\v\f\r"


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    large_strings = texts.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, _ = to_utf8_bytes(texts)
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, ragged.lengths_to_bounds(pc.utf8_length(texts).to_numpy())


@cache
def character_table(test: np.ufunc) -> np.ndarray:
    """Build a lookup table over all code points for a predicate such as ``np.strings.isalpha``."""
    return test(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def is_in(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    lookup_table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII separators, returning the non-empty substrings and per-text bounds."""
    data, bounds = to_utf8_bytes(texts)
    return extract_runs(data, bounds, ~is_in(data, separators))


def extract_runs(
    data: np.ndarray, bounds: np.ndarray, mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's maximal runs of bytes selected by ``mask``, with per-text bounds."""
    after_boundary = np.concatenate([[True], ~mask])
    after_boundary[bounds] = True
    is_run_start = mask & after_boundary[:-1]
    run_bytes = data[mask]
    offsets = np.append(np.flatnonzero(is_run_start[mask]), len(run_bytes))
    runs = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(run_bytes)
    )
    return runs, np.searchsorted(np.flatnonzero(is_run_start), bounds)


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning zero-based codes and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
