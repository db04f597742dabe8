"""Words of whole batches of texts, cut with array operations instead of one text at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def byte_table(pattern: str) -> np.ndarray:
    """For each byte, whether it stands for one of the ASCII characters of ``pattern``."""
    table = np.zeros(256, bool)
    table[list(pattern.encode("ascii"))] = True
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins, with the end last.

    A null is an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def before(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``mask`` of the byte before each one; false where a text begins."""
    shifted = np.zeros(len(mask), bool)
    shifted[1:] = mask[:-1]
    shifted[bounds[:-1][bounds[:-1] < len(mask)]] = False
    return shifted


def word_array(data: np.ndarray, inside: np.ndarray, first: np.ndarray) -> pa.Array:
    """The words that begin at ``first`` and are made of the bytes ``inside`` words."""
    offsets = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
