"""CRC-32 of many spans of a byte buffer at once."""

from __future__ import annotations

import zlib

import numpy as np

# Longest run of bytes hashed in one step; longer spans are folded from such blocks.
BLOCK = 64


def _zeros(lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of as many zero bytes as each of ``lengths`` says."""
    distinct, at = np.unique(lengths, return_inverse=True)
    return np.array([zlib.crc32(bytes(n)) for n in distinct.tolist()], np.uint32)[at]


def _contributions() -> np.ndarray:
    """``table[d, b]``: what byte ``b`` adds to a checksum when ``d`` bytes follow it."""
    rows = [[zlib.crc32(bytes([b]) + bytes(d)) ^ zlib.crc32(bytes(d + 1)) for b in range(256)] for d in range(BLOCK)]
    return np.array(rows, np.uint32)


TABLE = _contributions()
SHORT_ZEROS = _zeros(np.arange(BLOCK + 1))


def _advance(state: np.ndarray) -> np.ndarray:
    """Checksums of earlier bytes as they stand ``BLOCK`` bytes later: a state acts like four bytes in front."""
    return (TABLE[BLOCK - 1, state & 255] ^ TABLE[BLOCK - 2, (state >> 8) & 255]
            ^ TABLE[BLOCK - 3, (state >> 16) & 255] ^ TABLE[BLOCK - 4, state >> 24])


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of ``data[start:end]`` for each pair of ``starts`` and ``ends``; spans may overlap, none is empty.

    A checksum is linear in its bytes: each adds a value that depends only on
    itself and its distance from the end, looked up in a table, and the length
    adds a constant. So all spans are read at once and their values joined by
    exclusive or. Spans of more than a block are cut into blocks from their end,
    and the blocks' checksums are folded from front to back.
    """
    if not len(starts):
        return np.zeros(0, np.uint32)
    lengths = ends - starts
    blocks = -(-lengths // BLOCK)
    first_block = np.cumsum(blocks) - blocks
    if blocks.max() == 1:
        block_starts, block_ends = starts, ends
    else:
        span = np.repeat(np.arange(len(starts)), blocks)
        later = (first_block + blocks)[span] - 1 - np.arange(len(span))
        block_ends = ends[span] - later * BLOCK
        block_starts = np.maximum(block_ends - BLOCK, starts[span])
    sizes = block_ends - block_starts
    first = np.cumsum(sizes) - sizes
    at = np.arange(first[-1] + sizes[-1]) + np.repeat(block_starts - first, sizes)
    values = TABLE[np.repeat(block_ends - 1, sizes) - at, data[at]]
    found = np.bitwise_xor.reduceat(values, first)
    state = found[first_block]
    longer, nth = np.flatnonzero(blocks > 1), 1
    while len(longer):
        state[longer] = _advance(state[longer]) ^ found[first_block[longer] + nth]
        nth += 1
        longer = longer[blocks[longer] > nth]
    constants = SHORT_ZEROS[lengths] if lengths.max() <= BLOCK else _zeros(lengths)
    return state ^ constants
