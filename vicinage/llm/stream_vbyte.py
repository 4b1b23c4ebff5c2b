"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 1-4 bytes per integer, with separate lengths.

Each control byte holds the lengths of four integers, two bits each, least significant first. A
256-entry lookup table maps it to a mask of which of the group's 16 little-endian bytes are stored,
so neither encoding nor decoding needs a per-integer branch or loop.
"""

from __future__ import annotations

import numpy as np

LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
BYTE_MASKS = (np.arange(4) < LENGTHS[:, :, None]).reshape(256, 16)
GROUPS_PER_BATCH = 1 << 14


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as control bytes and data bytes, zero-padding the last group."""
    control = [np.empty(0, np.uint8)]
    data = [np.empty(0, np.uint8)]
    for start in range(0, len(values), 4 * GROUPS_PER_BATCH):
        batch = values[start : start + 4 * GROUPS_PER_BATCH].astype("<u4")
        batch = np.pad(batch, (0, -len(batch) % 4))
        codes = sum((batch >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
        control.append(
            codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
        )
        data.append(batch.view(np.uint8).take(_stored_byte_indices(control[-1])))
    return np.concatenate(control), np.concatenate(data)


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers."""
    decoded = np.zeros(16 * len(control), np.uint8)
    offset = 0
    for start in range(0, len(control), GROUPS_PER_BATCH):
        byte_indices = _stored_byte_indices(control[start : start + GROUPS_PER_BATCH])
        if offset + len(byte_indices) > len(data):
            raise ValueError("the control bytes call for more data than there is")
        decoded[16 * start :][byte_indices] = data[offset : offset + len(byte_indices)]
        offset += len(byte_indices)
    return decoded.view("<u4")[:count]


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(BYTE_MASKS.take(control, axis=0))
