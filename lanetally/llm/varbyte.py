"""Byte-aligned variable-length integers with separate control bytes.

The layout is Stream VByte (Lemire, Kurz and Rupp, 2018): each value takes one to four bytes,
little-endian, and a control byte holds the widths of four values, two bits each, lowest first.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup table from control byte to a mask of which of its four values' 16 bytes are stored.
_WIDTH_CODES = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3
_STORED_BYTE_MASKS = (np.arange(4) <= _WIDTH_CODES[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control and data bytes, zero-padding to a multiple of four values."""
    padded = np.zeros(count_control_bytes(len(values)) * 4, "<u4")
    padded[: len(values)] = values
    width_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(width_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values, using the mask lookup table to scatter the data bytes."""
    buffer = np.zeros(len(control) * 16, np.uint8)
    buffer[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return buffer.view("<u4")[:count]


def count_control_bytes(count: int) -> int:
    return (count + 3) // 4
