"""Stream VByte codec: one to four bytes per uint32, with the lengths in separate control bytes.

A control byte packs four 2-bit codes (length minus one), lowest bits first. See Lemire, Kurz and
Rupp, "Stream VByte: Faster Byte-Oriented Integer Compression" (2018).
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup tables by control byte: value lengths, value bit masks, and which of 16 bytes are stored.
_LENGTHS = ((np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], "<u4")[_LENGTHS]
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    codes = sum((groups > limit).view(np.uint8) for limit in (0xFF, 0xFFFF, 0xFFFFFF))
    control = sum(codes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return control, groups.view(np.uint8)[_STORED_BYTE_MASKS[control]]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values by reading four bytes at each start offset and masking the excess."""
    lengths = _LENGTHS[control].ravel()
    if len(control) != control_size(count) or lengths.sum() != len(data):
        raise ValueError("the control bytes do not fit the data")
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.append(data, np.zeros(4, np.uint8))
    unaligned_view = np.ndarray(len(data), "<u4", padded, strides=1)
    return (unaligned_view[starts] & _MASKS[control].ravel())[:count]
