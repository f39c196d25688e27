"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 256 values as deltas from the block minimum, in this little-endian layout:

    header      minimum (4 bytes), bit width, number of exceptions, bytes per exception (1 byte each)
    body        the low ``width`` bits of every delta
    exceptions  for each delta that needs more bits: its position (1 byte), then its high bits
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.tasks import lengths_to_offsets, positions_in_runs

BLOCK = 256

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def pack(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode values and return the byte buffer and block offsets. The final block is padded with the last value.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas.
    """
    blocks = np.pad(values.astype("<u4"), (0, -len(values) % BLOCK), "edge").reshape(
        -1, BLOCK
    )
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    rank = max(int(np.ceil(BLOCK * percentile / 100)) - 1, 0)
    headers["width"] = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])
    high_bits = blocks >> headers["width"].astype(np.uint32)[:, None]
    block_ids, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK)
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    offsets = lengths_to_offsets(
        _body_end(headers) + headers["exceptions"] * _exception_bytes(headers)
    )
    buffer = np.zeros(offsets[-1], np.uint8)
    offsets = offsets[:-1]
    _sliding_windows(buffer, _HEADER.itemsize)[offsets] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for width in _widths_in_use(headers):
        has_width = headers["width"] == width
        bits = np.unpackbits(
            blocks[has_width].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :width]
        bodies = np.packbits(bits, bitorder="little").reshape(-1, width * BLOCK // 8)
        _sliding_windows(buffer, bodies.shape[1])[
            offsets[has_width] + _HEADER.itemsize
        ] = bodies
    _, addresses = _exception_addresses(headers, offsets)
    buffer[addresses] = positions
    for byte in range(headers["high_bytes"].max()):
        has_byte = headers["high_bytes"][block_ids] > byte
        buffer[addresses[has_byte] + 1 + byte] = (
            high_bits[block_ids[has_byte], positions[has_byte]] >> 8 * byte
        ) & 0xFF
    return buffer, offsets


def unpack(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks starting at the given byte offsets."""
    headers = _sliding_windows(buffer, _HEADER.itemsize)[offsets].view(_HEADER).ravel()
    blocks = np.zeros((len(offsets), BLOCK), "<u4")
    for width in _widths_in_use(headers):
        has_width = headers["width"] == width
        bodies = _sliding_windows(buffer, width * BLOCK // 8)[
            offsets[has_width] + _HEADER.itemsize
        ]
        bits = np.zeros((len(bodies) * BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(bodies, bitorder="little").reshape(-1, width)
        blocks[has_width] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK)
        )
    block_ids, addresses = _exception_addresses(headers, offsets)
    high_bits = np.zeros(len(block_ids), np.uint32)
    for byte in range(headers["high_bytes"].max()):
        has_byte = headers["high_bytes"][block_ids] > byte
        high_bits[has_byte] |= (
            buffer[addresses[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_ids, buffer[addresses]] |= high_bits << headers["width"][block_ids]
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _exception_addresses(
    headers: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception."""
    block_ids = np.repeat(np.arange(len(headers)), headers["exceptions"])
    body_ends = offsets + _body_end(headers)
    return (
        block_ids,
        body_ends[block_ids]
        + positions_in_runs(headers["exceptions"])
        * _exception_bytes(headers)[block_ids],
    )


def _body_end(headers: np.ndarray) -> np.ndarray:
    return _HEADER.itemsize + headers["width"].astype(np.int64) * (BLOCK // 8)


def _exception_bytes(headers: np.ndarray) -> np.ndarray:
    return 1 + headers["high_bytes"].astype(np.int64)


def _widths_in_use(headers: np.ndarray) -> list[int]:
    return [width for width in np.unique(headers["width"]).tolist() if width]


def _sliding_windows(buffer: np.ndarray, length: int) -> np.ndarray:
    """Return a view in which row ``i`` is the ``length`` bytes starting at offset ``i``."""
    return sliding_window_view(buffer, length, writeable=buffer.flags.writeable)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
