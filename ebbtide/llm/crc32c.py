"""CRC-32C checksums of many records at once, and their masked form in record files."""

from __future__ import annotations

import numpy as np

# The reversed Castagnoli polynomial, and the constant that masked checksums add.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
WIDTH = 64


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(POLYNOMIAL), table >> 1)
    return table.astype(np.uint32)


TABLE = _byte_table()


def _after_zeros(count: int) -> np.ndarray:
    """For each byte of a checksum and its value: the checksum after `count` zero bytes."""
    crc = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None]))
    for _ in range(count):
        crc = TABLE[crc & 255] ^ crc >> 8
    return crc


def _pair_tables() -> list[np.ndarray]:
    """For each two bytes of a row: by their value, what they add to the row's checksum."""
    tables, crc = [], np.arange(1 << 16, dtype=np.uint32)
    for _ in range(WIDTH // 2):
        for _ in range(2):
            crc = TABLE[crc & 255] ^ crc >> 8
        tables.append(crc)
    return tables[::-1]


def _shifted(crc: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Checksums after more zero bytes, by a table from `_after_zeros`."""
    return (shift[0][crc & 255] ^ shift[1][crc >> 8 & 255] ^ shift[2][crc >> 16 & 255]
            ^ shift[3][crc >> 24])


SHIFT = _after_zeros(WIDTH)
PAIRS = _pair_tables()


def crc32c(records: list[bytes]) -> np.ndarray:
    """The checksum of each record.

    Records are cut into rows of equal width, all rows are summed up together,
    and the rows of each record are then joined two by two.
    """
    lengths = np.fromiter(map(len, records), np.int64, len(records))
    rows = -(-lengths // WIDTH)
    ends = np.cumsum(rows)
    padded = np.zeros(int(rows.sum()) * WIDTH, np.uint8)
    for record, end, length in zip(records, (ends * WIDTH).tolist(), lengths.tolist(), strict=True):
        padded[end - length : end] = np.frombuffer(record, np.uint8)
        # Starting from all ones equals inverting the first four bytes.
        padded[end - length : min(end, end - length + 4)] ^= 255
    crc = np.zeros(len(padded) // WIDTH, np.uint32)
    columns = np.ascontiguousarray(padded.view("<u2").reshape(-1, WIDTH // 2).T)
    for table, column in zip(PAIRS, columns, strict=True):
        crc ^= table.take(column, mode="wrap")
    shift = SHIFT
    while rows.max(initial=0) > 1:
        # Pairs are counted from a record's end, so its first row may stay alone.
        pairs = (rows + 1) // 2
        back = np.repeat(np.cumsum(pairs), pairs) - 1 - np.arange(pairs.sum())
        right = np.repeat(ends, pairs) - 1 - 2 * back
        left = np.where(right > np.repeat(ends - rows, pairs), crc[right - 1], 0)
        crc = _shifted(left, shift) ^ crc[right]
        rows, ends, shift = pairs, np.cumsum(pairs), _shifted(shift, shift)
    total = np.zeros(len(records), np.uint32)
    total[rows > 0] = crc
    # Shorter records leave a part of the ones unused.
    short = lengths < 4
    total[short] ^= np.uint32(0xFFFFFFFF) >> (8 * lengths[short]).astype(np.uint32)
    return ~total


def masked(crc: np.ndarray) -> np.ndarray:
    """Rotated and shifted by a constant, so that a sum over data with sums stays useful."""
    return (crc >> 15 | crc << 17) + np.uint32(MASK_DELTA)
