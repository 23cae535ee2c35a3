"""Working through texts in blocks inside a Spark task.

Most words of a corpus repeat, so the operators number the distinct words of a
block, work out what they need once for each new word, and look the rest up.
A block holds a bounded amount of text, whatever the length of single rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
# A task forgets its words when it has seen this many different ones.
MAX_WORDS = 400_000


class Numbering(defaultdict):
    """Numbers distinct keys in order of first sight; `new` holds those not yet described."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list = []

    def numbers(self, keys: list) -> np.ndarray:
        known = len(self)
        self.default_factory = count(known).__next__
        found = np.fromiter(map(self.__getitem__, keys), np.int32, len(keys))
        # Keys keep the order in which they were added.
        self.new += reversed([*islice(reversed(self), len(self) - known)])
        return found

    def keep(self, first: int) -> None:
        """Forget all but the `first` keys, among which are most of the frequent ones."""
        kept = [*islice(self, first)]
        self.clear()
        self.update(zip(kept, range(first), strict=False))


def in_blocks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `limit` bytes of `column`, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text, empty for null."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Join the slices of `flat` that begin at `starts` and have the given lengths."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class Slices:
    """A growing list of number sequences, kept end to end in one array."""

    def __init__(self, dtype) -> None:
        self.flat = np.zeros(0, dtype)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def add(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        starts = len(self.flat) + np.cumsum(lengths) - lengths
        self.flat = np.concatenate([self.flat, flat.astype(self.flat.dtype)])
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])

    def replace(self, number: int, values: np.ndarray) -> None:
        self.starts[number], self.lengths[number] = len(self.flat), len(values)
        self.flat = np.concatenate([self.flat, values.astype(self.flat.dtype)])

    def keep(self, first: int) -> None:
        """Forget all but the `first` sequences."""
        flat = self.take(np.arange(first))
        self.lengths = self.lengths[:first]
        self.starts, self.flat = np.cumsum(self.lengths) - self.lengths, flat

    def take(self, numbers: np.ndarray) -> np.ndarray:
        return gather(self.flat, self.starts[numbers], self.lengths[numbers])

    def take_each(self, groups: list[np.ndarray]) -> list[np.ndarray]:
        """What `take` gives for each group of numbers."""
        if not groups:
            return []
        numbers = np.concatenate(groups)
        ends = np.append(0, np.cumsum(self.lengths[numbers]))[np.cumsum([len(g) for g in groups])]
        flat = self.take(numbers)
        return [flat[start:end] for start, end in pairwise([0, *ends.tolist()])]


def in_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield the rows of each group from batches that are sorted by number columns `keys`."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
        values = np.stack([rows.column(k).to_numpy() for k in keys])
        starts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
        edges = [0, *starts.tolist()]
        for start, end in zip(edges, edges[1:], strict=False):
            yield rows.slice(start, end - start)
        # The last group may go on in the next batch.
        held = rows.slice(edges[-1])
    if held is not None and held.num_rows:
        yield held
