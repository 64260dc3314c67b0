"""Counting the pairs that lists of numbers form, inside the tasks of a shared-item search."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pairs held in memory before they are counted; more than this are counted in several goes.
CHUNK = 4_000_000


class _Tally:
    """Sorted pair codes with the sum of their weights (or their number, without weights)."""

    def __init__(self, weighted: bool) -> None:
        self.kind = np.float64 if weighted else np.int64
        self.codes, self.sums = np.empty(0, np.int64), np.empty(0, self.kind)
        self.new: list[tuple[np.ndarray, np.ndarray | None]] = []
        self.waiting = 0

    def add(self, codes: np.ndarray, weights: np.ndarray | None) -> None:
        self.new.append((codes, weights))
        self.waiting += len(codes)
        # Counting goes through all known codes, so it waits until as many are new.
        if self.waiting >= max(CHUNK, len(self.codes)):
            self.count()

    def count(self) -> None:
        codes = np.concatenate([self.codes[:0], *(c for c, _ in self.new)])
        if self.kind is np.int64:
            codes, sums = np.unique(codes, return_counts=True)
        else:
            codes, sums = _summed(codes, np.concatenate([self.sums[:0], *(w for _, w in self.new)]))
        if len(self.codes):
            codes, sums = _summed(np.concatenate([self.codes, codes]), np.concatenate([self.sums, sums]))
        self.codes, self.sums, self.new, self.waiting = codes, sums, [], 0


def _summed(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(codes):
        return codes, values
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[first], np.add.reduceat(values[order], first)


def _closest(codes: np.ndarray, sums: np.ndarray, n_items: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each number's pairs only the k with the greatest sums; the smaller partner wins a tie."""
    order = np.lexsort((codes, -sums, codes // n_items))
    a = codes[order] // n_items
    kept = order[np.arange(len(a)) - np.searchsorted(a, a) < k]
    return codes[kept], sums[kept]


def _pairs(
    own: pa.ListArray, others: pa.ListArray, both_ways: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every number of `own` with each smaller one of `others` in the same row, or with each other
    one if `both_ways`: rows, a, b."""
    length = lambda lists: pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    a, b = own.flatten().to_numpy(), others.flatten().to_numpy()
    n_others = length(others)
    row = np.repeat(np.arange(len(own)), length(own))
    n, first = n_others[row], (np.cumsum(n_others) - n_others)[row]
    ends = np.cumsum(n)
    start = 0
    while start < len(a):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK, "right")))
        some = n[start:stop]
        place = np.arange(some.sum()) + np.repeat(first[start:stop] - (np.cumsum(some) - some), some)
        left, right = np.repeat(a[start:stop], some), b[place]
        kept = left != right if both_ways else left > right
        yield np.repeat(row[start:stop], some)[kept], left[kept], right[kept]
        start = stop


def tally(
    n_items: int, weighted: bool, by: str | None, closest: int | None = None
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for `mapInArrow` that counts the pairs of a whole task: (`by`, `_a`, `_b`, n).

    Rows hold the lists `_own` and `_part` of numbers below `n_items`, and with `weighted` the
    `_share` that a pair of the row counts. With `closest`, pairs are counted from both ends, and
    only that many are returned for each `_a`: those that count most."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[object, _Tally] = {}
        for batch in batches:
            values = batch.column(by) if by else None
            for value in values.unique() if by else [None]:
                rows = batch.filter(pc.equal(values, value)) if by else batch
                held = tallies.setdefault(value, _Tally(weighted))
                shares = rows.column("_share").to_numpy() if weighted else None
                for row, a, b in _pairs(rows.column("_own"), rows.column("_part"), closest is not None):
                    held.add(a * n_items + b, shares[row] if weighted else None)
        for value, held in tallies.items():
            held.count()
            all_codes, all_sums = held.codes, held.sums
            if closest is not None:
                all_codes, all_sums = _closest(all_codes, all_sums, n_items, closest)
            for start in range(0, len(all_codes), 100_000):
                codes, sums = all_codes[start : start + 100_000], all_sums[start : start + 100_000]
                found = {"_a": codes // n_items, "_b": codes % n_items, "n": sums}
                apart = {by: pa.repeat(value, len(codes))} if by else {}
                yield pa.RecordBatch.from_pydict(apart | {name: pa.array(x) for name, x in found.items()})

    return run
