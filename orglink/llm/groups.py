"""Groups of rows in sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], by: str) -> Iterator[pa.Table]:
    """Join sorted batches so that rows equal in ``by`` are never parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[by].to_numpy(zero_copy_only=False)
        if held and values[0] == values[-1] == held[-1][by][-1].as_py():
            held.append(batch)
            continue
        cut = int(np.searchsorted(values, values[-1]))
        if held and values[0] != held[-1][by][-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def groups_of(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """First row of each run of equal values, and the row after its last."""
    edges = np.flatnonzero(np.r_[True, values[1:] != values[:-1], True])
    return zip(edges[:-1], edges[1:])
