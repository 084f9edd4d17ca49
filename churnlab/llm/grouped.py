"""Rows of a task in parts of bounded size, and in groups where they are sorted."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows and values (characters of texts, items of lists) that a task works on together.
PART_ROWS = 512
PART_VALUES = 4_000_000


def text_slices(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: at most :data:`PART_ROWS` rows, and
    no more than :data:`PART_VALUES` bytes or items in ``column`` unless one row alone has more."""
    for batch in batches:
        sizes = pc.list_value_length if pa.types.is_list(batch.column(column).type) else pc.binary_length
        filled = np.cumsum(pc.fill_null(sizes(batch.column(column)), 0).to_numpy().astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = filled[start - 1] if start else 0
            fits = int(np.searchsorted(filled, before + PART_VALUES, side="right"))
            stop = min(start + PART_ROWS, max(fits, start + 1))
            yield batch.slice(start, stop - start)
            start = stop


def batches_of(rows: Iterable[tuple], schema: pa.Schema, weigh: int | None = None) -> Iterator[pa.RecordBatch]:
    """Collect ``rows`` into batches that are sent on once they hold
    :data:`PART_ROWS` rows or :data:`PART_VALUES` bytes in field ``weigh``."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 0 if weigh is None else len(row[weigh])
        if len(held) >= PART_ROWS or size >= PART_VALUES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def consecutive_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Split the rows of a sorted partition where ``key`` changes.

    Holds one group at a time, so groups must be of bounded size."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for cut in cuts.tolist():
            yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
            held, start = [], cut
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
