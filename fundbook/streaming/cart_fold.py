"""The cart state run inside the cart stream's keyed state operator.

Events may arrive in any order, so the state is not the carts' contents but
the events that decide them: each cart's newest clear, each line's newest set
or remove after it, and the additions after that.  Taking in an event keeps
the newest of each, which gives the same state for every order of arrival,
and for repeats.

A call of the operator and the values passed to and from it cost far more than
the work on a cart's few events.  So one state entry holds a group of carts,
numpy folds them together, each task packs its events by group before the
shuffle, and a group's changed carts leave it packed as well.

This module holds only what the Python runners need.  It is pickled by
value with the query, so the runners never import this package; the
constants it takes from the cart operators travel as values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from fundbook.operators.carts import ADD, CLEAR, REMOVE, SET

#: Columns of an event, all bigint and never NULL; a clear has product 0.
EVENT = ("cart_id", "seq", "product_id", "op", "qty")

#: ``version`` grows with every change that is emitted.  ``events`` holds the
#: columns of the events that still matter, and ``seen`` the carts and when
#: each had its last event (only with an idle timeout), as 64-bit integers.
CARTS_STATE = "version bigint, events binary, seen binary"

#: Events that a task packs at once, and that a group takes in at once (at least).
PACK_EVENTS, CHUNK_EVENTS = 1 << 20, 1 << 16

#: What a group emits: the lines of its changed carts (cart, product, quantity)
#: and the carts that became empty, as 64-bit integers.
EMITTED = "version bigint, lines binary, emptied binary"

BEFORE_ALL = np.iinfo(np.int64).min


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(new)


def _newest(seq: np.ndarray, chosen: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per event, the highest seq of the chosen events in its run."""
    top = np.maximum.reduceat(np.where(chosen, seq, BEFORE_ALL), starts)
    return np.repeat(top, np.diff(np.append(starts, len(seq))))


def live_events(events: np.ndarray) -> np.ndarray:
    """The events (one row per column of ``EVENT``) that still matter, each
    once, by cart, product and seq."""
    if not events.size:
        return events
    cart, seq, product, _, _ = events
    events = events[:, np.lexsort((seq, product, cart))]
    events = events[:, _starts(*events[:3])]
    cart, seq, product, op, _ = events
    clear = op == CLEAR
    cleared = _newest(seq, clear, _starts(cart))
    reset = _newest(seq, (op == SET) | (op == REMOVE), _starts(cart, product))
    return events[:, (seq >= cleared) & (clear | (seq >= reset))]


def cart_lines(live: np.ndarray) -> np.ndarray:
    """Contents of the carts (cart, product, quantity) from live events."""
    cart, _, product, op, qty = live[:, (live[3] == ADD) | (live[3] == SET)]
    if not len(cart):
        return np.empty((3, 0), dtype=np.int64)
    starts = _starts(cart, product)
    return np.stack([cart[starts], product[starts], np.add.reduceat(qty, starts)])


def changed_carts(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Carts with a line that only one of two contents has."""
    both = np.hstack([before, after])
    both = both[:, np.lexsort(both)]
    starts = _starts(*both)
    alone = np.diff(np.append(starts, both.shape[1])) == 1
    return np.unique(both[0, starts[alone]])


def pack_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows (cart_group and the columns of ``EVENT``) into one row per
    group, with all its events as 64-bit integers."""

    def packed(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = np.stack([column.to_numpy() for column in pa.Table.from_batches(rows).columns])
        columns = columns.take(np.argsort(columns[0], kind="stable"), axis=1)
        starts = _starts(columns[0])
        events = [part.tobytes() for part in np.split(columns[1:], starts[1:], axis=1)]
        return pa.RecordBatch.from_arrays([pa.array(columns[0, starts], pa.int32()), pa.array(events, pa.binary())], ["cart_group", "events"])

    waiting, count = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            count += batch.num_rows
        if count >= PACK_EVENTS:
            yield packed(waiting)
            waiting, count = [], 0
    if waiting:
        yield packed(waiting)


def _unpacked(events: bytes, columns: int = len(EVENT)) -> np.ndarray:
    return np.frombuffer(events, dtype=np.int64).reshape(columns, -1)


def unpack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack what groups emit into one row per cart line, and one without a
    product for each cart that became empty."""
    for batch in batches:
        for version, lines, emptied in zip(*(column.to_pylist() for column in batch.columns)):
            carts, products, quantities = _unpacked(lines, 3)
            none = pa.nulls(len(emptied) // 8, pa.int64())
            columns = {
                "cart_id": pa.array(np.append(carts, _unpacked(emptied, 1))),
                "version": pa.array(np.full(len(carts) + len(none), version)),
                "product_id": pa.concat_arrays([pa.array(products), none]),
                "quantity": pa.concat_arrays([pa.array(quantities), none]),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _take(live: np.ndarray, packs: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Live events after taking in new ones, and the carts of the new ones.
    They are taken in when they are as many as the live ones, so that a busy
    cart's events are not sorted again for every few new ones."""
    waiting, count, carts = [], 0, np.empty(0, dtype=np.int64)

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new = np.hstack(waiting)
        return live_events(np.hstack([live, new])), np.union1d(carts, new[0])

    for pack in packs:
        waiting.append(pack)
        count += pack.shape[1]
        if count >= max(CHUNK_EVENTS, live.shape[1]):
            live, carts = merged()
            waiting, count = [], 0
    return merged() if waiting else (live, carts)


class CartFold(StatefulProcessor):
    """Keeps groups of carts.  When the contents of a cart change, the whole
    cart is emitted (all its lines, or one line without a product when it
    became empty).  With an idle timeout, a processing-time timer per group
    drops its carts that saw no events for that long and emits them as empty.
    """

    def __init__(self, timeout_ms: int | None = None):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.carts = handle.getValueState("carts", CARTS_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        yield from self._fold((_unpacked(row.events) for row in rows), timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._fold(iter(()), timerValues)

    def close(self) -> None:
        pass

    def _fold(self, packs: Iterator[np.ndarray], times: TimerValues) -> Iterator[Row]:
        version, events, seen = self.carts.get() or (0, b"", b"")
        live = _unpacked(events)
        before = cart_lines(live)
        live, carts = _take(live, packs)
        if self.timeout_ms:
            active = self._active(_unpacked(seen, 2), carts, times.getCurrentProcessingTimeInMs())
            live, seen = live[:, np.isin(live[0], active[0])], active.tobytes()
        after = cart_lines(live)
        changed = changed_carts(before, after)
        version += bool(len(changed))
        self.carts.update((version, live.tobytes(), seen))
        if len(changed):
            lines, emptied = after[:, np.isin(after[0], changed)], np.setdiff1d(changed, after[0])
            yield Row(version=version, lines=lines.tobytes(), emptied=emptied.tobytes())

    def _active(self, seen: np.ndarray, carts: np.ndarray, now: int) -> np.ndarray:
        """Carts that are not idle, with the time of their last event; sets
        the timer for the first of them to become idle."""
        seen = np.hstack([seen[:, ~np.isin(seen[0], carts)], np.stack([carts, np.full_like(carts, now)])])
        seen = seen[:, seen[1] + self.timeout_ms > now]
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if seen.size:
            self.handle.registerTimer(int(seen[1].min()) + self.timeout_ms)
        return seen
