"""Collapsing repeated deliveries.

Inputs can hold rows delivered twice; rows sharing a key are identical copies.  Every
dedup here is an aggregate with a map-side partial step, so copies are collapsed
inside each task before anything is shuffled: a group of copies holding a large share
of a table costs one partial row per task, never one overloaded task.  No dedup
repartitions by a business key first, because a hot order or customer would then
land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order.  Copies are whole-row equal, so this is a distinct over the
    row: a hash aggregate keyed on all columns (``dropDuplicates`` on the id would
    carry string columns in ``first()`` buffers and fall back to a sort aggregate)."""
    return orders.distinct()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``order_item_id``.  Line columns are numeric, so keeping the first
    copy per id stays a hash aggregate; the shuffle is keyed on the (unique) line id,
    so it cannot be skewed by a large order."""
    return lines.dropDuplicates(["order_item_id"])
