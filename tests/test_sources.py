"""Key ranges that cut a database table for reading side by side."""

from __future__ import annotations

import pytest

from fundbook.sources.tables import key_ranges


@pytest.mark.parametrize("lowest, highest, parts", [(1, 100, 7), (-5, 5, 4), (3, 3, 8), (0, 0, 1), (10, 12, 3)])
def test_every_row_lies_in_one_range(spark, lowest, highest, parts):
    ids = [None, *range(lowest - 2, highest + 3)]
    rows = spark.createDataFrame([(i,) for i in ids], "id long")
    ranges = key_ranges("id", lowest, highest, parts)
    found = [r.id for part in ranges for r in rows.where(part).collect()]
    assert len(ranges) <= parts and sorted(found, key=str) == sorted(ids, key=str)
