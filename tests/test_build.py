"""Tests for full and per-layer warehouse builds, and rebuilds after a failure or change."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shelflift.plans.catalog import TABLE_LAYERS, sources
from tests.compare import values
from tests.inputs import write_table


def test_tables_are_listed_in_dependency_order():
    build_order = list(TABLE_LAYERS)
    assert len(build_order) == 24
    for position, name in enumerate(build_order):
        assert sources(name).isdisjoint(build_order[position:])
