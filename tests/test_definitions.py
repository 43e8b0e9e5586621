"""Test that tables and queries return exactly the same rows as their SQL definitions."""

import pytest

from shelflift import definitions
from shelflift.plans.catalog import TABLE_LAYERS
from shelflift.queries import QUERIES
from tests.compare import ExpectedResults, assert_same_rows

DEFINED_TABLES = sorted(TABLE_LAYERS.keys() & definitions.names())
# Taxonomy change propagation needs a separate build, so it is covered in ``test_governance``.
DEFINED_QUERIES = sorted((QUERIES.keys() & definitions.names()) - {*TABLE_LAYERS})


def test_definition_runs_as_single_statement(awkward_dir):
    actual = ExpectedResults(awkward_dir).query(
        definitions.statement("lift_by_confidence")
    )
    assert_same_rows(actual, ExpectedResults(awkward_dir)["lift_by_confidence"])
