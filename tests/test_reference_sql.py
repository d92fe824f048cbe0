"""Each query with a reference statement returns exactly what the statement computes in DuckDB.

The ``.sql`` files beside the query modules are named after the query
function they describe.
"""

from __future__ import annotations

from importlib.resources import files

import pytest

from gradewise.plans import panel, reference_sql, uploads, wine
from tests.compare import mismatches

MODULES = (wine, panel, uploads)
NAMES = sorted(p.name[:-4] for p in files("gradewise.plans").iterdir() if p.name.endswith(".sql"))


def _query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def test_every_statement_has_a_query():
    assert len(NAMES) >= 20
    for name in NAMES:
        assert callable(_query(name))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, tables_small, name):
    problems = mismatches(_query(name)(spark, tables_small), reference_sql(name), tables_small)
    assert not problems, problems
