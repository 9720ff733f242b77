"""Each query with reference SQL returns exactly what the SQL states (as a multiset)."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import clearing, jobs
from ledgerlens.reference_sql import reference_statements
from tests.compare import diff
from tests.conftest import data_dir

STATEMENTS = reference_statements()
SCALES = ["sf0.001"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    problem = diff((getattr(jobs, name, None) or getattr(clearing, name))(spark, folder), folder, STATEMENTS[name])
    assert problem is None, problem
