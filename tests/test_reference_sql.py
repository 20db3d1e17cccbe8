"""Every query with reference SQL equals it on the sf0.01 tables and on the tables with odd rows."""

from __future__ import annotations

import os

import pytest

from flightlens.plans import jobs
from flightlens.plans.sql import REFERENCE_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root()), folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), REFERENCE_SQL[name])
