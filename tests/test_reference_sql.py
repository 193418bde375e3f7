"""Every job that has reference SQL must return the same rows as that SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir
from hydromart import jobs
from hydromart.reference_sql import available, reference_sql


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, reference_sql(name), root)
