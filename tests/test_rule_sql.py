"""Every relation with a plain-SQL statement equals it, on clean and odd data."""

from __future__ import annotations

import pytest

from carespark import jobs
from carespark.plans.rule_sql import rule_sql, relations_with_sql
from tests.conftest import as_sorted_rows, data_dir, duck_over


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", relations_with_sql())
def test_relation_matches_rule_sql(spark, folder, name):
    export = data_dir(folder)
    got = as_sorted_rows(getattr(jobs, name)(spark, export).collect())
    expected = as_sorted_rows(duck_over(export).execute(rule_sql(name)).fetchall())
    assert got == expected
