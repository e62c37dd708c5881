"""Each report equals its reference SQL run by DuckDB over the same tables.

The reference SQL is written in the plain form of the published reports
(calendar join, maximum-and-rejoin, one scan per category), so this also
checks the rewrites the Spark plans make.
"""

import os

import pytest

from sitelens.catalog import REPORTS
from sitelens.plans.oracles import oracle_queries

from .conftest import data_dir
from .support import assert_same_bag, duck

ORACLES = oracle_queries()


def _roots():
    roots = [data_dir("sf0.01")]
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.fixture(scope="module")
def ducks():
    return {root: duck(root) for root in _roots()}


@pytest.mark.parametrize("root", _roots(), ids=lambda r: os.path.basename(r))
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_reference_sql(spark, ducks, name, root):
    df = REPORTS[name](spark, root)
    actual = df.collect()
    result = ducks[root].execute(ORACLES[name])
    expected = result.fetchall()
    cols = [d[0] for d in result.description]
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    assert_same_bag(actual, expected, name)
