"""Every query with reference SQL returns the same rows as that SQL."""

import pytest

from marketlens.operators import sql
from marketlens.plans import jobs
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

DATASETS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sql.names())
def test_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    got = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    rel = con.execute(sql.load(name))
    expected = rel.fetchall()
    assert [f.name for f in got.schema.fields] == [d[0] for d in rel.description]
    assert_same_rows(got.collect(), expected)
