"""Each table query against its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import pytest
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_root
    import os
    root = os.path.join(data_root(), request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, duck(root)


def test_backfill_matches_reference_sql(spark, tables):
    from topuplens.plans import backfill
    root, con = tables
    df = backfill.recharge_kpi_backfill(spark, root)
    assert_same_rows(spark_rows(df), duck_rows(con, backfill.RECHARGE_KPI_BACKFILL_SQL, df.columns))
