"""Reports over time and over the loaded warehouse, against their DuckDB statements."""

from __future__ import annotations

import pytest

from reelhouse.plans import listing_history as lh
from reelhouse.plans import warehouse_cube as wc
from tests.compare import assert_same
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [(lh.copy_age_when_listed, lh.COPY_AGE_WHEN_LISTED_SQL),
                                       (lh.daily_popularity_chart, lh.DAILY_POPULARITY_CHART_SQL),
                                       (wc.warehouse_cube, wc.WAREHOUSE_CUBE_SQL)])
def test_matches_sql(spark, query, sql, scale):
    assert_same(query(spark, data_dir(scale)), duck(data_dir(scale)).execute(sql).fetchall())
