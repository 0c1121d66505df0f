"""Check that plans with a SQL equivalent return the same results as DuckDB."""

import pytest

from playstats.plans import sql
from playstats.plans.registry import PLANS
from tests.support import connect_duckdb

PLANS_WITHOUT_SQL = sorted(set(PLANS) - set(sql.list_sql_plans()))


@pytest.mark.parametrize("plan", PLANS_WITHOUT_SQL)
@pytest.mark.parametrize("dataset", ["empty"])
def test_plans_without_sql_handle_empty_tables(plan, result):
    if plan == "play_volume_forecast":
        assert {(row.actual_plays, row.forecast_plays) for row in result.rows} == {
            (0, 0.0)
        }
    else:
        assert result.rows == []
