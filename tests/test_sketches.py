"""Tests that the approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from playworth.queries import reports
from playworth.queries.extraction import WEEKLY_USER_THEO_SQL
from tests.helpers import connect_duckdb

parametrize_warehouses = pytest.mark.parametrize(
    "warehouse", ["sample_dir", "awkward_dir", "empty_dir"]
)


@parametrize_warehouses
def test_approx_active_users_within_relative_error(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    exact_counts = connect_duckdb(data_dir).sql(
        """SELECT general_game_type AS provider, date_trunc('week', aggregated_at)::DATE AS monday,
                  count(*), count(DISTINCT ggpass_id)
           FROM gameplay
           WHERE aggregated_at IS NOT NULL AND ggpass_id IS NOT NULL AND provider IS NOT NULL
           GROUP BY CUBE (provider, monday) HAVING count(*) > 0"""
    )
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.03))
        for row in exact_counts.fetchall()
    }
    estimates = reports.approx_active_users(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in estimates} == expected


@parametrize_warehouses
def test_approx_value_quantiles_within_rank_error(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    weekly_theo = connect_duckdb(data_dir).sql(
        f"SELECT game_week, list(theo_win) FROM ({WEEKLY_USER_THEO_SQL}) GROUP BY 1"
    )
    values_by_week = {
        week: sorted(map(float, values)) for week, values in weekly_theo.fetchall()
    }
    quantiles = reports.approx_value_quantiles(spark, data_dir).collect()

    assert len(quantiles) == 6 * len(values_by_week)
    for week, percentile, count, value in quantiles:
        values = values_by_week[week]
        assert count == len(values) and value in values
        assert bisect_left(values, value) <= (percentile / 100 + 0.001) * count + 1
        assert bisect_right(values, value) >= (percentile / 100 - 0.001) * count - 1
