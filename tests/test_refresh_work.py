"""Tests for reuse of intermediate results across tables within a refresh."""

from brewtally.plans.refresh.run import refresh_with_failed_feeds
from brewtally.plans.tables.kpis import DAILY_KPI_TABLE, MONTHLY_KPI_TABLE
from brewtally.plans.tables.orders import ALL_STORE_ORDERS
from brewtally.sinks.warehouse import Warehouse
from tests.building import order
from tests.comparing import assert_rows


def test_daily_and_monthly_kpis_share_daily_visit_counts(
    spark, feeds, destination, monkeypatch
):
    input_files = {}
    original_overwrite = Warehouse.overwrite

    def overwrite_spy(warehouse, table, df, *args, **kwargs):
        input_files[table] = set(df.inputFiles())
        return original_overwrite(warehouse, table, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "overwrite", overwrite_spy)
    visits = [(1, "U1"), (1, "U1"), (1, "U2"), (2, "U1"), (3, None)]
    orders = [
        order(order_id, f"2025-04-0{day}", customer_id)
        for order_id, (day, customer_id) in enumerate(visits)
    ]
    refresh_with_failed_feeds(spark, feeds(drink_orders=orders), destination)
    warehouse = Warehouse(spark, destination)
    assert_rows(
        warehouse.read(DAILY_KPI_TABLE),
        "visit_total visit_du",
        [(3, 2), (1, 1), (0, 0)],
    )
    assert_rows(warehouse.read(MONTHLY_KPI_TABLE), "du", [(3,)])
    assert input_files[DAILY_KPI_TABLE] <= input_files[MONTHLY_KPI_TABLE]
    assert not any(
        f"/{ALL_STORE_ORDERS}/" in path for path in input_files[MONTHLY_KPI_TABLE]
    )
