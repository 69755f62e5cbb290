"""Publishing of warehouse tables and KPIs as named views. Creating the views does not scan the data.

If the warehouse has a `database`, the views are persisted there and visible to every session and dashboard that
shares the catalog. Otherwise they are session-scoped temporary views.
"""

from tillhouse.analytics.kpi import VIEWS
from tillhouse.schema import STAR_TABLES, Table
from tillhouse.sources.warehouse import Warehouse


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace a view of each table's latest commit, and the eight KPI views built on them."""
    for table in STAR_TABLES:
        refresh_view(warehouse, table)
    if not warehouse.has_kpi_views:
        _create_kpi_views(warehouse)
        warehouse.has_kpi_views = True


def refresh_view(warehouse: Warehouse, table: Table) -> None:
    """Point a table's view at its latest commit. The KPI views reference it by name, so they pick up the change."""
    if not warehouse.database:
        warehouse.read(table).createOrReplaceTempView(table.name)
        return
    if path_glob := warehouse.store.glob(table.name):
        query = f"SELECT {', '.join(table.columns)} FROM parquet.`{path_glob}`"
    else:
        query = f"SELECT inline(cast(array() AS array<{table.schema.simpleString()}>))"
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {warehouse.database}")
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.database}.{table.name} AS {query}"
    )


def _create_kpi_views(warehouse: Warehouse) -> None:
    view_type, prefix = (
        ("VIEW", f"{warehouse.database}.")
        if warehouse.database
        else ("TEMPORARY VIEW", "")
    )
    qualified_names = {table.name: prefix + table.name for table in STAR_TABLES}
    for view, statement in VIEWS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE {view_type} {prefix}{view} AS {statement.format(**qualified_names)}"
        )
