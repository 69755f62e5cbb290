"""Full load: atomically replace the entire star schema from the cleaned zone."""

import logging

from tillhouse.plans.checks import CheckMode, LoadRejectedError, find_violations
from tillhouse.plans.preprocess import save_zone_checkpoints
from tillhouse.plans.publish import publish_views
from tillhouse.schema import DIMENSIONS, STAR_TABLES, Table
from tillhouse.session import map_concurrently
from tillhouse.sources.cleaned_zone import CleanedZone
from tillhouse.sources.store import StagedWrite
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_full(
    zone: CleanedZone,
    warehouse: Warehouse,
    checks: CheckMode = CheckMode.REFUSE,
    *,
    cluster: bool = False,
    keep_records: bool = False,
) -> None:
    """Cast and validate the cleaned datasets, replace all four tables in a single commit and publish the views.

    Each dataset is parsed once and written once, without a shuffle, so the output files preserve the id and date
    ranges of the source. Validation then reads only the key columns of the staged data.

    Args:
        cluster: range-partition by date, so that date filters can skip files regardless of the input order.
        keep_records: preserve the ledger and quarantine. Appropriate if the zone has every row they record as loaded.

    Raises:
        LoadRejectedError: with `CheckMode.REFUSE`, if a value, primary key or foreign key violates the schema.
    """

    def stage_table(table: Table) -> StagedWrite:
        return zone.load(table, lambda df: warehouse.stage(table, df, cluster))

    warehouse.create()
    staged = map_concurrently(warehouse.spark, STAR_TABLES, stage_table)
    if checks is not CheckMode.SKIP:
        staged_dfs = {
            table: warehouse.store.read_staged(write) for table, write in staged.items()
        }
        try:
            checks.enforce(
                find_violations(
                    staged_dfs, {table: staged_dfs[table] for table in DIMENSIONS}
                )
            )
        except LoadRejectedError:
            for write in staged.values():
                write.discard()
            raise

    log_records = [
        {
            "table_name": write.table,
            "rows_written": write.n_rows,
            "rows_after": write.n_rows,
            "seconds": write.seconds,
        }
        for write in staged.values()
    ]
    tables_to_truncate = {} if keep_records else warehouse.no_records()
    save_zone_checkpoints(
        zone,
        warehouse.store.commit(
            replace=staged.values(), empty=tables_to_truncate, log=log_records
        ),
    )
    for record in log_records:
        logger.info(
            "%(table_name)s: replaced by %(rows_written)d rows in %(seconds).2f s",
            record,
        )
    publish_views(warehouse)
