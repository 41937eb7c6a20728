"""Fault injection to verify that an interrupted load can be resumed on the current storage backend."""

from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import DataFrame

from rooftree.plans.warehouse import Warehouse
from rooftree.sources.catalog import Database


class SimulatedLoadFailure(Exception):
    """Raised to deliberately interrupt a load."""


def load_with_failures(
    database: Database, staged: DataFrame, *failure_points: Collection[str]
) -> Warehouse:
    """Attempt the load once per entry in `failure_points`, failing before its steps, then run it to completion.

    Each attempt uses a new `Warehouse`, so the stored tables are the only state carried between attempts.
    """
    for failing_steps in failure_points:
        with suppress(SimulatedLoadFailure):
            make_failing_warehouse(failing_steps, database).create().resume(staged)
    warehouse = Warehouse(database).create()
    warehouse.resume(staged)
    return warehouse


def make_failing_warehouse(
    failing_steps: Collection[str], database: Database
) -> Warehouse:
    """Return a warehouse that raises `SimulatedLoadFailure` before running any of `failing_steps`."""

    def inject_failure(step: str) -> None:
        if step in failing_steps:
            raise SimulatedLoadFailure(step)

    return Warehouse(database, before_step=inject_failure)
