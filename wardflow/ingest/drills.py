"""Fault injection: fail a job at critical points to test its recovery on real data.

Each function returns a patched copy of a table or ledger that fails once and then works normally.
The jobs themselves have no fault injection hooks.
"""

from collections.abc import Callable
from copy import copy
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame

from wardflow.storage.ledger import Ledger
from wardflow.storage.table import Table

Part = TypeVar("Part")
AnyTable = TypeVar("AnyTable", bound=Table)


class InjectedFailure(RuntimeError):
    """Raised to simulate a job failure."""


def fail_before_recording(ledger: Ledger) -> Ledger:
    """Return a ledger that fails after the job's last write, before the batch is recorded."""

    def fail_record(*_) -> None:
        raise InjectedFailure("stopped before the ledger update")

    return _fail_once(ledger, record=fail_record)


def fail_during_write(table: AnyTable) -> AnyTable:
    """Return a table whose write fails after some or all rows are already in data files."""

    def fail_write(df: DataFrame, **options: bool) -> None:
        table.write_unpublished(df.sample(fraction=0.5, seed=0), **options)
        raise InjectedFailure(f"stopped while writing to {table.path}")

    def fail_move(folder: str, day: date) -> None:
        table.move_in_unpublished(folder, day)
        raise InjectedFailure(f"stopped while moving files to {table.path}")

    return _fail_once(
        table, write_unpublished=fail_write, move_in_unpublished=fail_move
    )


def _fail_once(target: Part, **failures: Callable) -> Part:
    patched = copy(target)

    def unpatch_and_fail(failure: Callable, *args) -> None:
        for method_name in failures:
            delattr(patched, method_name)
        failure(*args)

    for method_name, failure in failures.items():
        setattr(patched, method_name, partial(unpatch_and_fail, failure))
    return patched
