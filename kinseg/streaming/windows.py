"""Incremental totals over a look-back window, for streams that span multiple run dates."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kinseg.sources.stored import BatchLog, KeyedTable


@dataclass(frozen=True)
class WindowedTotals:
    """Maintains one run date's ``totals`` from ``days``, a log of daily per-login totals shared across run dates.

    ``in_window`` aggregates log rows into totals for that date's window, and ``add_up`` merges partial totals.
    """

    days: BatchLog
    totals: KeyedTable
    in_window: Callable[[DataFrame], DataFrame]
    add_up: Callable[[DataFrame], DataFrame]

    def add(self, daily_totals: DataFrame, batch: str) -> None:
        """Append a batch to the log and merge it into the affected customers' totals."""
        self.days.append(daily_totals, batch)
        self.catch_up()

    def catch_up(self) -> None:
        """Sync the totals with the log, e.g. on a new run date, after an interruption or after runs for other dates."""
        logged_batches = self.days.batches()
        last_applied = self.totals.batches()[-1:]
        if last_applied == logged_batches[-1:]:
            return
        if last_applied == logged_batches[-2:-1]:
            self.totals.merge(
                self.in_window(self.days.read_batch(logged_batches[-1])),
                logged_batches[-1],
                self.add_up,
            )
        else:
            self.totals.replace(
                self.totals.read(), self.in_window(self.days.read()), logged_batches[-1]
            )
