"""Tracking of completed outputs, so that an interrupted run can be resumed."""

from collections.abc import Iterable
from datetime import date

from kinseg.sources.files import Folder
from kinseg.sources.sinks import DatedOutput


class RunProgress:
    """Progress of the active run for a date: the latest run if it is incomplete, otherwise a new one.

    The same command therefore resumes an interrupted run and reruns a completed one.
    """

    def __init__(self, folder: Folder, run_date: date, outputs: Iterable[DatedOutput]):
        self._folder = folder
        runs_path = f"_runs/{run_date}"
        run_number = len(folder.names(runs_path))
        finished = set(folder.names(f"{runs_path}/{run_number}"))
        if run_number == 0 or finished >= {output.name for output in outputs}:
            run_number, finished = run_number + 1, set()
        self._run = f"{runs_path}/{run_number}"
        self._finished = finished

    def pending(self, outputs: Iterable[DatedOutput]) -> list[DatedOutput]:
        """Return the ``outputs`` that this run has not published yet."""
        return [output for output in outputs if output.name not in self._finished]

    def record(self, output: DatedOutput) -> None:
        """Mark ``output`` as published."""
        self._folder.mark(f"{self._run}/{output.name}")
        self._finished.add(output.name)
