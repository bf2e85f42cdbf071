"""Checkpointing for multi-step jobs, so that they can resume without repeating completed steps."""

from __future__ import annotations

import threading
from collections.abc import Callable

from tarnhouse.sources.locations import Journal


class ResumableRun:
    """Tracks a run's completed steps. Resumes the last run if it is unfinished and has the same input fingerprint."""

    def __init__(self, journal: Journal, input_fingerprint: str):
        self._journal = journal
        self._input = input_fingerprint
        self._lock = threading.Lock()
        last_run = journal.latest()
        if (
            last_run is not None
            and not last_run["finished"]
            and last_run["input"] == input_fingerprint
        ):
            self._counts: dict[str, int] = last_run["counts"]
        else:
            self._counts = {}
            self._note(finished=False)

    def step(self, name: str, step_fn: Callable[[], int]) -> None:
        """Run a step unless already completed. `step_fn` must fully overwrite its output and return the row count."""
        if name in self._counts:
            return
        row_count = step_fn()
        with self._lock:
            self._counts[name] = row_count
            self._note(finished=False)

    def finish(self) -> dict[str, int]:
        """Mark the run as finished so that the next one starts from scratch, and return each step's row count."""
        self._note(finished=True)
        return dict(self._counts)

    def _note(self, finished: bool) -> None:
        self._journal.add(
            {"input": self._input, "counts": self._counts, "finished": finished}
        )
