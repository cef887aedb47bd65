"""Running independent Spark actions side by side.

Loads of different tables in one step of a job do not depend on each other;
submitting them from several threads lets the scheduler run their stages
together instead of leaving executors idle between small jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(tasks: Iterable[Callable[[], object]], max_workers: int = 8) -> list[object]:
    """Run independent Spark actions as concurrent jobs and return their results in order."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))
