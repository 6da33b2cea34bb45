"""Running independent Spark jobs side by side.

Staging tables, most dimensions and the four facts do not depend on each
other; submitting them from a few driver threads lets the scheduler run
their stages together instead of leaving slots idle between small jobs.
The first failure is raised after all submitted jobs have finished.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from ledgermart.settings import setting


def run_together(tasks: dict[str, Callable[[], object]], workers: int | None = None) -> dict[str, object]:
    """Run the callables concurrently; return their results by name.

    ``workers`` defaults to the session setting ``spark.ledgermart.concurrentJobs``.
    """
    if workers is None:
        workers = setting(SparkSession.getActiveSession(), "spark.ledgermart.concurrentJobs")
    if workers <= 1 or len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    results, errors = {}, []
    for name, fut in futures.items():
        try:
            results[name] = fut.result()
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]
    return results
