"""Running independent Spark jobs side by side.

Batches of a load write disjoint directories, so their jobs can run at the
same time from driver threads. Small batches then share the cluster instead
of leaving most executors idle while each job finishes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")

DEFAULT_CONCURRENCY = 4


def run_all(tasks: Sequence[Callable[[], R]], max_concurrent: int = DEFAULT_CONCURRENCY) -> list[R]:
    """Run ``tasks`` with at most ``max_concurrent`` at a time; results in task order.

    After a failure no further task starts; it is raised when the started ones have ended.
    """
    if max_concurrent <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_concurrent) as pool:
        futures = [pool.submit(t) for t in tasks]
        try:
            return [f.result() for f in futures]
        except BaseException:
            for future in futures:
                future.cancel()
            raise
