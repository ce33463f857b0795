"""Submit independent Spark actions side by side from driver threads."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions from separate driver threads, so their jobs overlap.

    The scheduler interleaves the tasks of concurrent jobs; results and failures are the same as
    running the actions one after the other. Results come back in argument order and the first
    failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        return [future.result() for future in [pool.submit(action) for action in actions]]
