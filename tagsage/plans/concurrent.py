"""Running independent Spark jobs of one build at the same time.

Spark schedules jobs submitted from several driver threads side by side, so
steps that do not depend on each other (parsing three dumps, or exporting
two views of the same ranks) share the cluster instead of waiting in line.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_all(*steps: Callable[[], Any]) -> list[Any]:
    """Run the steps on separate driver threads; return their results in
    order, raising the first error after all have finished."""
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
        for error in errors:
            if error is not None:
                raise error
        return [f.result() for f in futures]
