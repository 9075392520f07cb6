"""Run parametrized test cases concurrently."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def start_cases(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each selected test that uses the calling fixture.

    Jobs on tiny datasets are dominated by query planning, which uses a single core, so cases run
    in a thread pool. Yields futures keyed by test name so each test waits only for its own case.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    dependent_items = [
        item for item in module_items if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))
    yield {
        item.name: pool.submit(check, **item.callspec.params)
        for item in dependent_items
    }
    pool.shutdown(cancel_futures=True)
