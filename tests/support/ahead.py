"""Compute parametrized test cases concurrently, since tiny Spark jobs spend most time waiting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pytest


def prefetch_results(
    request: pytest.FixtureRequest, compute: Callable[..., Any], *param_names: str
) -> Iterator[Callable[..., Any]]:
    """Yield a function that returns the result of ``compute`` for a test's parameters.

    Use this as the body of a module-scoped fixture. The cases of all selected tests that use the
    fixture are submitted to a thread pool up front; each test then blocks on its own result.
    """
    cases = dict.fromkeys(
        tuple(item.callspec.params[name] for name in param_names)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {case: pool.submit(compute, *case) for case in cases}
    yield lambda *case: futures[case].result()
    pool.shutdown(cancel_futures=True)
