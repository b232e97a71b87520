"""Running the cases of a parametrized test side by side, as a job on small data keeps only one core busy."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

WORKERS = 5


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, run_case: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Start `run_case` with the parameters of each selected test that uses the requesting fixture, by test id."""
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(WORKERS)
    try:
        yield {
            case.nodeid: pool.submit(run_case, **case.callspec.params) for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)
