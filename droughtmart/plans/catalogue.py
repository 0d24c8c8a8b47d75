"""Registry of all jobs, by module and by name."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from droughtmart.plans import (
    exchange,
    feeds,
    indicators,
    learning,
    live,
    loads,
    quality,
    reports,
    stations,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loads,
    reports,
    indicators,
    feeds,
    stations,
    quality,
    exchange,
    learning,
    live,
)
JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def expected_sql(job: Job) -> str | None:
    """Return the reference SQL for the job with its default parameters, or None if there is none.

    A job that chains others uses ``${name}`` placeholders, which expand to those jobs' reference SQL.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: expected_sql(JOBS[match[1]]),
        path.read_text(encoding="utf-8"),
    )
