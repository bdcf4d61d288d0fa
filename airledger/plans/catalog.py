"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airledger.plans import (
    audits,
    clean,
    enriched,
    explore,
    ingest,
    learning,
    live,
    reports,
    routes,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingest,
        clean,
        enriched,
        audits,
        reports,
        explore,
        routes,
        learning,
        live,
        steps,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
