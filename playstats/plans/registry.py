"""Registry of all plans, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playstats.plans import (
    audits,
    catalog,
    events,
    learning,
    listeners,
    raw,
    recovery,
    rollups,
    streams,
    tracks,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        streams,
        recovery,
        events,
        raw,
        catalog,
        rollups,
        audits,
        listeners,
        tracks,
        learning,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
