"""Discover the named queries for the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from cabcarbon.plans import (
    deliveries,
    figures,
    models,
    over_time,
    places,
    profiles,
    publishing,
    quality,
    reports,
    scenarios,
    steps,
    storage,
)

_TOPIC_MODULES = (
    reports,
    quality,
    profiles,
    deliveries,
    publishing,
    over_time,
    places,
    scenarios,
    models,
    steps,
    figures,
    storage,
)


class Query(NamedTuple):
    """A named query and its reference SQL, if any."""

    topic: str
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def stores_tables(self) -> bool:
        return "warehouse" in inspect.signature(self.run).parameters


def named_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public function in the topic modules, in definition order."""
    return {
        name: Query(
            topic=module.__name__.rpartition(".")[2],
            run=member,
            sql=getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
