"""Finding the ready-made queries by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerwatch.plans import (
    alerts,
    archive,
    behaviour,
    cases,
    customers,
    ingest,
    learning,
    live,
    quality,
    reports,
    rules,
    topics,
    tuning,
)

_MODULES = (
    ingest,
    archive,
    topics,
    quality,
    rules,
    behaviour,
    live,
    reports,
    alerts,
    cases,
    customers,
    tuning,
    learning,
)


@dataclass(frozen=True)
class NamedQuery:
    """A query's function, and the DuckDB statement for its result if there is one."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def description(self) -> str:
        return inspect.getdoc(self.run) or ""

    @property
    def purpose(self) -> str:
        return self.description.partition("\n")[0]

    @property
    def defaults(self) -> dict[str, object]:
        """The parameters after the session and the data folder, with their default values."""
        _, _, *further = inspect.signature(self.run).parameters.values()
        return {parameter.name: parameter.default for parameter in further}


def named_queries() -> dict[str, NamedQuery]:
    """Every public function of the query modules, with its SQL if it has any."""
    return {
        name: NamedQuery(value, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and inspect.getmodule(value) is module
        and name[0] != "_"
    }
