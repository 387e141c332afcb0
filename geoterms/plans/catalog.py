"""Discovery of the standard reports and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geoterms import plans


@dataclass(frozen=True)
class Report:
    """A standard report and an optional DuckDB query that cross-checks its output."""

    run: Callable[[SparkSession, str], DataFrame]
    check_sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def _is_report(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    has_report_params = list(signature.parameters) == ["spark", "data_dir"]
    return (
        has_report_params
        and signature.return_annotation == "DataFrame"
        and not name.startswith("_")
    )


def standard_reports() -> dict[str, Report]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions as reports, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: Report(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_report(name, function)
    }
