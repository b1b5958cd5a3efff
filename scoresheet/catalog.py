"""Registry of jobs that can be run by name, with reference SQL queries for some of them."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("scoresheet.plans", "scoresheet.streaming", "scoresheet.models")
_JOB_PREFIX = "run_"


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all ``run_<job>(spark, data_dir, ...)`` functions, keyed by job name."""
    registry = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith(_JOB_PREFIX):
                    registry[name.removeprefix(_JOB_PREFIX)] = member
    return dict(sorted(registry.items()))


def load_reference_queries() -> dict[str, str]:
    """Load the DuckDB queries that compute expected results from the input tables, by job name.

    The queries live in each job package's ``sql`` folder, are written independently of the Spark
    code, and are used by the tests. ``{{name}}`` expands to the contents of ``name.sql``, or of
    ``_name.sql`` for a fragment that is not a job.
    """
    sql_dirs = (resources.files(package) / "sql" for package in _JOB_PACKAGES)
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }

    def expand(name: str) -> str:
        template = templates.get(name) or templates[f"_{name}"]
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", template
        )

    return {
        name: expand(name) for name in sorted(templates) if not name.startswith("_")
    }
