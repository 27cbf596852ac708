"""Discovery of runnable jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from pricewright import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions in ``plans`` and ``streaming``, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    has_job_params
                    and is_public
                    and signature.return_annotation == "DataFrame"
                ):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))
