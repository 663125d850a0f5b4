"""Job registry. A job is a public function whose required parameters are `spark` and `source`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from brewtally import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        param.name for param in parameters if param.default is inspect.Parameter.empty
    ]
    return required == ["spark", "source"] and not function.__name__.startswith("_")


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


@cache
def all_jobs() -> dict[str, Job]:
    return {
        name: member
        for module in _iter_job_modules()
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
