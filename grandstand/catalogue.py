"""Job discovery. A job is a function whose first parameters are ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from grandstand import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Every job under its name within the package, such as ``plans.races.click_funnel``."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, job in get_module_jobs(
                importlib.import_module(module_info.name)
            ).items():
                jobs[f"{module_info.name.partition('.')[2]}.{name}"] = job
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    members = vars(module).items()
    return {
        name: job
        for name, job in members
        if _is_job(job) and job.__module__ == module.__name__
    }


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def accepts_output_dir(job: Job) -> bool:
    """Return whether a job's third parameter is a directory for the tables or models it saves."""
    return any(
        name.endswith(("_dir", "folder")) for name in _get_parameter_names(job)[2:3]
    )


def _is_job(value: object) -> bool:
    return inspect.isfunction(value) and _get_parameter_names(value)[:2] == [
        "spark",
        "data_dir",
    ]


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
