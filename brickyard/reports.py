"""Registry of CLI batch jobs, discovered by their ``(spark, data_dir)`` signature."""

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import iter_modules

from brickyard import analytics, extract, plans, records, sources


def _is_report(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"]
        and signature.return_annotation.__name__ == "DataFrame"
        and not function.__name__.startswith(("_", "read_"))
    )


def _discover_functions() -> Iterator[tuple[str, Callable]]:
    for package in (plans, sources, extract, records, analytics):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            yield from inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )


REPORTS = {
    name: function for name, function in _discover_functions() if _is_report(function)
}
