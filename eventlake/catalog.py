"""The ready-made queries by name: the public functions of each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = "plans sources operators quality analytics streaming sketches models".split()


def get_package_queries(package: str) -> dict[str, Query]:
    """The queries of one package. Each takes a session and a source, and may take more."""
    module = importlib.import_module(f"eventlake.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """The queries of all packages."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
