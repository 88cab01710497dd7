"""Registry of named queries from all packages. Each takes a SparkSession and a data directory."""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "ingest",
    "detection",
    "plans",
    "evidence",
    "investigation",
    "serving",
    "quality",
    "streaming",
    "history",
    "learning",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [import_module(f"tapelens.{package}.queries") for package in PACKAGES]
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }
