"""Runs Arrow functions of this package in Spark's Python workers."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SENT: set[str] = set()
#: What this worker keeps from task to task: one object, its key, and the function whose tasks use it.
_KEPT: dict[str, Any] = {}


def send_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once per application: they need not have it installed."""
    context = spark.sparkContext
    if context.applicationId not in _SENT:
        package = Path(__file__).resolve().parents[1]
        archive = f"{tempfile.mkdtemp(prefix=f'{package.name}-')}/{package.name}"
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))
        _SENT.add(context.applicationId)


def return_memory() -> None:
    """Gives freed memory back to the system: Python workers live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object that this worker keeps under ``key`` from task to task; it replaces the one kept before."""
    if _KEPT.get("key") != key:
        _KEPT.pop("object", None)
        return_memory()
        _KEPT.update(key=key, object=make())
    return _KEPT["object"]


def forget_others(function: Callable) -> None:
    """Frees what tasks of other functions kept in this worker, so that memory does not add up over a long job."""
    name = f"{function.__module__}.{function.__qualname__}"
    if _KEPT.get("function") != name:
        _KEPT.clear()
        _KEPT["function"] = name


def map_batches(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` with this package at hand."""
    send_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(function)
        return_memory()  # of other tasks' functions, which may have ended early
        yield from function(batches)
        return_memory()

    return rows.mapInArrow(run, schema)


def map_groups(rows: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``applyInArrow`` on groups with this package at hand.  A group must have a bounded size."""
    send_package(rows.sparkSession)

    def run(group: pa.Table) -> pa.Table:
        forget_others(function)
        found = function(group)
        return_memory()
        return found

    return rows.groupBy(*keys).applyInArrow(run, schema)
