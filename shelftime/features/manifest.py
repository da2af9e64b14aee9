"""Serialise fitted steps to a directory as a human-readable JSON manifest plus their tables.

Classes and functions are stored by import path, as ``pyspark.ml`` stores its stages. Loading
imports them, so only load from trusted directories.
"""

import dataclasses
import itertools
import json
from collections.abc import Mapping
from functools import partial
from pkgutil import resolve_name
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from shelftime.storage import read_bytes, write_bytes

MANIFEST = "manifest.json"


def _import_path(target: Any) -> str:
    path = f"{getattr(target, '__module__', '')}:{getattr(target, '__qualname__', '')}"
    try:
        if resolve_name(path) is target:
            return path
    except (ImportError, AttributeError, ValueError):
        pass
    raise TypeError(
        f"{target!r} cannot be saved: it is no plain value or module-level name."
    )


def save_manifest(spark: SparkSession, directory: str, obj: Any) -> None:
    """Write nested dataclasses, collections, functions, DataFrames and ML stages to a directory."""
    part_names = (f"part-{i}" for i in itertools.count())

    def encode(value: Any) -> Any:
        if value is None or isinstance(value, (bool, int, float, str)):
            return value
        if isinstance(value, (list, tuple)):
            return [encode(item) for item in value]
        if isinstance(value, Mapping):
            return {"mapping": encode(list(value.items()))}
        if isinstance(value, DataFrame):
            value.write.parquet(f"{directory}/{(part := next(part_names))}")
            return {"table": part, "schema": value.schema.toDDL()}
        if isinstance(value, MLWritable):
            value.save(f"{directory}/{(part := next(part_names))}")
            return {"stage": part, "class": _import_path(type(value))}
        if isinstance(value, partial):
            return {"partial": encode([value.func, value.args, value.keywords])}
        if dataclasses.is_dataclass(value):
            names = [field.name for field in dataclasses.fields(value)]
            fields = {name: encode(getattr(value, name)) for name in names}
            return {"class": _import_path(type(value)), "fields": fields}
        return {"function": _import_path(value)}

    manifest = json.dumps(encode(obj), indent=1, ensure_ascii=False)
    write_bytes(spark, f"{directory}/{MANIFEST}", manifest.encode())


def load_manifest(spark: SparkSession, directory: str) -> Any:
    """Load an object written by ``save_manifest``. Lists are deserialised as tuples."""

    def decode(value: Any) -> Any:
        match value:
            case list():
                return tuple(decode(item) for item in value)
            case {"mapping": pairs}:
                return dict(decode(pairs))
            case {"table": part, "schema": schema}:
                return spark.read.schema(schema).parquet(f"{directory}/{part}")
            case {"stage": part, "class": path}:
                return resolve_name(path).load(f"{directory}/{part}")
            case {"partial": parts}:
                func, args, kwargs = decode(parts)
                return partial(func, *args, **kwargs)
            case {"class": path, "fields": fields}:
                return resolve_name(path)(
                    **{name: decode(fields[name]) for name in fields}
                )
            case {"function": path}:
                return resolve_name(path)
        return value

    return decode(json.loads(read_bytes(spark, f"{directory}/{MANIFEST}")))
