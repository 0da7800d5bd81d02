"""Saving a fitted quality, toxicity, language or page model, so that it can be applied to other corpora.

A model is a small Parquet table with one NumPy array per field. Loading it runs no code.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import is_dataclass
from typing import Any, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from creditloom.errors import ModelNotFoundError
from creditloom.runtime import create_local_dataframe
from creditloom.sources import files


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write a model to a new folder."""

    def arrays(name: str, value: Any) -> Iterator[tuple[str, bytes]]:
        if is_dataclass(value):
            for field, part in vars(value).items():
                yield from arrays(f"{name}.{field}", part)
        else:
            np.save(buffer := io.BytesIO(), value, allow_pickle=False)
            yield name, buffer.getvalue()

    create_local_dataframe(
        spark, arrays(type(model).__name__, model), "name STRING, content BINARY"
    ).write.parquet(path)


def load_model[Model](spark: SparkSession, kind: type[Model], path: str) -> Model:
    """Read a model of the given class that ``save_model`` wrote."""
    saved = (
        dict(spark.read.parquet(path).collect()) if files.exists(spark, path) else {}
    )

    def restored(name: str, annotation: type) -> Any:
        if is_dataclass(annotation):
            return annotation(
                *(
                    restored(f"{name}.{field}", of)
                    for field, of in get_type_hints(annotation).items()
                )
            )
        if name not in saved:
            raise ModelNotFoundError(f"There is no saved {kind.__name__} in {path}.")
        array = np.load(io.BytesIO(saved[name]))
        return array if annotation is np.ndarray else array.tolist()

    return restored(kind.__name__, kind)
