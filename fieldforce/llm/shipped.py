"""Vocabulary files for the tasks of a job."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

_BUILT: dict[tuple[str, str, str], Any] = {}  # of this Python process


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship(spark: SparkSession, path: str, build: Callable[[bytes], T]) -> Callable[[], T]:
    """A function for tasks that returns ``build(content of path)``, built once for each Python process.

    The driver reads the file, of a few MB, and broadcasts it, so executors need no copy.
    """
    content = Path(path).read_bytes()
    key = (build.__module__, build.__qualname__, hashlib.sha256(content).hexdigest())
    sent = spark.sparkContext.broadcast(content)

    def in_task() -> T:
        if key not in _BUILT:
            _BUILT[key] = build(sent.value)
        return _BUILT[key]

    return in_task
