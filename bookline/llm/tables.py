"""Reading the text tables, and what the text operators agree on about rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, e.g. ``documents``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``; batches for which it returns None are dropped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file, to be shipped to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR. The driver reads the file, so
    executors need no copy; vocabulary files are a few MB whatever the size of the corpus.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
