"""Small helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder, cuts its lineage and reads it back."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def id_and_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads: the id, and the text as UTF-8 bytes."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))


def schema(id_type: T.DataType, id_name: str, columns: str) -> T.StructType:
    """A schema of an id column of the input's own type, followed by ``columns`` in DDL."""
    return T.StructType([T.StructField(id_name, id_type), *T._parse_datatype_string(columns).fields])


def record(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def slices(batch: pa.RecordBatch, max_bytes: int = 16_000_000):
    """Cuts a batch of (id, text) into parts of bounded text size; a longer text stands alone."""
    sizes = np.array([len(x) if x is not None else 0 for x in batch.column(1)], dtype=np.int64) if batch.num_rows else np.zeros(0, np.int64)
    part = np.cumsum(sizes) // max_bytes
    edges = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(edges, [*edges[1:], batch.num_rows]):
        yield batch.slice(int(a), int(b - a))
