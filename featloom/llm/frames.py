"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then start from the written files, so an expensive step runs
    once and a lost executor costs only the tasks it held.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text of each row; a null text becomes empty."""
    return docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text))


def slices(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of about ``size`` bytes, one row at least.

    This bounds what a task holds besides the batch itself, whatever the
    length of the texts.
    """
    for batch in batches:
        lengths = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                      for c in batch.columns if pa.types.is_string(c.type) or pa.types.is_binary(c.type))
        ends = np.cumsum(lengths)
        at = 0
        while at < batch.num_rows:
            until = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right"))
            yield batch.slice(at, max(until, at + 1) - at)
            at = max(until, at + 1)
