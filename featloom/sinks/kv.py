"""Key/value exports: a text key and a JSON value per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_kv(df: DataFrame, key: Column, fields: Sequence[str]) -> DataFrame:
    """``key`` plus ``value``: a JSON object of ``fields``; null fields are
    left out, so an all-null row gives ``{}``."""
    return df.select(
        key.alias("key"),
        F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "true"}).alias("value"),
    )


def write_kv_files(kv: DataFrame, path: str, mode: str = "error", max_records_per_file: int | None = None) -> None:
    """Write key/value pairs as JSON lines, ready for a bulk loader."""
    w = kv.write.mode(mode)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.json(path)


def write_kv_client(kv: DataFrame, make_client, batch_size: int = 1000) -> None:
    """Send key/value pairs to a store with the caller's client.

    ``make_client()`` runs once per partition on the executors and returns an
    object with ``put_many(list_of_pairs)``; each call carries at most
    ``batch_size`` pairs.
    """
    def send(rows):
        client = make_client()
        chunk = []
        for r in rows:
            chunk.append((r["key"], r["value"]))
            if len(chunk) >= batch_size:
                client.put_many(chunk)
                chunk = []
        if chunk:
            client.put_many(chunk)

    kv.foreachPartition(send)
