"""Shared pieces of the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.snapshots import shared_dir

MIX = np.uint64(0x9E3779B97F4A7C15)
ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
    "string": pa.string(), "boolean": pa.bool_(),
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the cluster's shared folder and read back, so that a lost executor repeats little."""
    folder = shared_dir(rows.sparkSession, "corpus", uuid.uuid4().hex)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def text_record(function: Callable[[str], tuple], fields: dict[str, str]) -> Callable[[Column], Column]:
    """A column function that turns each text into one struct of ``fields``; a null text counts as empty."""
    kinds = [ARROW_TYPES[kind] for kind in fields.values()]

    def apply(texts: pa.Array) -> pa.Array:
        rows = [function(text.as_py() or "") for text in texts]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=list(fields))

    return F.arrow_udf(apply, f"struct<{_ddl(fields)}>")


def text_records(function: Callable[[str], Iterable[tuple]], fields: dict[str, str]) -> Callable[[Column], Column]:
    """A column function that turns each text into an array of structs of ``fields``; a null text counts as empty."""
    kinds = [ARROW_TYPES[kind] for kind in fields.values()]

    def apply(texts: pa.Array) -> pa.Array:
        rows, offsets = [], [0]
        for text in texts:
            rows.extend(function(text.as_py() or ""))
            offsets.append(len(rows))
        columns = list(zip(*rows)) or [()] * len(kinds)
        values = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=list(fields))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return F.arrow_udf(apply, f"array<struct<{_ddl(fields)}>>")


def _ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}`: {kind}" for name, kind in fields.items())


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas in the array's order."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` word hashes."""
    count = max(0, len(words) - length + 1)
    found = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(length):
            found = (found ^ (found >> np.uint64(29))) * MIX + words[i:i + count]
        return (found ^ (found >> np.uint64(32))) * MIX
