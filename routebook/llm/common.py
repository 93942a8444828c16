"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from routebook.session import scratch_path

# Characters a task holds as tokens at a time, so that memory does not follow the batch size.
SLICE_CHARS = 4_000_000
# Bytes of text that array code looks at together.
PIECE_BYTES = 1 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Write a result that is read more than once to the shared folder and read it back.

    The copy cuts the lineage, so a lost executor never repeats the work behind it.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def per_text(schema: str, begin: Callable[[], Callable[[list[str]], pd.DataFrame]]) -> Callable[[Column], Column]:
    """A column function from a text to a struct, computed for many texts at once.

    ``begin`` runs once for each task and returns the function that turns a
    list of texts into one row each. Null counts as the empty text. A list has
    about SLICE_CHARS characters, so memory does not follow the Arrow batch.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        work = begin()
        for batch in batches:
            texts = batch.fillna("")
            pieces = texts.groupby(texts.str.len().cumsum() // SLICE_CHARS, sort=False)
            # Results leave with each list, so that those of a whole batch are never held.
            for _, piece in pieces:
                yield work(list(piece))

    # Several fields of the result are read; a deterministic function could then run once for each.
    return F.pandas_udf(run, schema).asNondeterministic()


@F.pandas_udf(BinaryType())
def compressed(texts: pd.Series) -> pd.Series:
    pack = zstandard.ZstdCompressor(level=1)
    return texts.map(lambda t: pack.compress((t or "").encode()))


def text_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows with about PIECE_BYTES of text, their bytes end to end, and where each text ends."""
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        # Packed texts hold about three times their length.
        sizes = batch["text"].map(lambda t: 3 * len(t) if isinstance(t, bytes) else len(t or ""))
        for _, rows in batch.groupby(sizes.cumsum() // PIECE_BYTES, sort=False):
            texts = [unpack.decompress(t) if isinstance(t, bytes) else (t or "").encode() for t in rows["text"]]
            yield rows, np.frombuffer(b"".join(texts), np.uint8), np.cumsum(list(map(len, texts)))


def numbers(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[0], starts[0] + 1, ... of every run, one run after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def packed(*columns: np.ndarray) -> bytes:
    """Columns with equal bytes of all values side by side, which compresses well."""
    planes = [c.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unpacked(data: bytes, columns: int) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 8, -1)
    return [np.ascontiguousarray(p.T).view(np.uint64).reshape(-1) for p in planes]
