"""Tokenisation on ASCII whitespace for Spark expressions and Arrow batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words:
    """The words of a UTF-8 text, joined by single spaces and indexed by position. Null is treated as empty."""

    def __init__(self, text: bytes | None):
        self._joined = b" ".join((text or b"").split())
        space_offsets = np.flatnonzero(
            np.frombuffer(self._joined + b" ", np.uint8) == ord(" ")
        )
        self._starts = np.concatenate(([0], space_offsets + 1))

    def __len__(self) -> int:
        return len(self._starts) - 1 if self._joined else 0

    def windows(self, positions: np.ndarray, length: int) -> list[bytes]:
        """Return the window of ``length`` words starting at each position."""
        joined = self._joined
        starts = self._starts[positions]
        ends = self._starts[positions + length] - 1
        return [joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``SLICE_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, SLICE_BYTES)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.binary()))


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about ``target_bytes`` to bound a task's memory usage."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])
