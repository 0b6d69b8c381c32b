"""Helpers shared by the text operators: row-aligned Python steps, stored
intermediate tables, bounded samples of labelled rows and logistic fits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelstats.session import ship_package, work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rows handed to a text function at once; keeps its working set small however
# many rows an Arrow batch holds.
SLICE_ROWS = 256


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage: later steps read the files, which survive the loss of
    an executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(rows: DataFrame, text: str, fields: list[T.StructField],
              make: Callable[[], Callable[[list], list]], keep_text: bool = True,
              slice_rows: int = SLICE_ROWS, slice_bytes: int | None = None) -> DataFrame:
    """Run a Python function over the ``text`` column, keeping rows aligned.

    ``make`` is called once per task and returns a function from a list of
    texts (UTF-8 bytes, ``None`` for null) to one list of values per field. The
    result has the input row as the struct column ``row`` beside the new
    fields, so no column of the input can clash with them. With
    ``keep_text=False`` the struct leaves the text out, which spares moving it
    back from Python. The function gets ``slice_rows`` texts at most at once; with
    ``slice_bytes`` it gets texts of about that size together instead.
    """
    ship_package(rows.sparkSession)
    kept = [c for c in rows.columns if keep_text or c != text]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                         F.col(text).cast("binary").alias("text"))
    schema = T.StructType([T.StructField("row", packed.schema["row"].dataType, False), *fields])
    arrow = to_arrow_schema(schema)

    def cuts(batch: pa.RecordBatch) -> list[int]:
        if slice_bytes is None:
            return [*range(0, batch.num_rows, slice_rows), batch.num_rows]
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        return [0, *(np.flatnonzero(np.diff(ends // slice_bytes)) + 1).tolist(), batch.num_rows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for start, end in pairwise(cuts(batch)):
                part = batch.slice(start, end - start)
                found = apply(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(v, arrow.field(i + 1).type) for i, v in enumerate(found))],
                    names=arrow.names)

    return packed.mapInArrow(run, schema)


class Known:
    """Numbers strings as they come and remembers the token ids of each."""

    def __init__(self, id_type: np.dtype) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.starts = np.zeros(0, id_type), np.zeros(1, np.int64)

    def number(self, strings: list[str]) -> np.ndarray:
        """The number of each string; new ones get the next."""
        return np.fromiter(map(self.numbers.__getitem__, strings), np.int64, len(strings))

    def new(self) -> list[str]:
        """The strings without ids so far, by number."""
        return list(islice(self.numbers, len(self.starts) - 1, None))

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        """Remember the ids of the new strings, one after the other."""
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of numbered strings one after the other."""
        starts, counts = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        shift = np.repeat(starts - np.cumsum(counts) + counts, counts)
        return self.ids[shift + np.arange(len(shift))]


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int,
                    text: str = "text") -> DataFrame:
    """About ``per_class`` documents of each label, all of them where a label
    has fewer.

    ``labels`` has the columns ``doc_id`` and ``label``; null labels are left
    out. A document is drawn if the hash of its id is low enough for its
    label's share, so the sample is the same on every run and no rows are
    sorted. Only the drawn ids, about ``per_class`` a label, are broadcast.
    Columns: ``doc_id``, ``text`` and ``label``.
    """
    known = labels.select("doc_id", "label").dropna().distinct()
    shares = known.groupBy("label").agg((per_class / F.count(F.lit(1))).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    drawn = known.join(F.broadcast(shares), "label").where(place < F.col("share")).select("doc_id", "label")
    return documents.select("doc_id", F.col(text).alias("text")).join(F.broadcast(drawn), "doc_id")


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3,
                 steps: int = 300, times: np.ndarray | None = None) -> np.ndarray:
    """Weights of an L2-penalised logistic regression, the intercept last.

    Accelerated gradient descent; ``features`` should be of similar scale. A row
    counts as often as ``times`` says, once by default.
    """
    share = np.full(len(labels), 1 / len(labels)) if times is None else times / times.sum()
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    pull = np.full(x.shape[1], penalty)
    pull[-1] = 0
    # the largest eigenvalue of the Gram matrix bounds the curvature
    probe = np.ones(x.shape[1])
    for _ in range(20):
        probe = x.T @ (share * (x @ probe))
        size = np.linalg.norm(probe)
        probe /= size
    rate = 1 / (size / 4 + penalty)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slope = x.T @ (share * (sigmoid(x @ ahead) - labels)) + pull * ahead
        moved = ahead - rate * slope
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
