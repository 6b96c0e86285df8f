"""Documents and their token counts in flat token files without an index.

A token file is nothing but ids of fixed width, with an end-of-document id after
each document.  Each file is searched in blocks: numpy compares a whole block
with the id at once.  A document may begin in one block and end in a later one,
so a running maximum of the last end before each block, and a running count of
ends, stitch the blocks of a file together.

Defined results: an empty document counts 0 tokens; tokens after the last
end-of-document id are a document without end; an empty file holds none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens that are searched at once.
BLOCK = 1 << 20


def block_ends(tokens: np.ndarray, end_id: int, block: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of each block, and positions in the file where a document ends in it."""
    for number, start in enumerate(range(0, len(tokens), block)):
        part = tokens[start : start + block]
        ends = np.flatnonzero(part == end_id) + start
        if start + len(part) == len(tokens) and part[-1] != end_id:
            ends = np.append(ends, len(tokens))
        yield number, ends


def scan_documents(
    spark: SparkSession, path: str, end_id: int, width: int = 2, block: int = BLOCK
) -> DataFrame:
    """file, number in the file, start and n_tokens of every document below ``path``.

    ``width`` is the number of bytes of an id; ids are little-endian.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                tokens = np.frombuffer(content.as_buffer(), f"<u{width}")
                for number, ends in block_ends(tokens, end_id, block):
                    yield pa.RecordBatch.from_pydict(
                        {
                            "file": pa.array([name.as_py()], pa.string()),
                            "block": pa.array([number], pa.int64()),
                            "ends": pa.array([ends], pa.list_(pa.int64())),
                        }
                    )

    blocks = (
        spark.read.format("binaryFile")
        .load(path)
        .where(F.col("length") > 0)
        .select("path", "content")
        .mapInArrow(search, "file string, block long, ends array<long>")
    )
    earlier = (
        Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    stitched = blocks.select(
        "file",
        "ends",
        F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
    ).where(F.size("ends") > 0)
    starts = F.transform(
        F.concat(F.array("last_end"), F.slice("ends", F.lit(1), F.size("ends") - 1)),
        lambda end: end + 1,
    )
    return stitched.select(
        "file", "before", F.posexplode(F.arrays_zip(starts.alias("start"), "ends"))
    ).select(
        "file",
        (F.col("before") + F.col("pos")).alias("number"),
        F.col("col.start").alias("start"),
        (F.col("col.ends") - F.col("col.start")).alias("n_tokens"),
    )
