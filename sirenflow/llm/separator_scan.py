"""Document lengths in flat token files that have no index.

A file is a run of fixed-width ids in which an end id closes every document.
Blocks of all files are searched in parallel; a running total over one small
row per block then tells each block where the document it begins with started.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenflow.llm.storage import batch_of, map_batches, stored
from sirenflow.sources.files import open_input

BLOCK_BYTES = 16 << 20

_BLOCK = pa.schema([("path", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("ends", pa.list_(pa.int64()))])


def document_lengths(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 4, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of every file in ``folder``.

    ``path``, ``position`` (from 0 in its file), ``start`` (the ids before it),
    ``n_tokens`` (with its end id) and ``closed``: false for ids after a file's
    last end id. Ids are little-endian. An empty file has no documents; one
    that ends within an id raises an error.
    """
    if block_bytes % id_bytes:
        raise ValueError("a block must hold whole ids")

    def search(batches):
        for batch in batches:
            for path, size, at in zip(*(c.to_pylist() for c in batch.columns)):
                if size % id_bytes:
                    raise ValueError(f"{path} ends within an id")
                with open_input(path) as file:
                    ids = np.frombuffer(file.read_at(min(block_bytes, size - at), at), f"<u{id_bytes}")
                first = at // id_bytes
                yield batch_of(_BLOCK, [path], [first], [first + len(ids)], [np.flatnonzero(ids == end_id) + first + 1])

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long")))
    blocks = files.select("path", "length", starts.alias("at")).repartition("path", "at")
    found = stored(map_batches(blocks, search, "path string, first long, last long, ends array<long>"), "separators")

    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "first", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("end"))
    carried = sums.select(
        "path", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("seen"), F.coalesce(F.max("end").over(before), F.lit(0)).alias("start")
    )
    tails = found.select("path", "last", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("end"))
    tails = tails.groupBy("path").agg(F.max("last").alias("end"), F.sum("n").alias("position"), F.coalesce(F.max("end"), F.lit(0)).alias("start"))

    ends = found.where(F.size("ends") > 0).join(carried, ["path", "first"]).select(
        "path", "seen", F.posexplode(F.arrays_zip("ends", F.concat(F.array("start"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))))
    )
    closed = ends.select("path", (F.col("seen") + F.col("pos")).alias("position"), F.col("col")["1"].alias("start"), F.col("col")["ends"].alias("end"))
    rows = closed.withColumn("closed", F.lit(True)).unionByName(tails.where("end > start").withColumn("closed", F.lit(False)))
    return rows.select("path", "position", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "closed")
