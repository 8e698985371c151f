"""Near-duplicate documents by minwise hashing, confirmed on whole shingle sets.

Documents with equal shingle sets are one class, and one of each class goes on.
Signatures of many universal hash minima are cut into bands; documents that
agree in a band share a bucket. Links within buckets are confirmed on whole sets
(see ``similar_sets``).
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.shingles import SHINGLE_WORDS, hash_family, shingle_set, signature
from sirenflow.llm.similar_sets import grouped, set_digest, shared_buckets, similar_components
from sirenflow.llm.storage import batch_of, map_batches, stored

LEAST_PERCENT = 80
BANDS = 32
# Greatest chance that a pair just at the threshold shares no bucket.
MISSED = 5e-6
_ROW = "near_duplicate_row"


def band_rows(percent: int, bands: int = BANDS, missed: float = MISSED) -> int:
    """The most minima per band at which a pair at the threshold is still found."""
    rows = 1
    while (1 - (percent / 100) ** (rows + 1)) ** bands <= missed:
        rows += 1
    return rows


_SKETCH = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("buckets", pa.list_(pa.int64()))])


def sketch_documents(docs: DataFrame, percent: int, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: the size and digest of its shingle set, and its buckets."""
    rows = band_rows(percent)
    family = hash_family(BANDS * rows)

    def sketches(batches):
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                found = shingle_set(text, words)
                minima = signature(found, family).reshape(BANDS, rows) if len(found) else []
                buckets = [xxhash.xxh3_64_intdigest(m.tobytes(), k) - 2**63 for k, m in enumerate(minima)]
                out.append((len(found), set_digest(found), buckets))
            yield batch_of(_SKETCH, batch.column(0), *(zip(*out) if out else ([], [], [])))

    return map_batches(docs.select("doc_id", "text"), sketches, "doc_id long, n_shingles long, digest binary, buckets array<long>")


def near_duplicate_components(docs: DataFrame, percent: int = LEAST_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are linked if their shingle sets share at least ``percent``
    percent of their union; ``component_id`` is the least id reachable by links
    and ``kept`` marks that document. A null, empty or blank text is linked
    with nothing. A row with a null id is kept, and its component is null.
    Rows that repeat an id are one document with the links of all their texts.
    Other columns play no part.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(sketch_documents(docs, percent, words), "sketches")
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    classes = stored(
        usable.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.min_by("buckets", "doc_id").alias("buckets")), "classes"
    )
    members = stored(shared_buckets(classes.select(F.explode("buckets").alias("bucket"), F.col("first_id").alias("doc_id"))), "bucket-members")
    return grouped(sketches, classes, similar_components(docs, members, percent, words))


def drop_near_duplicates(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with one row of every group of near copies, all columns as they are.

    Every row is judged by its own text, whatever its id: rows that repeat an
    id with different texts all stay, and of equal texts one row stays, also
    where ids are null. Rows without words all stay.
    """
    numbered = stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicate_components(numbered.select(F.col(_ROW).alias("doc_id"), "text"), percent)
    return numbered.join(found.where("not kept").select(F.col("doc_id").alias(_ROW)), _ROW, "left_anti").drop(_ROW)
