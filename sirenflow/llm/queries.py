"""The corpus operators applied to whole stored tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm import (
    byte_bpe,
    jaccard_join,
    near_duplicates,
    packing,
    periodic_runs,
    posting_lists,
    quality_classifier,
    quality_rules,
    ranked_search,
    secret_scan,
    token_shards,
    url_rules,
)
from sirenflow.llm.line_field import LineField, fit_on_sample
from sirenflow.llm.storage import table, tokenizer_file
from sirenflow.session import scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
COPY_PERCENT = 85


def indexed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document to seekable token files and digest what they hold."""
    folder = scratch_path(spark, "token-shards")
    token_shards.write_token_shards(table(spark, data_dir, "documents"), folder, tokenizer_file(WORD_VOCABULARY))
    read = token_shards.read_token_shards(spark, folder)
    return read.select("doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, pack the pieces into sequences and digest their ids."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"), tokenizer_file(WORD_VOCABULARY))
    placed = packing.pack(pieces)
    return placed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def is_held_out() -> Column:
    """Documents whose labels are for testing only, a quarter by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def trained_field(spark: SparkSession, data_dir: str) -> LineField:
    """A line field fitted to labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").where(~is_held_out())
    return fit_on_sample(table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a field learned from the labels."""
    scores = quality_classifier.score_documents(table(spark, data_dir, "documents"), trained_field(spark, data_dir))
    good = F.col("score") >= quality_classifier.GOOD_FROM
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", good.cast("int").alias("predicted"))


def rule_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, content share and verdict of the quality rules for every document."""
    found = quality_rules.inspect_documents(table(spark, data_dir, "documents"), trained_field(spark, data_dir))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"
    )


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85% of their word shingles."""
    return near_duplicates.near_duplicate_components(table(spark, data_dir, "documents"), COPY_PERCENT)


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85% of their four-word shingles, without fail."""
    return jaccard_join.jaccard_components(table(spark, data_dir, "documents"), COPY_PERCENT, words=4)


def byte_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-level tokens, decode them, and digest both."""
    ranks = tokenizer_file(BYTE_RANKS)
    both = byte_bpe.decode_documents(byte_bpe.encode_documents(table(spark, data_dir, "documents"), ranks), ranks)
    return both.select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets of every document."""
    found = secret_scan.scan_documents(table(spark, data_dir, "documents"))
    by_pattern = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in by_pattern]
    base = F.filter("secrets", lambda s: s["kind"].isin(*by_pattern))
    return found.select("doc_id", *counts, F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


# Fixed verdicts on pages, by host and path.
PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's url by fixed rules, then by rules mined from labelled pages.

    A page shows the document whose number its url ends in, and takes its label.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    shown = F.regexp_extract("url", r"/(\d+)(?:\.\w+)?/?(?:[?#].*)?$", 1).try_cast("long").alias("doc_id")
    labels = table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    mined = url_rules.mine_rules(pages.select("url", shown).join(labels, "doc_id").select("url", "bad"))
    return url_rules.judge_pages(pages, PAGE_RULES, mined)


QUERY_EVERY = 20
NEIGHBOURS = 20


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return posting_lists.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Digest every document's runs and collapsed text, and show its most repeated run."""
    found = periodic_runs.collapse_runs(docs)
    # Ties between equal shares go to the smallest start, then the smallest period.
    order = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("share"), -r["start"], -r["period"], r.alias("run")))
    most = F.array_max(order)["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find test items in the corpus."""
    return ranked_search.best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
