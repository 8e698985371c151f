"""The corpus operators against plain restatements, round trips and odd rows."""

import random
import zlib
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sirenflow.llm import byte_bpe, components, near_duplicates, packing, posting_lists, quality_classifier, quality_rules
from sirenflow.llm import secret_scan, separator_scan, similar_sets, token_shards, url_rules
from sirenflow.llm.components import connected_components
from sirenflow.llm.line_field import fit_on_sample
from sirenflow.llm.storage import stored, tokenizer_file
from sirenflow.session import scratch_path

WORDS = "word_bpe_49k.json"
# Made up: a repeated row, a null id, null, empty and blank texts, a long one, and a column named like a result.
ODD = [
    (3, "The quick brown fox, it's 10 o'clock!\nNext line.", "x"),
    (3, "The quick brown fox, it's 10 o'clock!\nNext line.", "x"),
    (None, "no id here", None),
    (1, None, None),
    (2, "", "y"),
    (4, " \n\t ", None),
    (7, "日本語 and ΣΑΣ <|endoftext|> end", "z"),
    (9, "long word " * 9000, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score string")


def prose_and_junk():
    """60 texts of each, made up."""
    rng = random.Random(0)
    prose = [" ".join(rng.choice(["sun", "moon", "tree", "over", "lake", "bird", "stone", "wind"]) + str(rng.randint(0, 9) or "") for _ in range(30)) for _ in range(60)]
    junk = [" ".join([w.upper() + "!!"] * 30) for w in ("buy", "win", "free", "click")] * 15
    return list(enumerate(prose + junk))


@pytest.fixture(scope="module")
def field(spark):
    docs = spark.createDataFrame(prose_and_junk(), "doc_id long, text string")
    return fit_on_sample(docs, docs.select("doc_id", F.when(F.col("doc_id") < 60, 1).otherwise(0).alias("quality")))


def reference_ids(text):
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(tokenizer_file(WORDS)).encode(text or "", add_special_tokens=False).ids
    return array("I", [*ids, 1]).tobytes()


def test_token_files_round_trip_and_single_reads(spark, odd):
    folder = scratch_path(spark, "shards")
    token_shards.write_token_shards(odd, folder, tokenizer_file(WORDS))
    rows = token_shards.read_token_shards(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((i for i, _, _ in ODD), key=lambda i: -1 if i is None else i)
    texts = {i: t for i, t, _ in ODD}
    assert all(bytes(r.tokens) == reference_ids(texts[r.doc_id]) for r in rows)
    assert [r.start for r in rows] == [sum(len(x.tokens) // 4 for x in rows[:k]) for k in range(len(rows))]
    assert [r.start for r in token_shards.read_token_shards(spark, folder, [7]).collect()] == [r.start for r in rows if r.doc_id == 7]


def test_token_files_of_an_empty_table(spark, odd):
    folder = scratch_path(spark, "no-shards")
    token_shards.write_token_shards(odd.limit(0), folder, tokenizer_file(WORDS))
    assert token_shards.read_token_shards(spark, folder).count() == 0


def test_damaged_frame_is_reported(tmp_path):
    import zstandard

    frames = [zstandard.compress(bytes([i]) * 8) for i in range(3)]
    table = [(len(f) + 8, 8, token_shards._checksum(bytes([i]) * 8)) for i, f in enumerate(frames)]
    table[1] = (*table[1][:2], 0)
    path = tmp_path / "part-0"
    path.write_bytes(b"".join(f + token_shards.EMPTY_FRAME for f in [*frames, token_shards._tail([5, 6, 7], table)]))
    with token_shards.open_input(str(path)) as file:
        ids, found = token_shards._read_tail(file, path.stat().st_size)
        assert ids.tolist() == [5, 6, 7]
        assert [k for k, _ in token_shards._read_frames(file, found, np.array([0, 2]))] == [0, 2]
        with pytest.raises(ValueError, match="damaged"):
            list(token_shards._read_frames(file, found, np.array([1])))


def test_byte_tokens_equal_the_library_in_small_leaves():
    encoder = byte_bpe.ByteEncoder(tokenizer_file("byte_bpe_multi_50k.tiktoken"), leaf_chars=5)
    rng = random.Random(2)
    parts = ["a", "the", "'", "s", "re", " ", "  ", "\n", "1", "é", "!", "日", "　", "\x85", "'ll", "xxxxx", "😀"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 50)))
        ids = encoder.encode(text)
        assert ids == encoder._library.encode_ordinary(text) and encoder.decode(ids) == text.encode()


def test_token_borders_in_every_script():
    encoder = byte_bpe.ByteEncoder(tokenizer_file("byte_bpe_multi_50k.tiktoken"), leaf_chars=3)
    rng = random.Random(5)
    parts = ["日本語", "。", "、", "한글", "ก", "ำ", "Ж", "\u0301", "٣", "½", "Ⅷ", " ", "\xa0", "\x1c", "\x1f", "\r\n", "'", "s", "!", "_"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        assert encoder.encode(text) == encoder._library.encode_ordinary(text)


def test_byte_tokens_of_odd_rows(odd):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(odd, ranks), ranks).collect()
    assert sorted(bytes(r.decoded) for r in rows) == sorted((t or "").encode() for _, t, _ in ODD)


def test_packing_places_every_piece_once(spark, odd):
    placed = packing.pack(packing.token_pieces(odd, tokenizer_file(WORDS), 512), 512).collect()
    assert sum(r.length for r in placed) == sum(len(reference_ids(t)) // 4 for _, t, _ in ODD)
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 512
    whole = reference_ids(ODD[-1][1])
    assert {zlib.crc32(r.tokens) for r in placed if r.doc_id == 9 and r.piece == 1} == {zlib.crc32(whole[2048:4096])}


def test_packed_pieces_hold_the_ids_of_their_documents(spark, odd, monkeypatch):
    monkeypatch.setattr(packing, "BATCH_BYTES", 5000)
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {}
    for r in packing.pack(packing.token_pieces(docs, tokenizer_file(WORDS), 512), 512).orderBy("doc_id", "piece").collect():
        assert len(r.tokens) == 4 * r.length and len(found.get(r.doc_id, b"")) == 4 * r.start
        found[r.doc_id] = found.get(r.doc_id, b"") + r.tokens
    assert found == {i: reference_ids(t) for i, t, _ in ODD if i is not None}


def test_packing_odd_lengths_and_closeness_to_the_bound(spark):
    rows = spark.createDataFrame([(n,) for n in [None, 0, 11, 10, 4, 6, 6, 4]], "length int")
    placed = packing.pack(rows, 10).collect()
    assert sum(r.sequence_id is None for r in placed) == 3 and len({r.sequence_id for r in placed} - {None}) == 3
    assert packing.pack(rows.limit(0), 10).count() == 0
    sizes = np.bincount(np.random.default_rng(0).integers(1, 400, 5000), minlength=1001)
    places = packing.plan_places(sizes, 1000)
    ends = np.append(places[1:, 0], sizes.sum())
    assert (places[:, 1] + ends - places[:, 0]).max() <= 1.01 * (sizes * np.arange(1001)).sum() / 1000


def brute_components(rows, percent):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = {i: shingles(t) for i, t in rows}
    found = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    found[a] = found[b] = min(found[a], found[b])
    return found


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_ROWS", 8)
    rng, vocabulary = random.Random(5), [f"w{i}" for i in range(500)]
    base = rng.choices(vocabulary, k=150)
    rows = [(0, None), (1, " "), (2, "two words"), (3, "TWO words"), (4, "x")]
    for i in range(5, 70):
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(150)] = rng.choice(vocabulary)
        rows.append((i, " ".join(words if i % 7 else rng.choices(vocabulary, k=60))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(docs, 85).collect()}
    assert found == brute_components(rows, 85)


def test_rows_outside_buckets_are_left_out_before_the_join(spark):
    docs = spark.range(-20_000, 20_000).selectExpr("if(id % 1000 = 1, null, id) as doc_id", "string(id) as text")
    ids = spark.range(-20_000, 20_000, 10).selectExpr("id as doc_id")
    left = [r.doc_id for r in similar_sets.likely_rows(docs.unionByName(docs), ids).collect()]
    wanted = [i for i in left if i is not None and i % 10 == 0]
    assert sorted(wanted) == sorted(2 * list(range(-20_000, 20_000, 10)))
    assert len(left) - len(wanted) < 0.15 * 2 * 36_000


def test_near_duplicates_of_odd_rows(spark, odd):
    found = near_duplicates.near_duplicate_components(odd).collect()
    assert len(found) == len(ODD) and all(r.kept for r in found)
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == len(ODD) - 1
    assert near_duplicates.drop_near_duplicates(odd.limit(0)).count() == 0


def test_removal_judges_every_row_by_its_own_text(spark):
    base = " ".join(f"w{i}" for i in range(200))
    # Made up: id 2 stands for a near copy and for a text of its own.
    rows = [(1, base), (2, base + " end"), (2, "a text that nothing else resembles at all"), (None, base), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.text or "" for r in near_duplicates.drop_near_duplicates(docs).collect()))
    assert kept[:3] == ["", "", "a text that nothing else resembles at all"] and len(kept) == 4


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(99, i) for i in range(100, 130)] + [(5, 5), (None, 4), (11, 10)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 99 for i in range(99, 130)}


def test_components_of_stars_are_found_without_a_step(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or stored(df, name))
    edges = [(i % 3, i) for i in range(3, 30)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: i % 3 for i in range(30)} and len(written) == 1


def test_quality_keeps_prose_and_drops_junk(odd, field):
    assert quality_classifier.quality_score("sun over the lake and moon1 by tree4", field) > 0.7
    assert quality_classifier.quality_score("SALE!! " * 30, field) < 0.3
    assert {r.score for r in quality_classifier.score_documents(odd.where("doc_id in (1, 2, 4)"), field).collect()} == {0.0}
    assert quality_classifier.keep_good(odd, field).columns == odd.columns
    assert quality_classifier.keep_good(odd.limit(0), field).count() == 0


def test_classifier_stage_learns_from_documents_that_are_gone(spark, tmp_path):
    docs = spark.createDataFrame(prose_and_junk(), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", F.when(F.col("doc_id") < 60, 1).otherwise(0).alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    left = docs.where("doc_id < 60").unionByName(docs.where("doc_id = 60").withColumn("doc_id", F.lit(1000).cast("long")))
    kept = corpus_pipeline.quality_classifier_stage(spark, left, str(tmp_path)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == list(range(60))


def test_rule_counts(odd, field):
    text = "a b c d e\na b c d e\n#x |"
    found = quality_rules.inspect(text, field)
    assert found[:6] == (12, 13, 2, 1, 10, True)
    assert quality_rules.repeated_words(b"a a a a a a a".split()) == 7
    assert quality_rules.inspect(None, field)[:6] == (0, 0, 0, 0, 0, True)
    assert quality_rules.inspect_documents(odd, field).count() == len(ODD)
    assert quality_rules.keep_passing(odd.limit(0), field).count() == 0


def test_secrets(odd):
    # All values are made up for this test.
    import base64
    import json

    def der(tag, data):
        return bytes([tag]) + (bytes([len(data)]) if len(data) < 128 else b"\x81" + bytes([len(data)])) + data

    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([k] * 9)) for k in range(1, 9)))
    plain = [base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in ({"alg": "HS256"}, {"sub": "me"})]
    text = f"é Password: 'abcdef1' pin token=ab12 {base64.b64encode(key).decode()} or {key.hex()} {'.'.join(plain)}.{'s' * 20}"
    kinds = [(k, text[a:b][:9]) for k, a, b in secret_scan.find_secrets(text)]
    assert kinds == [
        ("assign", "Password:"), ("key", base64.b64encode(key).decode()[:9]), ("hex", key.hex()[:9]), ("key", key.hex()[:9]), ("token", plain[0][:9]),
    ]
    assert secret_scan.find_secrets("Q" * 64 + " paſſword=abcdefgh " + "a.b.c") == []
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(odd).collect()}
    assert masked == {i: t for i, t, _ in ODD}
    assert secret_scan.mask("x secret=abcdefg y", secret_scan.find_secrets("x secret=abcdefg y")) == "x <assign> y"
    assert secret_scan.scan_documents(odd).where("size(secrets) > 0").count() == 0


def test_keys_in_lines_end_by_their_own_lengths():
    # All keys are made up for this test.
    import base64

    def field(data):
        return len(data).to_bytes(4, "big") + data

    for size in range(90, 96):  # with and without padding
        ec = b"\x30" + bytes([size + 5]) + b"\x02\x01\x01\x04" + bytes([size]) + bytes(range(size))
        openssh = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4, "big") + field(b"p" * 40) + field(b"k" * size)
        for key in (ec, openssh):
            packed = base64.b64encode(key).decode()
            lines = "\n".join(packed[i : i + 64] for i in range(0, len(packed), 64))
            for after in ("\n-----END PRIVATE KEY-----", "\nmore words", "", " x"):
                text = f"-----BEGIN PRIVATE KEY-----\n{lines}{after}"
                assert [(k, text[a:b]) for k, a, b in secret_scan.find_secrets(text)] == [("key", lines)]
            assert secret_scan.find_secrets(packed[:-8]) == []
    assert secret_scan.find_secrets("MEAA" * 20) == []


def test_keys_in_other_layouts():
    # All keys are made up for this test.
    import base64

    for size in (90, 91, 92):
        key = b"\x30" + bytes([size + 5]) + b"\x02\x01\x01\x04" + bytes([size]) + bytes(range(size))
        packed = base64.b64encode(key).decode()
        lines = [packed[i : i + 64] for i in range(0, len(packed), 64)]

        def keys(text):
            return [text[a:b] for k, a, b in secret_scan.find_secrets(text) if k == "key"]

        for gap in ("\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t"):
            written = gap.join(lines)
            assert keys(f'{{"pem": "-----BEGIN PRIVATE KEY-----{gap}{written}{gap}-----END PRIVATE KEY-----{gap}"}}') == [written]
        whole = "\n".join(lines)
        for before in ("0123456789" * 4, "-" * 60, "see /" + "long/" * 12 + "path", "MEAA" * 16):
            assert keys(f"{before}\n{whole}\nend") == [whole]
        bare = whole.rstrip("=")
        assert keys(f"{bare}\n{bare}\n{bare}") == [bare] * 3
        assert keys(f"x {key.hex().upper()} y") == [key.hex().upper()]
        assert secret_scan.mask(f"a\n  {whole}", secret_scan.find_secrets(f"a\n  {whole}")) == "a\n  <key>"


def test_secret_scan_reads_long_runs_once():
    import time

    start = time.monotonic()
    assert secret_scan.find_secrets("eyJ." + "Ab-" * 700_000) == []
    assert secret_scan.find_secrets("password " * 200_000 + "ey" * 500_000) == []
    assert secret_scan.find_secrets(("MIIEpAIBAAKCAQEA" * 4 + "\n") * 20_000) == []
    assert time.monotonic() - start < 20


def test_separator_scan_stitches_blocks(spark, tmp_path):
    rng = np.random.default_rng(3)
    for name, closed in (("a", True), ("b", False)):
        ids = rng.integers(0, 12, 5000).astype("<u2")
        ids[2000:3000] = 7  # a document longer than several blocks
        ids[-1] = 0 if closed else 5
        (tmp_path / name).write_bytes(ids.tobytes())
    (tmp_path / "c").write_bytes(b"")
    found = separator_scan.document_lengths(spark, str(tmp_path), 0, 2, block_bytes=64).orderBy("path", "position").collect()
    for name in "ab":
        ids = np.fromfile(tmp_path / name, "<u2")
        ends = [*(np.flatnonzero(ids == 0) + 1), *([] if ids[-1] == 0 else [len(ids)])]
        rows = [r for r in found if r.path.endswith("/" + name)]
        assert [r.position for r in rows] == list(range(len(ends)))
        assert [r.start + r.n_tokens for r in rows] == ends and [r.start for r in rows] == [0, *ends[:-1]]
        assert [r.closed for r in rows] == [True] * (len(ends) - 1) + [bool(ids[-1] == 0)]


def test_fixed_and_mined_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    labelled = [(f"http://spam{i % 3}.example.org/win/{i}", True) for i in range(60)] + [(f"http://site{i % 9}.example.org/en/{i}", i % 10 == 0) for i in range(200)]
    mined = url_rules.mine_rules(spark.createDataFrame([*labelled, (None, True), ("http://a.org", None)], "url string, bad boolean"))
    assert frozenset(["path=win"]) in mined and not any("path=en" in r for r in mined)
    urls = ["http://A.example.com/en/1", "https://www.example.com/en/x?q", "http://notexample.com/en/1", "http://x.org/win/9", "http://x.org/en/9", "x.org/win/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r.rule, r.verdict) for r in url_rules.judge_pages(pages, rules, mined).orderBy("page_id").collect()]
    assert found == [("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("com/", "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert url_rules.mine_rules(spark.createDataFrame([], "url string, bad boolean")) == []


def test_url_rules_of_pages_with_long_queries(spark):
    query = "&".join(f"q{k}=1" for k in range(30))
    # Made up: pages of one template, bad on one host's path only.
    pages = [(f"http://h{i % 2}.test/{'a' if i % 4 < 2 else 'b'}/?{query}", i % 4 == 0) for i in range(180)]
    found = url_rules.mine_rules(spark.createDataFrame(pages, "url string, bad boolean"))
    assert frozenset(["host=h0", "path=a"]) in found and len(found) < 5


def test_results_replace_columns_of_their_names(spark):
    items = spark.createDataFrame([(1, 9, 9), (2, 8, 8)], "length int, offset int, sequence_id int")
    assert sorted(r.offset for r in packing.pack(items, 3).collect()) == [0, 2]
    encoded = byte_bpe.encode_documents(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode_documents(encoded.withColumn("decoded", F.lit(1)), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert bytes(decoded.first().decoded) == b"some text"


def test_url_rules_of_few_pages_among_many(spark, monkeypatch):
    n = F.col("id")
    bad_host = F.when(n < 25, F.lit("http://bad.test/a/")).when(n < 50, F.lit("http://mixed.test/bad/")).when(n < 100, F.lit("http://mixed.test/good/"))
    also_good = F.when((n >= 100) & (n < 150), F.lit("http://other.test/bad/")).otherwise(F.lit("http://fine.test/b/"))
    pages = spark.range(60_000).select(F.concat(F.coalesce(bad_host, also_good), n.cast("string")).alias("url"), (n < 50).alias("bad"))
    mined = url_rules.mine_rules(pages)
    assert set(mined) == {frozenset(["host=bad"]), frozenset(["path=a"]), frozenset(["host=mixed", "path=bad"])}
    monkeypatch.setattr(url_rules, "MOST_RULES", 2)
    with pytest.raises(ValueError, match="rules"):
        url_rules.mine_rules(pages)


def test_nearest_vectors_recall_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "LIST_ROWS", 300)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 24)).astype(np.float32)
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in posting_lists.nearest(table, table.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    exact = {q: np.lexsort((np.arange(2000), -scores[q].round(9)))[:10].tolist() for q in range(0, 2000, 50)}
    assert found.keys() == exact.keys() and found[50] == exact[50] == list(range(51, 61))
    assert np.mean([len(set(found[q]) & set(exact[q])) / 10 for q in exact]) >= 0.9
    assert posting_lists.nearest(table.where("vec_id > 4000"), table, 10).count() == 0


def test_nearest_vectors_recall_with_many_lists_from_few_rows(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "SAMPLE_ROWS", 1500)
    monkeypatch.setattr(posting_lists, "LIST_ROWS", 40)
    x = np.random.default_rng(4).normal(size=(8000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in posting_lists.nearest(table, table.where("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = x[::20] @ x.T
    scores[np.arange(400), np.arange(0, 8000, 20)] = -np.inf
    exact = np.argsort(-scores, axis=1)[:, :10]
    assert np.mean([len(found[20 * q] & set(near.tolist())) / 10 for q, near in enumerate(exact)]) >= 0.9
