"""Tokenisation, packing and token files against a public tokenizer and exact round trips."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quizkit.llm import token_files
from quizkit.llm.byte_bpe import decode_ids, encode_texts, merge, merge_long, round_trip_digests
from quizkit.llm.packing import best_fit, match_runs, pack_documents
from quizkit.llm.vocabulary import load_encoding, load_ranks, ranks_path

# Made up for the test: contractions, runs of white space, several scripts, combining marks and long words.
ODD_TEXTS = [None, "", " ", "\n\n  x", "it's we'll I'M 'S 'tis ''s x''re", "a  b\t\tc \n d ", "３ ½ ⅷ 12345 ١٢٣", "naïve café é",
             "　全角　 文字", "🙂🙂 👩‍👩‍👧", "x" * 3000, "ab" * 900 + " " * 700 + "!" * 300, "<|endoftext|> plain", "\x00\x1c\x85 \xa0 z",
             " 's", "don't", "a'", "'", "'r", "'re", "x 've", "tail   "]


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(ranks_path())


def random_texts(n):
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "'s", "'ll", "'", "a", "Word", "99", "é", "汉", "!?", " ", "\U0001d7d8", "́"]
    return ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(n)]


def test_ids_equal_the_public_encoder(make_docs, encoding):
    texts = ODD_TEXTS + random_texts(300)
    for r in round_trip_digests(make_docs(texts)).collect():
        text = texts[r.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()), repr(text)


def test_corpus_ids_equal_the_public_encoder(corpus, encoding):
    found = {r.doc_id: (r.ids, r.offsets, bytes(r.decoded)) for r in decode_ids(encode_texts(corpus)).collect()}
    for r in corpus.collect():
        ids, offsets, decoded = found[r.doc_id]
        sizes = [len(encoding.decode_single_token_bytes(i)) for i in ids]
        assert ids == encoding.encode_ordinary(r.text or "")
        assert offsets == [sum(sizes[:i]) for i in range(min(len(ids), 50))] + offsets[50:]
        assert decoded.decode() == (r.text or "")


def test_both_ways_to_merge_agree():
    ranks, rng = load_ranks(ranks_path()), random.Random(8)
    for _ in range(200):
        word = bytes(rng.choices(b"abehnorst", k=rng.randrange(1, 90)))
        assert merge(word, ranks) == merge_long(word, ranks)


def test_packing_is_whole_gapless_and_tight(make_docs, encoding):
    rng = random.Random(6)
    texts = ODD_TEXTS + ["word " * rng.choice([3, 40, 300, 511, 700, 1023, 1024, 5000]) for _ in range(120)]
    rows = pack_documents(make_docs(texts)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*encoding.encode_ordinary(text or ""), 2], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024)))
        assert all(r.length == 1024 for r in own[1:])
        at = 0
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length])
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= best_fit_decreasing([r.length for r in rows], 1024) + 1


def test_long_runs_of_white_space_are_packed_and_counted(spark, make_docs, tmp_path):
    # Made up for the test.  Each space before the last is a token; line breaks merge in pairs.
    docs = make_docs([" " * 1_000_000 + "x", "\n" * 1_000_000 + "x", "short"])
    sizes = defaultdict(int)
    for r in pack_documents(docs).collect():
        sizes[r.doc_id] += r.length
    assert sizes == {0: 1_000_001, 1: 500_003, 2: 2}
    token_files.write_token_files(docs, str(tmp_path / "tokens"))
    assert sorted(r.n_tokens for r in token_files.count_tokens(spark, str(tmp_path / "tokens")).collect()) == [1, 500_002, 1_000_000]


def best_fit_decreasing(sizes, capacity):
    gaps = []
    for s in sorted(sizes, reverse=True):
        fitting = [g for g in gaps if g >= s]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - s)
    return len(gaps)


@pytest.mark.parametrize("sizes", [[1], [5] * 50, [51] * 9, [60, 40] * 20, list(range(1, 100)), [34, 33, 33] * 7])
def test_best_fit_is_close_to_the_sequential_one(spark, sizes):
    items = spark.createDataFrame(list(enumerate(sizes)), "id long, size int")
    rows = best_fit(items, 100).collect()
    assert sorted(r.id for r in rows) == list(range(len(sizes)))
    assert len({r.sequence_id for r in rows}) <= best_fit_decreasing(sizes, 100)


@pytest.mark.parametrize("seed", range(6))
def test_runs_of_equal_items_fit_as_single_ones_do(seed):
    rng = random.Random(seed)
    counts = {rng.randrange(1, 101): rng.randrange(1, 60) for _ in range(30)}
    room, packed = defaultdict(int), defaultdict(int)
    rows = match_runs(counts, 100).tolist()
    for (size, rank, each, sequence, offset), following in zip(rows, [*rows[1:], [0] * 5]):
        n = (following[1] if following[0] == size else counts[size]) - rank
        packed[size] += n
        for i in range(n):
            assert offset + (i % each + 1) * size <= 100
            room[sequence + i // each] += size
    assert packed == counts and max(room.values()) <= 100
    assert len(room) == best_fit_decreasing([s for s, n in counts.items() for _ in range(n)], 100)


def test_many_equal_items_take_no_more_steps(spark):
    items = spark.range(100_000).select("id", F.lit(1).alias("size"))
    rows = best_fit(items, 1024).agg(F.count("*"), F.count_distinct("sequence_id", "offset"), F.count_distinct("sequence_id")).first()
    assert tuple(rows) == (100_000, 100_000, 98) and len(match_runs({1: 10 ** 12, 7: 10 ** 9}, 1024)) < 10


def test_token_files_count_every_document(spark, make_docs, encoding, monkeypatch, tmp_path):
    texts = ODD_TEXTS + random_texts(60)
    for block, per_file in ((7, 9), (1 << 20, 20_000)):
        monkeypatch.setattr(token_files, "BLOCK_TOKENS", block)
        monkeypatch.setattr(token_files, "DOCUMENTS_PER_FILE", per_file)
        path = str(tmp_path / f"tokens{block}")
        token_files.write_token_files(make_docs(texts).coalesce(2), path)
        found = token_files.count_tokens(spark, path).orderBy("file", "document").collect()
        assert sorted(r.n_tokens for r in found) == sorted(len(encoding.encode_ordinary(t or "")) for t in texts)


def test_documents_may_run_over_blocks_and_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 4)
    end = token_files.END_OF_DOCUMENT
    for name, tokens in (("a", [1] * 9), ("b", [1, 1, end, end, 1]), ("c", [1] * 5 + [end] + [1] * 6)):
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes())
    found = token_files.count_tokens(spark, str(tmp_path)).orderBy("file", "document").collect()
    assert [(r.file[-1], r.document, r.n_tokens) for r in found] == [("b", 0, 11), ("b", 1, 0), ("c", 0, 6), ("c", 1, 6)]


def test_large_files_are_read_in_ranges(spark, monkeypatch, tmp_path):
    end = token_files.END_OF_DOCUMENT
    tokens = np.ones(36_000_000, "<u2")  # 72 MB: more than one range
    ends = np.append(np.arange(999_998, len(tokens), 1_700_001), len(tokens) - 1)
    tokens[ends] = end
    (tmp_path / "large, [1]").write_bytes(tokens.tobytes())
    monkeypatch.setattr(token_files, "WHOLE_FILE", 64 << 20, raising=False)
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 64 << 20)  # as if 2 GB, above which no file is read whole
    try:
        found = token_files.count_tokens(spark, str(tmp_path)).orderBy("document").collect()
        assert [r.n_tokens for r in found] == (np.diff(ends, prepend=-1) - 1).tolist()
        monkeypatch.setattr(token_files, "WHOLE_FILE", 8, raising=False)
        (tmp_path / "b").mkdir()
        (tmp_path / "b" / "prime").write_bytes(np.array([1, 1, end, end, 1, 1, 1], "<u2").tobytes())
        assert sorted(r.n_tokens for r in token_files.count_tokens(spark, str(tmp_path / "b")).collect()) == [0, 2, 3]
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_empty_tables(spark, make_docs, tmp_path):
    assert round_trip_digests(make_docs([])).count() == 0
    assert pack_documents(make_docs([])).count() == 0
    token_files.write_token_files(make_docs([]), str(tmp_path / "none"))
    assert token_files.count_tokens(spark, str(tmp_path / "none")).count() == 0
