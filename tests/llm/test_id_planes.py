"""Id files against the ids that were written."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from quizkit.llm import id_planes
from quizkit.llm.id_planes import joined, planes, read_id_files, write_id_files
from quizkit.llm.vocabulary import load_encoding, ranks_path


@pytest.mark.parametrize("bits", [False, True])
def test_files_give_back_every_document(spark, make_docs, monkeypatch, tmp_path, bits):
    monkeypatch.setattr(id_planes, "BLOCK_IDS", 50)
    monkeypatch.setattr(id_planes, "FILE_IDS", 300)
    texts = [None, "", "one", "Two words # and signs <|endoftext|>", "long " * 400, *[f"text {i} é汉🙂" * (i % 9) for i in range(90)]]
    docs = make_docs([(3 * i - 20, t) for i, t in enumerate(texts)]).repartition(5)
    write_id_files(docs, str(tmp_path / "ids"), bits=bits)
    found = sorted(read_id_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in found] == [3 * i - 20 for i in range(len(texts))]
    encoding, start = load_encoding(ranks_path()), 0
    for r, text in zip(found, texts):
        ids = [*encoding.encode_ordinary(text or ""), 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    checked = {r.doc_id: r.ids_crc32 for r in read_id_files(spark, str(tmp_path / "ids"), checksums=True).collect()}
    assert checked == {r.doc_id: zlib.crc32(r.ids) for r in found}
    assert len(list((tmp_path / "ids").glob("part-*"))) > 5


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [1, 7, 8, 1000])
def test_planes_join_again(n, bits):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n).astype("<u4")
    rows = planes(ids, bits)
    assert len(rows) == (32 if bits else 4) and joined(rows, n).tolist() == ids.tolist()


def test_null_and_repeated_ids_and_empty_tables(spark, make_docs, tmp_path):
    write_id_files(make_docs([(5, "b"), (None, "x"), (5, "a b"), (5, "a b")]), str(tmp_path / "odd"))
    rows = sorted(read_id_files(spark, str(tmp_path / "odd")).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 2), (5, 2, 3), (5, 5, 3), (5, 8, 2)]
    write_id_files(make_docs([]), str(tmp_path / "none"))
    assert read_id_files(spark, str(tmp_path / "none")).collect() == []
