"""Raw CSV files to items: headers, quoting, keys and splits."""

from __future__ import annotations

import pytest
from quizkit.plans.bank_jobs import prepare_csv_bank
from quizkit.sources.bank import MissingColumnsError


def test_files_with_other_headers_and_quoted_text(spark, tmp_path):
    (tmp_path / "in/deep").mkdir(parents=True)
    (tmp_path / "in/a.csv").write_text(
        'id,article,question,A,B,C,D,answer\n'
        'x1,"He said ""no"".\n\nThen, left.",Who?, a ,None,"",,b\n'
        'x2,Other text,Q,1,2,3,4,E\n')
    (tmp_path / "in/deep/b.csv").write_text(
        ' Answer ,more,Story,query,choice_a,choice_b,choice_c,choice_d\n'
        '3,z,"he SAID no then left","",p,q,r,\\s\n')
    rows = {r.answer: r for r in prepare_csv_bank(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out")).collect()}
    assert set(rows) == {"B", "D"} and rows["B"].split == rows["D"].split
    assert tuple(rows["B"])[3:] == ('He said "no".\n\nThen, left.', "Who?", " a ", "None", "", None, "B") and rows["B"].id == "x1"
    assert tuple(rows["D"])[3:] == ("he SAID no then left", "", "p", "q", "r", "\\s", "D") and rows["D"].id == str(rows["D"].item_id)
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out/report")).collect()] == [(rows["B"].split, 2)]


def test_missing_columns_and_useless_keys_fail(spark, tmp_path):
    for name, text, error in (("no_columns", "article,question,A,B,C\na,b,c,d,e\n", MissingColumnsError),
                              ("no_rows", "article,question,A,B,C,D,answer\na,q,1,2,3,4,E\n", ValueError)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_text(text)
        with pytest.raises(error, match="D, answer" if error is MissingColumnsError else "usable"):
            prepare_csv_bank(spark, str(tmp_path / name))
