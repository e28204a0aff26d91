"""Bank audit, class metrics and multi-reference scores on hand-worked rows."""

from __future__ import annotations

from datetime import datetime
from math import exp, log

import pytest
from quizkit.operators import text_metrics as TM
from quizkit.sources.bank import audit


def test_every_fault_is_listed(spark):
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    good = ("The text.", "Why?", "one", "two", "three", "four", "a")
    rows = [(1, late, *good), (2, early, "the  TEXT. ", "why?", "One", "two", "three", "four", "0"), (3, late, *good),
            (4, early, "The text!", *good[1:]), (5, early, *good[:6], "E"), (6, late, *good[:6], None),
            (7, early, None, " ", "None", "none ", "", None, "b"), (8, early, *good[:5], "four ", "D")]
    bank = spark.createDataFrame(rows, "item_id long, loaded_at timestamp, article string, question string, option_a string, "
                                       "option_b string, option_c string, option_d string, answer string")
    assert sorted(map(tuple, audit(bank).collect()), key=str) == sorted(
        [(1, "repeated_item", 2), (3, "repeated_item", 2), (5, "invalid_key", None), (6, "invalid_key", None), (6, "repeated_item", 5),
         (7, "blank_article", None), (7, "blank_question", None), (7, "blank_option", None), (7, "equal_options", None)], key=str)


def test_several_references_clip_by_the_highest_count():
    # "the" is twice in one reference only; of the word pairs "the cat" matches, of three and four words none do.
    found = TM.multi_bleu(["the dog the", "the cat sat down here"], "the the cat the")
    assert found == pytest.approx(exp((log(3 / 4) + log(1 / 3) + log(log(4) / 10 / 2) + log(log(4) / 20 / 1)) / 4))
    assert TM.multi_bleu(["a b c d e f"], "a b c d") == pytest.approx(exp(1 - 6 / 4))
    assert TM.multi_bleu(["The"], "the dog") == TM.multi_bleu(["one"], "one") == TM.multi_bleu([], "one two") == 0


def test_pairs_share_the_references_of_their_item(spark):
    rows = [(1, 5, "question", "x", "old gold", None), (2, 5, "question", "x", "new text here now", "new text here now"),
            (3, 5, "question", "y", "old gold", "old gold"), (4, 5, "distractors", "y", "  ", "old gold")]
    pairs = spark.createDataFrame(rows, "pair_id long, item_id long, kind string, system string, reference string, hypothesis string")
    found = {(r.kind, r.system): r for r in TM.multi_reference_report(pairs).collect()}
    assert found["question", "x"].pairs == 2 and found["question", "x"].bleu == pytest.approx(0.5)
    assert found["question", "x"].rouge_l == pytest.approx(TM.rouge_l("old gold new text here now", "new text here now") / 2)
    assert found["question", "y"].bleu == pytest.approx((log(2) ** 2 / 200) ** 0.25) and tuple(found["distractors", "y"])[2:] == (1, 0, 0, 0)
