"""Text, quiz and text-score rules on small passages worked out by hand."""

from __future__ import annotations

from math import exp, log

import pytest
from pyspark.sql import functions as F

from quizkit.functions import text as T
from quizkit.operators import options as O
from quizkit.operators import profiling as PR
from quizkit.operators import text_metrics as TM
from quizkit.sources.tables import read_word_lists

ITEM = "item_id long, article string, question string, a string, b string, c string, d string, answer string"


@pytest.fixture(scope="module")
def words(spark, sf0001):
    return read_word_lists(spark, sf0001)


def test_cleaning_and_expansion(spark):
    assert spark.range(1).select(T.clean(F.lit(" Hello,   WORLD!!! "))).first()[0] == "hello world"
    item = spark.createDataFrame([(1, "Mina read a book.", "What did Mina read?", "a book", "a map", "a sign", "a letter", "A")], ITEM)
    rows = {r.opt_label: r for r in O.expand_options(item).collect()}
    assert {x: r.label for x, r in rows.items()} == {"A": 1, "B": 0, "C": 0, "D": 0}
    assert rows["A"].combined == "article mina read a book question what did mina read option a book"


def test_lexical_features(spark):
    item = spark.createDataFrame([(1, "mina read a book", "what did mina read", "book", "", "", "", "A")], ITEM)
    row = O.lexical_features(item).where("opt_label = 'A'").first()
    assert tuple(row)[2:] == pytest.approx((1.0, 0.0, 0.5, 0.04, 0.4, 0.1))


@pytest.mark.parametrize("third, letter, score", [("bus", "A", 0.01), ("flowers", "C", 0.5)])
def test_the_first_option_wins_ties(spark, third, letter, score):
    item = spark.createDataFrame([(1, "The boy planted flowers in the garden.", "Where did he plant flowers?",
                                   "garden", "kitchen", third, "river", "A")], ITEM)
    row = O.predict_option(item).first()
    assert (row.predicted, row.hit) == (letter, letter == "A") and row.score == pytest.approx(score)


def test_scores_of_text_pairs(spark):
    rows = [(1, "the cat sat on the mat", "the cat sat on the mat"), (2, "the cat sat", "The cat ran"), (3, "a b", None), (4, "x", "y")]
    pairs = spark.createDataFrame(rows, "pair_id long, reference string, hypothesis string")
    bleu = {r.pair_id: r.bleu for r in TM.bleu_scores(pairs).collect()}
    assert bleu == {1: pytest.approx(1.0), 2: pytest.approx(exp((log(2 / 3) + log(1 / 2) + 2 * log(0.1)) / 4)), 3: 0.0, 4: 0.0}
    assert {r.pair_id: r.rouge_l for r in TM.rouge_l_scores(pairs).collect()} == {1: 1.0, 2: pytest.approx(2 / 3), 3: 0.0, 4: 0.0}
    meteor = {r.pair_id: r.meteor for r in TM.meteor_scores(pairs, {"ran": {"sat"}}).collect()}
    assert meteor == {1: pytest.approx(1 - 0.5 / 6 ** 3), 2: pytest.approx(1 - 0.5 / 3 ** 3), 3: 0.0, 4: 0.0}


def test_a_repeated_word_takes_the_place_that_keeps_words_together():
    # "the" could match the first place, which would part it from "dog".
    assert TM.align(TM.word_matches("the dog".split(), "the cat saw the dog".split(), {})) == (2, 1)
    assert TM.align(TM.word_matches("the the a".split(), "a the".split(), {})) == (2, 2)
    assert TM.align(TM.word_matches("walks on".split(), "on walking".split(), {})) == (2, 2)
    assert TM.align([]) == (0, 0)


def test_histogram_bins_are_closed_at_the_top_only(spark):
    values = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 2.5, 5, 9.99, 10, 10)], "v double")
    rows = sorted(PR.histogram(spark, values, "words", 4).collect(), key=lambda r: r.bin)
    assert [r.n for r in rows] == [3, 1, 1, 3]
