"""Groups of spelling variants among the words of a corpus.

Every word is a path in a trie of all words, and read backwards it is a path in
a trie of all reversed words.  With the nodes of both tries numbered, a pair of
numbers (node of a prefix, node of a suffix) stands for a word with a place left
open between the two.  Words that share such a pair differ in that place only,
so an equality join of pairs finds exactly the words one edit apart.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizkit.llm.common import cut, whole_texts

# Latin letters as bytes of ISO 8859-1.
RUN = re.compile(rb"[A-Za-z\xC0-\xFF]+")
# Letters of a text that are searched at once.
WINDOW = 1 << 20
# Different words that a task counts, and nodes that it numbers, before it sends them on.
WORDS_AT_ONCE, NODES_AT_ONCE = 1 << 18, 1 << 20
# Each block numbers its nodes from a multiple of this; the numbers below it are for blocks' first words.
NODES_PER_BLOCK = 1 << 40


def latin_words(text: str) -> Iterator[list[bytes]]:
    """The words of ``text`` in ISO 8859-1, window by window, with A-Z in lower case."""
    letters = text.encode("latin-1", "replace").lower()  # what it cannot write becomes a question mark
    start = 0
    while start < len(letters):
        stop = min(start + WINDOW, len(letters))
        last = RUN.match(letters, stop - 1)
        stop = last.end() if last else stop
        yield RUN.findall(letters, start, stop)
        start = stop


def word_counts(docs: DataFrame, shortest: int = 7, text_col: str = "text") -> DataFrame:
    """(word, n) for every word of at least ``shortest`` letters, over all texts.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, of which only A-Z
    are lower-cased.  Null and empty texts have no words; repeated rows count
    each time.  Tasks count before the shuffle.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           pa.array(counts.values(), pa.int64())], ["word", "n"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for words in latin_words(text.as_py()):
                    counts.update(w for w in words if len(w) >= shortest)
                if len(counts) > WORDS_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    texts = whole_texts(docs.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text"))).select("text")
    return texts.mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Trie:
    """Numbers the nodes on the way to each word of a sorted list.

    A word shares the nodes of the longest prefix that it has in common with the
    word before it or with one of the ``known`` (word, nodes); the others are new.
    """

    def __init__(self, number: int, known: Iterable[tuple[str, np.ndarray]] = ()):
        self.number, self.known, self.last = number, list(known), []

    def nodes(self, word: str) -> np.ndarray:
        """Node numbers of all prefixes of ``word``, the empty one first."""
        shared, given = 0, np.zeros(0, np.int64)
        for other, nodes in self.last + self.known:
            depth = len(os.path.commonprefix([word, other])) + 1
            if depth > shared:
                shared, given = depth, nodes[:depth]
        new = np.arange(self.number, self.number + len(word) + 1 - shared)
        self.number += len(new)
        nodes = np.concatenate((given, new))
        self.last = [(word, nodes)]
        return nodes


def node_rows(ids: list[int], nodes: list[np.ndarray]) -> pa.RecordBatch:
    ends = pa.array(np.cumsum([0, *map(len, nodes)]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(nodes), pa.int64()))], ["id", "nodes"])


def trie_nodes(words: DataFrame) -> DataFrame:
    """(id, nodes) for (id, word), each word once: the trie nodes of all its prefixes.

    Words are sorted into blocks of neighbours, which number their nodes side by
    side.  Words of two blocks only share nodes on the way to a block's first
    word.  Those first words, one for each block, are numbered beforehand.
    """
    blocks = cut(words.repartitionByRange("word").select("id", "word", F.spark_partition_id().alias("block")), "trie_blocks")
    first = blocks.groupBy("block").agg(F.min("word").alias("word")).orderBy("block").collect()
    trie = Trie(0)
    known = {r.block: (r.word, trie.nodes(r.word)) for r in first}
    after = dict(zip(known, list(known.values())[1:]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, trie, ids, found, size = None, None, [], [], 0
        for batch in batches:
            for block, id_, word in zip(*(batch.column(c).to_pylist() for c in ("block", "id", "word"))):
                if block != current:
                    current = block
                    trie = Trie((block + 1) * NODES_PER_BLOCK, [known[block], *([after[block]] if block in after else [])])
                ids.append(id_)
                found.append(trie.nodes(word))
                size += len(word)
                if size > NODES_AT_ONCE:
                    yield node_rows(ids, found)
                    ids, found, size = [], [], 0
        if ids:
            yield node_rows(ids, found)

    return (blocks.repartition("block").sortWithinPartitions("block", "word").select("block", "id", "word")
            .mapInArrow(work, "id long, nodes array<long>"))


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for the words of (id, word, n) that are one letter from another.

    One letter is inserted, deleted or replaced.  ``best`` is the (n, id) of the
    near word of largest n, ties to the smallest id.  A pair of nodes has at most
    one word for each letter of the alphabet, so no key is hot.
    """
    after = trie_nodes(words.select("id", F.reverse("word").alias("word"))).select("id", F.reverse("nodes").alias("after"))
    nodes = words.select("id", "n").join(trie_nodes(words.select("id", "word")), "id").join(after, "id")
    pair = lambda before, after: F.struct(before.alias("before"), after.alias("after"))
    length = F.size("nodes") - 1
    skipped = F.zip_with(F.slice("nodes", F.lit(1), length), F.slice("after", F.lit(2), length), pair)
    nodes = cut(nodes.select("id", "n", skipped.alias("skipped"), F.zip_with("nodes", "after", pair).alias("between")), "trie_pairs")
    one = nodes.select("id", "n", F.inline("skipped"))
    other = (nodes.select(F.col("id").alias("id2"), F.col("n").alias("n2"), F.lit(False).alias("longer"), F.inline("skipped"))
             .unionByName(nodes.select(F.col("id").alias("id2"), F.col("n").alias("n2"), F.lit(True).alias("longer"), F.inline("between"))))
    link = lambda a, n, b: F.struct(F.col(a).alias("id"), F.col(n).alias("n"), F.col(b).alias("near"))
    # Replaced letters meet from both sides; a longer word meets the shorter one once.
    links = F.when(F.col("longer"), F.array(link("id", "n2", "id2"), link("id2", "n", "id"))).otherwise(F.array(link("id", "n2", "id2")))
    return (one.join(other, ["before", "after"]).where("id <> id2").select(F.inline(links))
            .groupBy("id").agg(F.count_distinct("near").alias("n_near"), F.max(F.struct("n", (-F.col("near")).alias("id"))).alias("best"))
            .select("id", "n_near", F.struct("best.n", (-F.col("best.id")).alias("id")).alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(id, root) for (id, form): where the forms lead in the end.

    Each round doubles the steps taken.  Forms must not lead in circles.
    """
    roots = cut(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        step = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if roots.join(step, "root", "left_semi").isEmpty():
            return roots
        roots = cut(roots.join(step, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """Every word of (word, n) with the form that it is probably a misspelling of.

    Words are near if one letter is inserted, deleted or replaced.  A word's
    ``form`` is its near word of largest n, ties to the first in code-point
    order, if that n is at least ``times`` (over 1) the word's own; else null.
    ``root`` is the last of a chain of forms, or the word itself.  Returns
    (word, form, root, n, n_near, form_n).  Each word must be listed once.
    """
    # Ids rise with the words, so the smallest id is the first word.
    words = cut(counts.select("word", "n").repartitionByRange("word").sortWithinPartitions("word")
                .withColumn("id", F.monotonically_increasing_id()), "words")
    near = cut(near_words(words).join(words.select("id", "n"), "id")
               .select("id", "n_near", F.when(F.col("best.n") >= times * F.col("n"), F.col("best")).alias("form")), "near_words")
    forms = near.where("form is not null").select("id", F.col("form.id").alias("form"), F.col("form.n").alias("form_n"))
    named = lambda name: words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"))
    variants = forms.join(last_forms(forms), "id").join(named("form"), "form").join(named("root"), "root")
    return (words.join(near.select("id", "n_near"), "id", "left")
            .join(variants.select("id", "form_word", "root_word", "form_n"), "id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
