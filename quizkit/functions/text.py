"""Column expressions for the three tokenizers and the text rules.

Everything here returns a ``Column`` built from Spark's own string, regex and
higher-order array functions, so it runs inside the JVM with no Python per row.

Three tokenizers are used and they are not interchangeable:

* raw:   lower-case, split on white space, punctuation kept (``re-read.``)
* clean: as raw after deleting ASCII punctuation (``reread``)
* term:  lower-cased runs of two or more word characters (``re``, ``read``)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.split() sees it; \x1c-\x1f are
# separators to Python but not to Java's \s.
WS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)[\s\x1c-\x1f]+"
# The 32 ASCII punctuation characters: !"#$%&'()*+,-./ :;<=>?@ [\]^_` {|}~
ASCII_PUNCT = r"[!-/:-@\[-`{-~]"
# Runs of two or more word characters (letters, digits, underscore).
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# A sentence ends at white space that directly follows . ! or ?
SENTENCE_BREAK = r"(?U)(?<=[.!?])[\s\x1c-\x1f]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")


def clean(c: Column | str) -> Column:
    """Null to empty, lower-case, delete ASCII punctuation, collapse white space."""
    c = F.lower(F.coalesce(col_of(c), F.lit("")))
    c = F.regexp_replace(c, ASCII_PUNCT, "")
    c = F.regexp_replace(c, WS_RUN, " ")
    return F.trim(c)


def split_ws(c: Column | str) -> Column:
    """White-space tokens of a text, empties dropped; null gives an empty array."""
    parts = F.split(F.coalesce(col_of(c), F.lit("")), WS_RUN)
    return F.filter(parts, lambda t: t != "")


def raw_tokens(c: Column | str) -> Column:
    return split_ws(F.lower(col_of(c)))


def clean_tokens(c: Column | str) -> Column:
    """Tokens of the cleaned text (it has single spaces only)."""
    return F.filter(F.split(clean(c), " "), lambda t: t != "")


def clean_words(c: Column | str) -> Column:
    """Each white-space token of a text cleaned; those of punctuation only are empty."""
    spaced = F.trim(F.regexp_replace(F.coalesce(col_of(c), F.lit("")), WS_RUN, " "))
    return F.split(F.regexp_replace(F.lower(spaced), ASCII_PUNCT, ""), " ")


def word_count(c: Column | str) -> Column:
    return F.size(split_ws(c))


def term_tokens(c: Column | str) -> Column:
    """Lower-cased runs of two or more word characters, in text order."""
    return F.regexp_extract_all(F.lower(F.coalesce(col_of(c), F.lit(""))),
                                F.lit(TERM_PATTERN), 0)


def drop_words(tokens: Column, words: Sequence[str]) -> Column:
    """Remove every token found in ``words`` (a literal set, hashed by Spark)."""
    words = sorted(set(words))
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs joined by one space."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, F.lit(1), n), F.slice(tokens, F.lit(2), n),
                      lambda a, b: F.concat_ws(" ", a, b))


def uni_bi_terms(tokens: Column) -> Column:
    """Unigrams followed by bigrams of an already filtered token list."""
    return F.concat(tokens, bigrams(tokens))


def terms(c: Column | str, stop_words: Sequence[str]) -> Column:
    """Vectorizer terms of a text: term tokens, stop words removed, 1-2-grams."""
    return uni_bi_terms(drop_words(term_tokens(c), stop_words))


def sentences(c: Column | str) -> Column:
    """Ordered sentences: cut at white space after . ! ?, strip, drop empties."""
    parts = F.split(F.coalesce(col_of(c), F.lit("")), SENTENCE_BREAK)
    return F.filter(F.transform(parts, strip_ws), lambda s: s != "")


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that follows a non-letter, lower-case the others.

    ``initcap`` only capitalises after spaces, so ``don't`` would stay
    ``Don't``; here it becomes ``Don'T`` and ``well-known`` ``Well-Known``.
    """
    runs = F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")),
                                F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.array_join(fixed, "")


def overlap(left_set: Column, right_set: Column) -> Column:
    """n(L∩R) / max(1, min(n(L), n(R))) on two distinct-token arrays."""
    inter = F.size(F.array_intersect(left_set, right_set))
    return inter / F.greatest(F.lit(1), F.least(F.size(left_set), F.size(right_set)))


def binary_cosine(left_set: Column, right_set: Column) -> Column:
    """n(L∩R) / sqrt(n(L)·n(R)) on distinct arrays, 0 when a side is empty."""
    nl, nr = F.size(left_set), F.size(right_set)
    inter = F.size(F.array_intersect(left_set, right_set))
    return F.when((nl == 0) | (nr == 0), F.lit(0.0)).otherwise(inter / F.sqrt(nl * nr))


def normalize_answer(c: Column | str) -> Column:
    """Trim and upper-case a key; 0-3 mean A-D; anything but A-D becomes null."""
    a = F.upper(strip_ws(col_of(c)))
    a = (F.when(a == "0", "A").when(a == "1", "B").when(a == "2", "C")
         .when(a == "3", "D").otherwise(a))
    return F.when(a.isin("A", "B", "C", "D"), a)


def split_from_path(c: Column | str) -> Column:
    """Split named by the folder holding the file; ``dev`` means ``val``."""
    folder = F.regexp_extract(col_of(c), r"([^/]+)/[^/]*$", 1)
    return F.when(folder == "dev", F.lit("val")).otherwise(folder)
