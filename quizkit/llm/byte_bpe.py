"""Byte-level BPE: encoding of whole texts and exact decoding.

Texts are cut into words by a finite automaton run over arrays of character
classes, and each word's bytes are merged by rank, with the results cached.
"""

from __future__ import annotations

import heapq
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quizkit.llm.common import chunks, whole_texts
from quizkit.llm.vocabulary import load_encoding, load_ranks, ranks_path

# Words whose ids a task remembers before it starts anew.
CACHED_WORDS = 500_000
# Bytes from which a heap finds the next pair faster than a look at all pairs.
LONG_WORD = 100
# A run of white space that is long for a pattern that backtracks.
LONG_BLANK = 100_000
LONG_BLANKS = re.compile(r"(?<!\s)\s{%d}" % LONG_BLANK)
LETTER, NUMBER, OTHER, SPACE = range(4)
# Unicode's White_Space characters: ranges, both ends included.
WHITE_SPACE = ((0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
               (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))
# Endings that part from the word before them, after an apostrophe.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for first, last in WHITE_SPACE:
        out[first:last + 1] = SPACE
    return out


# What a character can mean to the automaton.  A run of white space gives its
# last character to what follows: a plain space joins the next word, another
# stands alone.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, BLANK, JOINING_SPACE, LONE_SPACE, SHORT_APOSTROPHE, LONG_APOSTROPHE = range(8)
# States: inside a word of one class, inside white space, after a joining space,
# with one or two characters of an ending to come, and after a finished word.
LETTERS, NUMBERS, OTHERS, BLANKS, JOINING, ONE_MORE, TWO_MORE, DONE = range(8)


def next_state(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol`` and whether a word starts at it."""
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return DONE, False
    if symbol in (SHORT_APOSTROPHE, LONG_APOSTROPHE):
        if state in (OTHERS, JOINING):
            return OTHERS, False
        return (ONE_MORE if symbol == SHORT_APOSTROPHE else TWO_MORE), True
    if symbol == JOINING_SPACE:
        return JOINING, True
    if symbol == LONE_SPACE:
        return DONE, True
    into = (LETTERS, NUMBERS, OTHERS, BLANKS)[symbol]
    return into, state != into and (state != JOINING or into == BLANKS)


@lru_cache(maxsize=1)
def transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The automaton's symbols as functions from state to state, closed under
    composition, so that runs of characters combine in any grouping.

    Returns the number of each symbol's function, that of the function that
    finishes whatever came before and then reads the symbol, the table that
    composes two functions, and each function's value at DONE.
    """
    steps = [tuple(next_state(q, s)[0] for q in range(8)) for s in range(8)]
    fresh = [(f[DONE],) * 8 for f in steps]
    known = {f: i for i, f in enumerate(dict.fromkeys([*steps, *fresh]))}
    queue = list(known)
    for f in queue:
        for g in steps + fresh:
            h = tuple(g[q] for q in f)
            if h not in known:
                known[h] = len(known)
                queue.append(h)
    functions = list(known)
    table = np.array([[known.get(tuple(g[q] for q in f), 0) for g in functions] for f in functions], np.uint16)
    number = lambda fs: np.array([known[f] for f in fs], np.uint16)
    return number(steps), number(fresh), table, np.array([f[DONE] for f in functions], np.uint8)


def scan(functions: np.ndarray, table: np.ndarray, width: int = 64) -> np.ndarray:
    """Composition of each element with all before it, by blocks of ``width``."""
    n = len(functions)
    if n <= width:
        out = functions.copy()
        for i in range(1, n):
            out[i] = table[out[i - 1], out[i]]
        return out
    rows = -(-n // width)
    padded = np.zeros(rows * width, np.uint16)
    padded[:n] = functions
    # One row per place in a block: a step composes that place of all blocks at once.
    grid = np.ascontiguousarray(padded.reshape(rows, width).T)
    for i in range(1, width):
        grid[i] = table[grid[i - 1], grid[i]]
    before = scan(grid[-1], table, width)[:-1]
    grid[:, 1:] = table[before, grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


STARTS = np.array([[next_state(q, s)[1] for s in range(8)] for q in range(8)])


def word_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where words start in code points of joined texts; ``first`` marks each
    text's first character."""
    kind = character_classes()[codes]
    last = np.append(first[1:], True)
    after = lambda a, by, fill: np.append(a[by:], np.full(min(by, len(a)), fill, a.dtype))
    symbol = kind.copy()  # the classes are numbered like their symbols
    final_blank = (kind == SPACE) & (after(kind, 1, SPACE) != SPACE) & ~last
    symbol[final_blank] = np.where(codes[final_blank] == 0x20, JOINING_SPACE, LONE_SPACE)
    mark = np.flatnonzero((codes == ord("'")) & ~last)
    one = codes[mark + 1]
    symbol[mark[np.isin(one, [ord(c) for c in SHORT_ENDINGS])]] = SHORT_APOSTROPHE
    room = ~last[mark + 1]
    mark, one = mark[room], one[room]
    two = codes[mark + 2]
    for a, b in LONG_ENDINGS:
        symbol[mark[(one == ord(a)) & (two == ord(b))]] = LONG_APOSTROPHE
    steps, fresh, table, at_done = transition_functions()
    state = at_done[scan(np.where(first, fresh[symbol], steps[symbol]), table)]
    before = np.where(first, np.uint8(DONE), np.insert(state[:-1], 0, DONE))
    return np.flatnonzero(STARTS[before, symbol] | first)


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``word``: again and again the adjacent pair of lowest rank, the
    leftmost first, becomes one token."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return merge_long(word, ranks)
    get, never = ranks.get, len(ranks) + 1
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [get(word[i:i + 2], never) for i in range(len(word) - 1)]
    while pairs and (low := min(pairs)) != never:
        i = pairs.index(low)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i:
            pairs[i - 1] = get(parts[i - 1] + parts[i], never)
        if i < len(pairs):
            pairs[i] = get(parts[i] + parts[i + 1], never)
    return [ranks[p] for p in parts]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same by a heap of pairs, in n log n steps, for words of any length."""
    n = len(word)
    end = list(range(1, n + 1))  # where the token that starts here ends; 0: none starts here
    start = list(range(-1, n))  # where the token that ends here starts
    start[0] = -1
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, a, c = heapq.heappop(heap)
        b = end[a]
        if not b or b >= c or end[b] != c:
            continue  # a neighbour has merged since
        end[a], end[b], start[c] = c, 0, a
        if a and (r := ranks.get(word[start[a]:c])) is not None:
            heapq.heappush(heap, (r, start[a], c))
        if c < n and (r := ranks.get(word[a:end[c]])) is not None:
            heapq.heappush(heap, (r, a, end[c]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


class WordCache(dict):
    """Word to its row in growing arrays of ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.ids = array("i")
        self.ends = array("q", [0])

    def __missing__(self, word: str) -> int:
        self.ids.extend(merge(word.encode(), self.ranks))
        self.ends.append(len(self.ids))
        self[word] = len(self.ends) - 2
        return len(self.ends) - 2


class Spelling:
    """Byte strings by number, joined for whole arrays of numbers at once."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, numbers: np.ndarray) -> np.ndarray:
        size = self.sizes[numbers]
        until = np.cumsum(size)
        if not len(until):
            return self.data[:0]
        return self.data[np.arange(until[-1]) + np.repeat(self.starts[numbers] - until + size, size)]


class Encoder:
    """Encodes and decodes with one ranked vocabulary."""

    def __init__(self, path: str):
        ranks = load_ranks(path)
        self.cache = WordCache(ranks)
        tokens = {i: t for t, i in ranks.items()}
        self.tokens = Spelling([tokens.get(i, b"") for i in range(max(tokens) + 1)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        joined = "".join(texts)
        counts = np.zeros(len(texts), np.int64)
        if not joined:
            return np.zeros(0, np.int32), counts
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        text_start = np.cumsum(lengths) - lengths
        filled = np.flatnonzero(lengths)
        first = np.zeros(len(codes), bool)
        first[text_start[filled]] = True
        starts = word_starts(codes, first)
        edges = starts.tolist()
        words = [joined[a:b] for a, b in zip(edges, [*edges[1:], len(joined)])]
        rows = np.fromiter(map(self.cache.__getitem__, words), np.int64, len(words))
        pool, ends = np.array(self.cache.ids, np.int32), np.array(self.cache.ends)
        size = ends[rows + 1] - ends[rows]
        until = np.cumsum(size)
        ids = pool[np.arange(until[-1]) + np.repeat(ends[rows] - until + size, size)]
        counts[filled] = np.add.reduceat(size, np.searchsorted(starts, text_start[filled]))
        if len(self.cache) > CACHED_WORDS:
            self.cache.reset()
        return ids, counts


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that its cache lasts."""
    return Encoder(path)


def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Encodes one text at a time.

    The compiled encoder is the fastest for that, but its pattern backtracks
    over white space and gives up on runs of several hundred thousand
    characters.  Texts with such runs go to ``Encoder``, which gives the same ids.
    """
    compiled = load_encoding(path).encode_to_numpy

    def encode(text: str) -> np.ndarray:
        if len(text) >= LONG_BLANK and LONG_BLANKS.search(text):
            return encoder(path).encode([text])[0]
        return compiled(text, disallowed_special=())

    return encode


def encode_batches(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, ids, offsets)."""
    coder = encoder(path)
    for batch in chunks(batches):
        ids, counts = coder.encode(batch.column("text").to_pylist())
        size = coder.tokens.sizes[ids]
        start = np.cumsum(size) - size
        some = np.flatnonzero(counts)
        start -= np.repeat(start[(np.cumsum(counts) - counts)[some]], counts[some])
        rows = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(rows, pa.array(ids, pa.int32())),
             pa.ListArray.from_arrays(rows, pa.array(start, pa.int32()))], ["doc_id", "ids", "offsets"])


def decode_batches(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Adds ``decoded`` to (doc_id, ids, offsets)."""
    tokens = encoder(path).tokens
    for batch in batches:
        ids, offsets = (batch.column(c).flatten().to_numpy() for c in ("ids", "offsets"))
        until = np.cumsum(pc.list_value_length(batch.column("ids")).fill_null(0).to_numpy(zero_copy_only=False))
        since = np.concatenate(([0], until[:-1])) if len(until) else until
        some = until > since
        size = np.zeros(len(until), np.int64)
        last, first = until[some] - 1, since[some]
        size[some] = offsets[last] + tokens.sizes[ids[last]] - offsets[first]
        decoded = pa.BinaryArray.from_buffers(
            pa.binary(), len(size), [None, pa.py_buffer(np.concatenate(([0], np.cumsum(size))).astype(np.int32)),
                                     pa.py_buffer(tokens.join(ids))])
        yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])


ID_LIST = T.ArrayType(T.IntegerType())


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, ids array<int>, offsets array<int>) for every row of ``docs``.

    ``offsets`` holds the byte of the UTF-8 text at which each token starts.
    Null and empty texts have no ids.
    """
    path = ranks_path(tokenizer_dir)
    texts = whole_texts(docs, id_col, text_col)
    return texts.mapInArrow(lambda batches: encode_batches(batches, path), T.StructType(
        [texts.schema["doc_id"], T.StructField("ids", ID_LIST), T.StructField("offsets", ID_LIST)]))


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids, offsets) with the decoded bytes in ``decoded``.

    A slice of a document's ids, with the same slice of its offsets, decodes to
    that part of the text.  Without ids the result is empty.
    """
    path = ranks_path(tokenizer_dir)
    return encoded.mapInArrow(lambda batches: decode_batches(batches, path), T.StructType(
        [*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def round_trip_digests(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encodes and decodes every row of ``docs`` and keeps counts and digests only.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256): SHA-256 of the
    decimal ids, joined by spaces, and of the decoded bytes.  Ids pass from
    encoding to decoding within the task.
    """
    path = ranks_path(tokenizer_dir)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimals = Spelling([b"%d " % i for i in range(len(encoder(path).tokens.sizes))])
        for batch in decode_batches(encode_batches(batches, path), path):
            counts = pc.list_value_length(batch.column("ids")).to_numpy()
            ids = batch.column("ids").flatten().to_numpy()
            written = decimals.join(ids)
            ends = np.concatenate(([0], np.cumsum(decimals.sizes[ids])))[np.concatenate(([0], np.cumsum(counts)))].tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array([sha256(written[a:max(a, b - 1)]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
                 pa.array([sha256(d.as_buffer()).hexdigest() for d in batch.column("decoded")], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = whole_texts(docs, id_col, text_col)
    return texts.mapInArrow(work, T.StructType([texts.schema["doc_id"], T.StructField("n_tokens", T.LongType()),
                                                T.StructField("ids_sha256", T.StringType()),
                                                T.StructField("decoded_sha256", T.StringType())]))
