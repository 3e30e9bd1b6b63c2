"""Encode texts to SentencePiece ids and decode them, for byte-pair models.

The distinct words of a batch are written one after the other and their suffixes
sorted. A binary search for each piece of the vocabulary then gives the range of
suffixes that start with it, so every occurrence of every piece: the edges of a
graph whose nodes are the places between characters. Sorted by where they end,
edges are relaxed from left to right. An edge is taken if byte-pair merging would
keep its piece and the last piece before it apart, which holds for exactly one edge
per place, so the ids are those of the merging algorithm.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.common import in_small_batches, read
from wardstat.llm.ppm import Table, slices

MODEL = "piece_bpe_32k.model"
PASS_BYTES = 4 << 20
#: Words that are encoded together, and words that a task remembers.
WORDS_AT_ONCE, KNOWN_WORDS = 30_000, 500_000
#: No piece reaches from a character into white space after it, so these are encoded one by one.
UNIT = re.compile(rb"\n| *[^ \n]+| +")
BREAK = b"\xff"
NEVER = np.int64(1 << 40)


class Model(NamedTuple):
    """A vocabulary, with spaces for its word marks. `rank` orders merges; single characters have -1.

    `spelled` has the bytes that each id stands for. `ids` are the pieces that merging
    can arrive at, with their `lengths`, their bytes in the rows of `grid`, and the
    first and last number (`low`, `high`) that eight bytes starting with them can make.
    `left` and `right` are the pieces that each piece is merged from, `merges` the pairs
    that can merge, as `left id << 32 | right id`, and `merge_rank` the rank of each.
    """

    spelled: list[bytes]
    ids: np.ndarray
    lengths: np.ndarray
    grid: np.ndarray
    low: np.ndarray
    high: np.ndarray
    single: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    merges: Table
    merge_rank: np.ndarray
    byte_ids: np.ndarray
    unknown: int


def _merge_order(text: str, ranks: dict[str, int]) -> list[str]:
    """The last two pieces that merging leaves of `text`, or more if it can't be merged whole."""
    parts = list(text)
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], NEVER))
        if parts[best] + parts[best + 1] not in ranks:
            break
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts


def load_model(path: str) -> Model:
    """Read a byte-pair model file. Its pieces may not reach over a line end or from a word into the next."""
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    size = sp.get_piece_size()
    special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i) for i in range(size)]
    names = ["" if s else sp.id_to_piece(i).replace("▁", " ") for i, s in enumerate(special)]
    if any(re.search(r"[^ ] |\n", n) for n in names):
        raise ValueError("the model has pieces that reach across words")
    by_score = sorted((i for i, n in enumerate(names) if n), key=lambda i: -sp.get_score(i))
    ids, ranks = {names[i]: i for i in by_score}, {names[i]: r for r, i in enumerate(by_score)}
    rank, left, right, usable = np.full(size, -1, np.int64), np.full(size, -1), np.full(size, -1), np.zeros(size, bool)
    pairs = {}
    for name, i in ids.items():
        if len(name) == 1:
            usable[i] = True
            continue
        for cut in range(1, len(name)):
            if name[:cut] in ids and name[cut:] in ids:
                pairs[ids[name[:cut]] << 32 | ids[name[cut:]]] = ranks[name]
        parts = _merge_order(name, ranks)
        if len(parts) == 2 and all(p in ids for p in parts):
            usable[i], rank[i], left[i], right[i] = True, ranks[name], ids[parts[0]], ids[parts[1]]
    merges, order = Table.build(np.fromiter(pairs, np.uint64, len(pairs)))
    byte_ids = np.full(256, -1)
    for i in range(size):
        if sp.is_byte(i):
            byte_ids[int(sp.id_to_piece(i)[3:5], 16)] = i
    spelled = [n.encode() for n in names]
    used = [spelled[i] for i in np.flatnonzero(usable)]
    longest = max(8, *map(len, used))
    grid = np.frombuffer(b"".join(p.ljust(longest, b"\0") for p in used), np.uint8).reshape(-1, longest)
    low, high = (np.array([int.from_bytes(p[:8].ljust(8, fill), "big") for p in used], np.uint64) for fill in (b"\0", b"\xff"))
    for byte, i in enumerate(byte_ids):
        if i >= 0:
            spelled[i] = bytes([byte])
    single = np.array([len(n) == 1 for n in names])
    return Model(spelled, np.flatnonzero(usable), np.array(list(map(len, used))), grid, low, high, single, rank, left, right, merges, np.fromiter(pairs.values(), np.int64, len(pairs))[order], byte_ids, sp.unk_id())


def stay_apart(m: Model, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether merging the text of pieces `a` and `b` gives those two again.

    Goes back through the merges on either side of the border, latest first. The
    pieces that meet there at any time must not merge before one of them is used up.
    """
    apart = np.ones(len(a), bool)
    open_ = np.arange(len(a))
    a_until, b_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
    while len(open_):
        row = m.merges.find(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64))
        when = np.where(row >= 0, m.merge_rank[row], NEVER)
        crossed = (when < a_until) & (when <= b_until) & (when < NEVER)
        apart[open_[crossed]] = False
        a_since, b_since = m.rank[a], m.rank[b]
        back = a_since > b_since
        a_until, b_until = np.where(back, a_since, a_until), np.where(back, b_until, b_since)
        go = ~crossed & ((a_since >= 0) | (b_since >= 0))
        a, b = np.where(back, m.right[a], a), np.where(back, b, m.left[b])
        open_, a, b, a_until, b_until = open_[go], a[go], b[go], a_until[go], b_until[go]
    return apart


def find_edges(m: Model, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, piece) of every occurrence of a usable piece, and of each character that has none."""
    longest = m.grid.shape[1]
    padded = np.r_[data, np.full(longest + 8, BREAK[0], np.uint8)]
    heads = np.zeros(len(data), np.uint64)
    for i in range(8):
        heads |= padded[i : len(data) + i].astype(np.uint64) << np.uint64(8 * (7 - i))
    suffixes = np.argsort(heads)
    in_order = heads[suffixes]
    first, last = np.searchsorted(in_order, m.low), np.searchsorted(in_order, m.high, side="right")
    counts = last - first
    which = np.repeat(np.arange(len(m.ids)), counts)
    start = suffixes[np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
    # Suffixes are in order of their first eight bytes; the rest of longer pieces is compared byte by byte.
    good = np.ones(len(which), bool)
    edge = np.flatnonzero(m.lengths[which] > 8)
    for at in range(8, longest):
        edge = edge[(m.lengths[which[edge]] > at) & good[edge]]
        good[edge] = padded[start[edge] + at] == m.grid[which[edge], at]
    start, which = start[good], which[good]

    bare = (data & 0xC0) != 0x80
    bare[data == BREAK[0]] = False
    bare[start[m.single[m.ids[which]]]] = False
    bare = np.flatnonzero(bare)
    widths = 1 + (data[bare] >= 0xC0).astype(int) + (data[bare] >= 0xE0) + (data[bare] >= 0xF0)
    return np.r_[start, bare], np.r_[m.lengths[which], widths], np.r_[m.ids[which], np.full(len(bare), m.unknown)]


def encode_words(m: Model, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words end to end, and how many each word has."""
    data = np.frombuffer(BREAK.join(words) + BREAK, np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.cumsum(sizes + 1) - sizes - 1
    start, length, piece = find_edges(m, data)
    # In order of the place in the word where they end, then of that place in the data, then longest first.
    places = start + length
    key = (places - np.repeat(begins, sizes + 1)[start]) << 36 | places << 8 | 255 - length
    order = np.argsort(key)
    key, piece = key[order], piece[order]
    offset, end, length = key >> 36, key >> 8 & (1 << 28) - 1, 255 - (key & 255)
    start = end - length

    last = np.full(len(data) + 1, -1)
    width = np.zeros(len(data) + 1, np.int64)
    steps = np.flatnonzero(np.r_[True, offset[1:] != offset[:-1], True]) if len(offset) else np.zeros(1, int)
    for a, b in zip(steps[:-1], steps[1:]):
        edge = a + np.flatnonzero(np.r_[True, end[a + 1 : b] != end[a : b - 1]])
        while len(edge):  # for each place, the longest piece first
            before = last[start[edge]]
            fits = before < 0
            inner = np.flatnonzero(~fits)
            fits[inner] = stay_apart(m, before[inner], piece[edge[inner]])
            taken = edge[fits]
            last[end[taken]], width[end[taken]] = piece[taken], length[taken]
            left = edge[~fits]
            more = left + 1
            same = more < b
            same[same] = end[more[same]] == end[left[same]]
            edge = more[same]

    on_path = np.zeros(len(data) + 1, bool)
    at, words_left = begins + sizes, begins
    while len(at):
        on_path[at] = True
        at = at - width[at]
        at, words_left = at[at > words_left], words_left[at > words_left]
    ends = np.flatnonzero(on_path)
    of_word = np.searchsorted(begins, ends - 1, side="right") - 1
    ids = last[ends]
    if (m.byte_ids >= 0).all():
        times = np.where(ids == m.unknown, width[ends], 1)
        spread = np.repeat(np.arange(len(ids)), times)
        nth = np.arange(len(spread)) - np.repeat(np.cumsum(times) - times, times)
        raw = data[(ends - width[ends])[spread] + nth]
        ids, of_word = np.where(ids[spread] == m.unknown, m.byte_ids[raw], ids[spread]), of_word[spread]
    return ids.astype(np.int32), np.bincount(of_word, minlength=len(words))


class Encoder:
    """Encodes texts, and remembers up to `KNOWN_WORDS` words so that each is looked up once."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.index: defaultdict[bytes, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.ids, self.counts, self.starts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self) -> None:
        """Encode the words that were met for the first time."""
        new = islice(self.index, len(self.counts), None)
        for words in iter(lambda: list(islice(new, WORDS_AT_ONCE)), []):
            ids, counts = encode_words(self.model, words)
            self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(counts) - counts]
            self.ids, self.counts = np.r_[self.ids, ids], np.r_[self.counts, counts]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has. Null and empty texts have none."""
        all_ids, all_counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for part in slices([b" " + t.replace("▁", " ").encode("utf-8", "replace") if t else b"" for t in texts], PASS_BYTES):
            if len(self.index) > KNOWN_WORDS:
                self.forget()
            units = [UNIT.findall(t) for t in part]
            order = np.fromiter(map(self.index.__getitem__, chain.from_iterable(units)), np.int64, sum(map(len, units)))
            self.learn()
            times = self.counts[order]
            all_ids.append(self.ids[np.repeat(self.starts[order] - (np.cumsum(times) - times), times) + np.arange(times.sum())])
            ends = np.cumsum([0, *map(len, units)])
            all_counts.append(np.diff(np.r_[0, np.cumsum(times)][ends]))
        return np.concatenate(all_ids), np.concatenate(all_counts)


def decode(m: Model, ids: list[int]) -> str:
    """The text of a list of ids; control pieces have none."""
    return b"".join(map(m.spelled.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model_path: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, token_ids, decodes): the ids of every whole text, and whether decoding them gives the text again.

    Null texts count as empty, which have no ids. Texts that hold the word mark
    itself decode to a space there. Repeated rows and null ids are encoded like others.
    """
    sent = docs.sparkSession.sparkContext.broadcast(load_model(model_path))
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        encoder = Encoder(model)
        for batch in in_small_batches(batches):
            texts = batch.column(1).to_pylist()
            ids, counts = encoder.encode(texts)
            ends = np.cumsum(counts)
            same = [decode(model, ids[e - n : e].tolist()) == (t or "") for t, n, e in zip(texts, counts, ends)]
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(same, pa.bool_())], ["doc_id", "token_ids", "decodes"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decodes boolean")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The ids of every document in the vocabulary file `piece_bpe_32k.model` of the folder that TOKENIZER_DIR names."""
    encoded = encode_documents(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decodes")
