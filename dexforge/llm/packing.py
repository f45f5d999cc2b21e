"""Tokenise documents and pack them into sequences of a fixed length with little padding.

Documents longer than a sequence are cut; nothing else is. Pieces are spread over partitions, and
each partition packs its own by best-fit decreasing: longest piece first, each into the open
sequence with the least room that still takes it, found in a segment tree over remaining capacities.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, _parse_datatype_string

from dexforge.llm.repeats import slices

LENGTH = 2048
# Distinct words whose ids a worker remembers; beyond it the memory starts anew.
REMEMBERED = 1_000_000
# What may follow a word of letters without changing its ids.
MARKS = ["", ".", ","]
# Bytes of text tokenised together; a task needs many times as much memory.
SLICE = 1_000_000
# Pieces packed together in memory, and their bytes; a larger partition is packed in several rounds.
ROUND, ROUND_BYTES = 500_000, 64_000_000
# Packed pieces returned together.
RETURNED = 5_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def gather(tokens: np.ndarray, begins: np.ndarray, sizes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of numbered words in a row, and how many each has."""
    each = sizes[numbers]
    shift = begins[numbers] - each.cumsum() + each
    return tokens[np.arange(each.sum()) + np.repeat(shift, each)], each


class WordTokenizer:
    """Token ids of whole texts from the ids of their words.

    Only for tokenizers that ignore case and split at white space and drop it, so that the ids of a text are those of
    its words in a row. Each distinct word is tokenised once, and its ids are kept in one long array.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Ids that close a word.
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        # A word's number, and by number where its ids begin in `tokens` and how many they are.
        self.known: dict[str, int] = {}
        self.begins = self.sizes = np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.uint32)
        self._plain(MARKS)

    def _learn(self, words: list[str], tokens: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.sizes), len(self.sizes) + len(words)), strict=True))
        self.begins = np.append(self.begins, len(self.tokens) + sizes.cumsum() - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.tokens = np.append(self.tokens, tokens)

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, words: list[str]) -> None:
        ids = self._encoded(words)
        self._learn(words, np.array([i for own in ids for i in own], np.uint32), np.array([len(own) for own in ids], np.int64))

    def _letters(self, words: list[str]) -> None:
        """Learn words of letters only; many go to the tokenizer as one text, which is faster."""
        groups = [words[i : i + 200] for i in range(0, len(words), 200)]
        good, tokens, other = [], [], []
        for group, ids in zip(groups, self._encoded([" ".join(g) for g in groups]), strict=True):
            own = np.array(ids, np.uint32)
            if np.count_nonzero(self.closes[own]) == len(group):
                good += group
                tokens.append(own)
            else:
                other += group
        if good:
            flat = np.concatenate(tokens)
            self._learn(good, flat, np.diff(np.flatnonzero(self.closes[flat]), prepend=-1))
        self._plain(other)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word; words not met before are learned."""
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [w for w in words if w not in self.known]
        self._letters([w for w in new if w.isalpha()])
        self._plain([w for w in new if not w.isalpha()])
        return np.array([self.known[w] for w in words], np.int64)

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words in a row, and how many each has.

        Letters with a comma or full stop have the ids of the letters, then that of the mark.
        """
        comma, stop, short = pc.ends_with(words, ","), pc.ends_with(words, "."), pc.utf8_slice_codeunits(words, 0, -1)
        marked = pc.and_(pc.or_(comma, stop), pc.utf8_is_alpha(short))
        core = pc.if_else(marked, short, words)
        core = pc.if_else(pc.utf8_is_alpha(core), pc.ascii_lower(core), core).dictionary_encode()
        numbers = self._numbers(core.dictionary.to_numpy(zero_copy_only=False).tolist())[core.indices.to_numpy()]
        marks = np.array([self.known[m] for m in MARKS])[np.where(marked, np.where(comma, 2, 1), 0)]
        tokens, sizes = gather(self.tokens, self.begins, self.sizes, np.column_stack([numbers, marks]).ravel())
        return tokens, sizes.reshape(-1, 2).sum(axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the len+1 offsets of the texts; NULL is empty."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        tokens, sizes = self._distinct(words.dictionary)
        flat, sizes = gather(tokens, sizes.cumsum() - sizes, sizes, words.indices.to_numpy(zero_copy_only=False))
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        return flat, np.append(0, sizes.cumsum())[np.append(0, lengths.cumsum()).astype(np.int64)]


@lru_cache(2)
def _tokenizer(path: str) -> WordTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, key: str, text: str = "text", tokenizer: str | None = None, length: int = LENGTH,
                 end_id: int = 0, ids: bool = False) -> DataFrame:
    """Cut each document's ids, closed by `end_id`, into pieces of at most `length` tokens.

    Returns the key, piece (from 0), start, length and ids_crc32 (of the ids as little-endian 32-bit
    numbers), and with `ids` also the token ids. An empty or NULL text is one piece holding `end_id`.
    Repeated keys give repeated pieces.
    """
    path = tokenizer or default_tokenizer()
    source = docs.select(F.col(key), F.col(text).alias("text"))
    keys = source.schema[0]
    names = [key, "piece", "start", "length", "ids_crc32", *["ids"] * ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(path)
        for whole in batches:
            for batch in slices(whole, 1, SLICE):
                flat, offsets = encoder.encode(batch.column(1))
                rows: list[tuple] = []
                for i in range(batch.num_rows):
                    own = np.append(flat[offsets[i] : offsets[i + 1]], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), length)):
                        part = own[start : start + length]
                        rows.append((i, piece, start, len(part), zlib.crc32(part.tobytes()), part))
                at, *columns = zip(*rows, strict=True)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), *(pa.array(c, k) for c, k in zip(columns[: 4 + ids], kinds[: 4 + ids], strict=True))], names=names)
            pa.default_memory_pool().release_unused()

    rest = _parse_datatype_string("piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids)
    return source.mapInArrow(run, StructType([keys, *rest.fields]))


class OpenBins:
    """Open sequences by remaining capacity, in a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.counts[at] += n
            at >>= 1

    def push(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        self._add(room, 1)

    def tightest(self, need: int) -> tuple[int, int] | None:
        """Take out the bin with the least room of at least `need`: (room, bin)."""
        at = need + self.leaves
        if not self.counts[at]:
            while at > 1 and (at & 1 or not self.counts[at + 1]):  # up until a right neighbour has bins
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at + (not self.counts[2 * at])
        room = at - self.leaves
        self._add(room, -1)
        return room, self.bins[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each length, placed in the given order; and the number of bins."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, made = OpenBins(capacity), 0
    for i, n in enumerate(lengths.tolist()):
        room, number = tree.tightest(n) or (capacity, made)
        made += number == made
        bins[i], offsets[i] = number, capacity - room
        if room > n:
            tree.push(room - n, number)
    return bins, offsets, made


def pack(pieces: DataFrame, order: list[str], length: int = LENGTH, most: int = ROUND_BYTES) -> DataFrame:
    """Add sequence_id and offset to pieces that have a `length` column of 1 to `length`.

    `order` names columns that settle ties, so that a repeated run packs alike. Sequences have no gaps.
    Each shuffle partition packs its own pieces, about `most` bytes at a time; only the last few sequences
    of each round stay partly empty.
    """
    schema = StructType(pieces.schema.fields + [StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, held, rows, size = TaskContext.get().partitionId() << 40, [], 0, 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal base
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            by = pc.sort_indices(table, [("length", "descending"), *((c, "ascending") for c in order)])
            bins, offsets, made = best_fit(table["length"].take(by).to_numpy(), length)
            # Rows are put in order part by part, so that token ids are not held twice.
            for i in range(0, len(by), RETURNED):
                part = table.take(by[i : i + RETURNED])
                part = part.append_column("sequence_id", pa.array(bins[i : i + RETURNED] + base))
                yield from part.append_column("offset", pa.array(offsets[i : i + RETURNED])).combine_chunks().to_batches()
            base += made

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            size += batch.nbytes
            if rows >= ROUND or size >= most:
                yield from packed()
                rows = size = 0
        if rows:
            yield from packed()

    return pieces.repartition(*[F.col(c) for c in order]).mapInArrow(run, schema)
