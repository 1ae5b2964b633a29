"""Byte-pair encoding of whole texts, and decoding back to text.

Both operators run inside Arrow batches. The words of a batch are encoded once each, however often
they occur: all distinct words lie in one symbol array, an index maps every mergeable pair to its
positions in that array, and merges are applied in ascending rank, each to all positions of its pair.

Token ids are kept as training files hold them: packed little-endian unsigned 32-bit integers.
A null text counts as empty. Columns other than the key and the text are ignored.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.workers import releasing

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts of Latin-1 characters only, where the classes are short enough to list.
LETTERS, NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾"
SPACES = r"\t-\r \x85\xa0"
LATIN_WORD = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
                        rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# Characters that some Unicode versions call letters and others don't: the tokenizer's own splitter decides.
UNSETTLED = re.compile(r"[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7f1\uab6c\uab6d"
                       r"\U00010000-\U0001efff\U00020000-\U0010ffff]")
# Distinct words kept from one part of a partition to the next; beyond it they are encoded anew.
MAX_KNOWN_WORDS = 250_000
PART_CHARS = 6_000_000  # texts encoded together; a longer one is a part of its own
WORD_END, MERGED = -1, -2


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level vocabulary with its merges as sorted arrays."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model, self.spec = parsed["model"], spec
        ids, to_byte = model["vocab"], byte_symbols()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.of_byte = np.zeros(256, np.int64)
        for symbol, byte in to_byte.items():
            self.of_byte[byte] = ids[symbol]
        self.bytes_of = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.bytes_of[i] = bytes(map(to_byte.__getitem__, token)) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = self.left << 32 | self.right
        order = np.argsort(keys)
        # One more key, which no pair has, so that every search ends inside the array.
        self.keys, self.rank_of = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, -1)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, -1 where they don't merge. Pairs with a mark have negative keys."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.rank_of[at], -1)


def merge_pairs(vocabulary: Vocabulary, symbols: np.ndarray) -> None:
    """Apply all merges to ``symbols`` in place. Words are set apart by WORD_END, also at both ends."""
    after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
    positions: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def index(at: np.ndarray) -> None:
        ranks = vocabulary.ranks(symbols[at], symbols[after[at]])
        order = ranks.argsort(kind="stable")
        at, ranks = at[order], ranks[order]
        starts = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
        starts = [0, *starts] if len(ranks) and ranks[0] >= 0 else starts
        for start, end, rank in zip(starts, [*starts[1:], len(at)], ranks[starts].tolist()):
            if rank not in positions:
                positions[rank] = []
                heapq.heappush(active, rank)
            positions[rank].append(at[start:end])

    index(np.arange(len(symbols) - 1))
    while active:
        rank = heapq.heappop(active)
        at = np.concatenate(positions.pop(rank))
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
        at.sort()
        at = at[np.append(at[1:] != at[:-1], True)] if len(at) > 1 else at
        if left == right and len(at) > 1:  # in a run such as "aaaa", every other pair merges
            i = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.append(True, after[at[:-1]] != at[1:]), i, 0))
            at = at[(i - run) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        symbols[at], symbols[gone] = vocabulary.merged[rank], MERGED
        after[at] = after[gone]
        before[after[at]] = at
        index(np.concatenate([before[at], at]))


class WordTable(dict):
    """Numbers words as they are first looked up, and keeps the tokens of each."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.new = vocabulary, []
        self.tokens, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)
        for token, i in vocabulary.special.items():
            self[token] = len(self)
            self.add(np.array([i]), np.array([1]))

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def add(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        self.tokens = np.concatenate([self.tokens, tokens])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def encode_new(self) -> None:
        if self.new:
            raw = [w.encode("utf-8", "surrogatepass") for w in self.new]
            ends = np.cumsum([len(w) + 1 for w in raw])
            symbols = np.full(ends[-1] + 1, WORD_END, np.int64)
            inside = np.ones(len(symbols), bool)
            inside[0] = inside[ends] = False
            symbols[inside] = self.vocabulary.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
            merge_pairs(self.vocabulary, symbols)
            left = symbols[symbols != MERGED]
            self.add(left[left != WORD_END], np.diff(np.flatnonzero(left == WORD_END)) - 1)
            self.new = []

    def tokens_of(self, words: np.ndarray) -> np.ndarray:
        counts = self.starts[words + 1] - self.starts[words]
        shift = self.starts[words] - (np.cumsum(counts) - counts)
        return self.tokens[np.repeat(shift, counts) + np.arange(counts.sum())]


def is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def vocabulary_of(spec: str) -> Vocabulary:
    """Tasks that a worker runs one after another share the vocabulary."""
    return Vocabulary(spec)


def parts_of(batch: pa.RecordBatch, most: int = PART_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose second column holds about ``most`` bytes."""
    start, size = 0, 0
    for i, length in enumerate(pc.binary_length(batch.column(1)).to_pylist()):
        if i > start and size + length > most:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)


def split_words(vocabulary: Vocabulary, splitter, text: str) -> list[str]:
    parts = [text]
    if vocabulary.special and any(s in text for s in vocabulary.special):
        parts = vocabulary.split_special.split(text)
    words: list[str] = []
    for part in parts:
        if part in vocabulary.special:
            words.append(part)
        elif is_latin(part):
            words += LATIN_WORD.findall(part)
        elif UNSETTLED.search(part):
            words += [part[a:b] for _, (a, b) in splitter.pre_tokenize_str(part)]
        else:
            words += WORD.findall(part)
    return words


def read_vocabulary(path: str | None) -> str:
    """The tokenizer's JSON file; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")


def encode_texts(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, token_ids``: every text as packed token ids; an empty or null text has none.

    Rows stay as they are: repeated rows and null keys are encoded like any other.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers.pre_tokenizers import ByteLevel

        vocabulary, splitter = vocabulary_of(spec.value), ByteLevel(add_prefix_space=False)
        table = WordTable(vocabulary)
        for batch in (part for whole in batches for part in parts_of(whole)):
            if len(table) > MAX_KNOWN_WORDS:
                table = WordTable(vocabulary)
            texts = (t.as_py() for t in batch.column(1))
            words = [np.array([*map(table.__getitem__, split_words(vocabulary, splitter, t))], np.int32) for t in texts]
            table.encode_new()
            for start in range(0, len(words), 500):
                ids = [table.tokens_of(w).astype("<u4") for w in words[start:start + 500]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, 500), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary())], ["key", "n_tokens", "token_ids"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(releasing(encode), f"key {kind}, n_tokens long, token_ids binary").withColumnRenamed("key", key)


def decode_tokens(encoded: DataFrame, tokenizer: str | None = None, key: str = "doc_id",
                  token_ids: str = "token_ids") -> DataFrame:
    """``key, token_ids, text``: packed token ids with their text, special tokens included; null ids give an empty text."""
    spec = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    source = encoded.select(F.col(key).alias("key"), F.coalesce(F.col(token_ids), F.lit(b"")).alias("token_ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = vocabulary_of(spec.value).bytes_of
        for batch in batches:
            for part in parts_of(batch):
                texts = [b"".join(map(bytes_of.__getitem__, np.frombuffer(x.as_py(), "<u4").tolist())).decode("utf-8", "replace")
                         for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["key", "token_ids", "text"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(releasing(decode), f"key {kind}, token_ids binary, text string").withColumnRenamed("key", key)
