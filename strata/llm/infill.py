"""Fill-in-the-middle examples: documents cut in three, with the middle moved to the end.

A batch's texts lie in one byte array. Each of the three parts of a text moves by one distance, so the distances
are written into a difference array where the parts begin, and their running sum gives every byte its place in the
output: all texts of the batch are rearranged by one scatter. Reading the same places back restores the texts.

Cuts fall between characters and follow from the document's key alone, so that a repeated run cuts alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.bpe import parts_of

SENTINELS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20  # per cent of all texts, and of those rearranged
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
PART_BYTES = 2_000_000  # text rearranged at once; a longer one is a part of its own


def check_sentinels(sentinels: Sequence[str]) -> None:
    """Refuse sentinels that could arise where a text meets another sentinel."""
    apart = all(a[:1] not in b[1:] and (a is b or not b.startswith(a)) for a in sentinels for b in sentinels)
    if len(sentinels) != 3 or not all(sentinels) or not apart:
        raise ValueError(f"sentinels must be told apart wherever they stand: {sentinels!r}")


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts, and where each text begins, with the end of the last."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def as_texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def places(starts: np.ndarray, moved_to: np.ndarray, size: int) -> np.ndarray:
    """Where each byte goes when the stretch that begins at ``starts[i]`` moves to ``moved_to[i]``.

    Stretches follow each other and may be empty.
    """
    shifts, steps = moved_to - starts, np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(shifts, prepend=0))
    return np.cumsum(steps[:size]) + np.arange(size)


def arranged(parts: Sequence[np.ndarray], first: np.ndarray, suffix_first: np.ndarray, moved: np.ndarray,
             marks: Sequence[bytes]) -> tuple[np.ndarray, ...]:
    """Where prefix, middle and suffix lie in outputs that begin at ``first``; ``parts`` are their lengths."""
    prefix, middle, suffix = parts
    p, s, m = (moved * len(x) for x in marks)
    return (np.where(suffix_first, first + s + suffix + p, first + p),
            first + p + prefix + s + suffix + m,
            np.where(suffix_first, first + s, first + p + prefix + s))


def rearrange(texts: pa.Array, cuts: tuple[np.ndarray, np.ndarray], forms: np.ndarray, marks: Sequence[bytes]) -> pa.Array:
    """Each text with its middle last; ``cuts`` count characters. Plain texts stay as they are."""
    data, bounds = flat(texts)
    begins, ends = bounds[:-1], bounds[1:]
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(characters, begins)
    moved, suffix_first = forms != PLAIN, forms == SUFFIX_FIRST
    # A plain text is all prefix, which stays at its beginning.
    a, b = (np.where(moved, characters[np.minimum(first + np.where(moved, cut, 0), len(characters) - 1)], ends) for cut in cuts)
    lengths = a - begins, b - a, ends - b
    out = np.append(0, np.cumsum(ends - begins + moved * sum(map(len, marks))))
    at = arranged(lengths, out[:-1], suffix_first, moved, marks)
    result = np.empty(out[-1], np.uint8)
    result[places(np.stack([begins, a, b], 1).ravel(), np.stack(at, 1).ravel(), len(data))] = data
    for mark, part in zip(marks, (at[0], at[2], at[1])):
        for i, byte in enumerate(mark):
            result[part[moved] - len(mark) + i] = byte
    return as_texts(result, out)


def restore(outputs: pa.Array, forms: np.ndarray, marks: Sequence[bytes]) -> pa.Array:
    """The texts that ``rearrange`` was given, from its outputs and their forms alone."""
    data, bounds = flat(outputs)
    begins, ends = bounds[:-1], bounds[1:]
    moved, suffix_first = forms != PLAIN, forms == SUFFIX_FIRST
    found = []
    for mark in marks:
        here = np.flatnonzero(data[:max(0, len(data) - len(mark) + 1)] == mark[0])
        for i, byte in enumerate(mark[1:], 1):
            here = here[data[here + i] == byte]
        place = np.searchsorted(here, begins)
        found.append(np.append(here, len(data))[place])
    p, s, m = found
    last = [len(x) for x in marks]
    prefix = np.where(moved, np.where(suffix_first, m, s) - p - last[0], ends - begins)
    suffix = np.where(moved, np.where(suffix_first, p, m) - s - last[1], 0)
    middle = np.where(moved, ends - m - last[2], 0)
    at = arranged((prefix, middle, suffix), begins, suffix_first, moved, marks)
    out = np.append(0, np.cumsum(prefix + middle + suffix))
    starts = np.stack([out[:-1], out[:-1] + prefix, out[:-1] + prefix + middle], 1).ravel()
    return as_texts(data[places(starts, np.stack(at, 1).ravel(), int(out[-1]))], out)


def draws(key: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_share: int = PLAIN_SHARE,
                   suffix_first_share: int = SUFFIX_FIRST_SHARE, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """``key, n, form, prefix_chars, middle_chars, output`` per text, whatever its length.

    ``form`` says how ``output`` is built: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), each part
    after its sentinel, or ``plain`` (the text itself, without part lengths). Empty and null texts, and texts that hold a
    sentinel, stay plain. Rows stay as they are: repeated ones are cut alike, and null keys as an empty key. Other columns
    are ignored.
    """
    check_sentinels(sentinels)
    marks = [s.encode() for s in sentinels]
    whole = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    drawn = whole.select("key", "text", F.length("text").cast("long").alias("n"), F.array(*draws(F.col("key"), seed)).alias("draws"))
    one, two = (F.col("draws")[i] % (F.col("n") + 1) for i in (0, 1))
    held = F.lit(False)
    for sentinel in sentinels:
        held = held | F.contains("text", F.lit(sentinel))
    form = (F.when((F.col("n") == 0) | held | (F.col("draws")[2] % 100 >= 100 - plain_share), PLAIN)
            .when(F.col("draws")[3] % 100 < suffix_first_share, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    cut = drawn.select("key", "text", "n", form.alias("form"), F.least(one, two).alias("cut"), F.greatest(one, two).alias("end"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts_of(batch, PART_BYTES)):
            ids, texts, n, forms, cuts, ends = part.columns
            output = rearrange(texts, (cuts.to_numpy(), ends.to_numpy()), forms.to_numpy(zero_copy_only=False), marks)
            yield pa.RecordBatch.from_arrays([ids, n, forms, cuts, ends, output], ["key", "n", "form", "cut", "end", "output"])

    kind = cut.schema["key"].dataType.simpleString()
    built = cut.mapInArrow(build, f"key {kind}, n long, form string, cut long, end long, output string")
    moved = F.col("form") != PLAIN
    return built.select(F.col("key").alias(key), "n", "form", F.when(moved, F.col("cut")).alias("prefix_chars"),
                        F.when(moved, F.col("end") - F.col("cut")).alias("middle_chars"), "output")


def restore_texts(examples: DataFrame, output: str = "output", form: str = "form", restored: str = "restored",
                  sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """``examples`` with one more column, ``restored``: the text that each output was built from.

    A null output gives an empty text, a null form counts as plain.
    """
    check_sentinels(sentinels)
    marks = [s.encode() for s in sentinels]
    names = [c for c in examples.columns if c != restored]
    whole = examples.select(F.coalesce(F.col(form), F.lit(PLAIN)).alias("_form"), F.coalesce(F.col(output), F.lit("")).alias("_output"),
                            F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts_of(batch, PART_BYTES)):
            texts = restore(part.column(1), part.column(0).to_numpy(zero_copy_only=False), marks)
            yield pa.RecordBatch.from_arrays([part.column(2), texts], ["row", "restored"])

    kind = whole.schema["row"].dataType.simpleString()
    return whole.mapInArrow(read, f"row {kind}, restored string").select("row.*", F.col("restored").alias(restored))
