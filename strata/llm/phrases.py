"""Phrases whose words belong together: collocations of two or more words, per language.

Pairs are counted inside Arrow batches. Words are numbered by frequency, so that frequent pairs crowd into few tiles of the
pair matrix: those are counted in dense arrays by direct address, and all others as sorted coordinates. A pair that is
frequent in the whole corpus becomes a word of its own, numbered by frequency again, and its pairs with the next word are
the phrases of three; longer ones follow alike. Spark sums up the counts of all batches.

A phrase can only be frequent if those that it begins and ends with are. So words and pairs are counted by their hashes
first, which is cheap, and tasks learn the frequent ones from a bit per hash, in an array of bounded size. Only what
has its bit set is counted by its text. Phrases that share a hash or bit merely cost a count that is dropped in the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.workers import releasing

# Pieces of text end at these characters, words at spaces and tabs. 0xFF occurs in no UTF-8 text.
PIECE_END = b".,;:!?\n\v\f\r"
FOLDED = bytes(10 if b in PIECE_END else b + 32 if 65 <= b <= 90 else b for b in range(256))
BREAK = b"\xff"
NO_WORD = -1
STRETCH_BYTES = 4_000_000  # a longer text is read in parts
COUNTED_TOGETHER = 800_000  # words counted before their sums are handed over
MOST_WORDS = 200_000  # distinct words that end such a part early
TILE = 1024  # words per side of a tile
DENSE_SHARE = 8  # a tile is dense when it has a pair for every so many of its cells
FILTER_BITS = 2**28  # of the array of frequent phrases, at most
ROWS_TOGETHER = 200_000


class WordNumbers(dict):
    """Numbers the words of one language in a list that all languages share."""

    def __init__(self, words: list[bytes], langs: list[str], lang: str):
        super().__init__({BREAK: NO_WORD})
        self.words, self.langs, self.lang = words, langs, lang

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.langs.append(self.lang)
        return number


def stretches(text: bytes) -> Iterator[bytes]:
    """A text in lower case, cut between pieces where it is long."""
    text, start = text.translate(FOLDED), 0
    while start < len(text):
        end = text.find(b"\n", start + STRETCH_BYTES) + 1 or len(text)
        yield text[start:end]
        start = end


def numbered_words(text: bytes, numbers: WordNumbers) -> np.ndarray:
    """The numbers of the words of a stretch, with a break after each piece."""
    words = text.replace(b"\n", b" \xff ").split()
    words.append(BREAK)
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def by_frequency(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranks in place of ``numbers``, the number that each rank had, and how often it occurs."""
    counts = np.bincount(numbers[numbers >= 0], minlength=size)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(size + 1, np.int64)
    rank[order], rank[-1] = np.arange(size), NO_WORD
    return rank[numbers], order, counts[order]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks and their counts."""
    width = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * width + right // TILE
    order = np.argsort(tile, kind="stable")
    tile, left, right = tile[order], left[order], right[order]
    starts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])) if len(tile) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(tile)))
    dense = sizes * DENSE_SHARE >= TILE * TILE
    found = []
    for start, size in zip(starts[dense], sizes[dense]):
        a, b = left[start:start + size], right[start:start + size]
        counts = np.bincount(a % TILE * TILE + b % TILE, minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        found.append((a[0] // TILE * TILE + cells // TILE, b[0] // TILE * TILE + cells % TILE, counts[cells]))
    rest = np.repeat(~dense, sizes)
    keys, counts = np.unique(left[rest] << 32 | right[rest], return_counts=True)
    found.append((keys >> 32, keys & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(c) for c in zip(*found))


def joined_hash(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (phrase << np.uint64(17) | phrase >> np.uint64(47)) ^ word


def phrase_hash(lang: Column, words: Column) -> Column:
    """As ``joined_hash`` over all words of a phrase."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda h, w: F.shiftleft(h, 17).bitwiseOR(F.shiftrightunsigned(h, 47)).bitwiseXOR(
        F.xxhash64(lang, w)))


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    place = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Part:
    """Words of several texts, and the phrases of growing length that begin at each."""

    def __init__(self, found: list[np.ndarray], words: list[bytes], langs: list[str]):
        ranks, order, self.counts = by_frequency(np.concatenate(found), len(words))
        self.word = ranks
        self.langs = pa.array(langs, pa.string()).dictionary_encode().take(pa.array(order))
        self.texts = pa.array(words, pa.binary()).take(pa.array(order))
        seeds = {lang: xxhash.xxh64_intdigest(lang.encode(), 42) for lang in set(langs)}
        self.word_hash = np.array([xxhash.xxh64_intdigest(words[i], seeds[langs[i]]) for i in order], np.uint64)
        # The phrase that begins at each word: at first the word itself.
        self.phrase, self.phrase_hash, self.phrase_texts, self.phrase_langs = ranks, self.word_hash, self.texts, self.langs
        self.length = 1

    def follow(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where a phrase and a word after it stand, with the number of each."""
        after = self.word[self.length:]
        at = np.flatnonzero((self.phrase[:len(after)] >= 0) & (after >= 0))
        return at, self.phrase[at], after[at]

    def extend(self, bits: np.ndarray) -> None:
        """Make frequent phrases one word longer; at all other places none begins."""
        at, phrase, word = self.follow()
        kept = marked(bits, joined_hash(self.phrase_hash[phrase], self.word_hash[word]))
        at, keys = at[kept], phrase[kept] << 32 | word[kept]
        distinct, number = np.unique(keys, return_inverse=True)
        longer = np.full(len(self.phrase), NO_WORD, np.int64)
        longer[at] = number
        self.phrase, order, self.phrase_counts = by_frequency(longer, len(distinct))
        a, b = distinct[order] >> 32, distinct[order] & 0xFFFFFFFF
        self.phrase_hash = joined_hash(self.phrase_hash[a], self.word_hash[b])
        self.phrase_texts, self.phrase_langs = self.joined(a, b)
        self.length += 1

    def joined(self, phrase: np.ndarray, word: np.ndarray) -> tuple[pa.Array, pa.Array]:
        texts = pc.binary_join_element_wise(self.phrase_texts.take(pa.array(phrase)), self.texts.take(pa.array(word)), b" ")
        return texts, self.phrase_langs.take(pa.array(phrase))

    def hashes(self) -> Iterator[pa.RecordBatch]:
        """Counts of all words and pairs by hash."""
        a, b, counts = count_pairs(*self.follow()[1:])
        for hashes, n in ((self.word_hash, self.counts), (joined_hash(self.word_hash[a], self.word_hash[b]), counts)):
            for i in range(0, len(n), ROWS_TOGETHER):
                yield pa.RecordBatch.from_arrays([pa.array(hashes[i:i + ROWS_TOGETHER].view(np.int64)), pa.array(n[i:i + ROWS_TOGETHER], pa.int64())],
                                                 ["hash", "n"])

    def longer_phrases(self) -> Iterator[pa.RecordBatch]:
        """Counts of all phrases one word longer that begin and end with a frequent one."""
        at, phrase, word = self.follow()
        ends_well = self.phrase[at + 1] >= 0
        a, b, counts = count_pairs(phrase[ends_well], word[ends_well])
        for i in range(0, len(a), ROWS_TOGETHER):
            texts, langs = self.joined(a[i:i + ROWS_TOGETHER], b[i:i + ROWS_TOGETHER])
            yield rows(langs, texts, counts[i:i + ROWS_TOGETHER])

    def own_phrases(self) -> Iterator[pa.RecordBatch]:
        """Counts of the phrases that begin at each word now."""
        for i in range(0, len(self.phrase_counts), ROWS_TOGETHER):
            yield rows(self.phrase_langs[i:i + ROWS_TOGETHER], self.phrase_texts[i:i + ROWS_TOGETHER], self.phrase_counts[i:i + ROWS_TOGETHER])

    def single_words(self, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Counts of frequent words, and of each language's words together in a row without phrase."""
        kept = np.flatnonzero(marked(bits, self.word_hash))
        for i in range(0, len(kept), ROWS_TOGETHER):
            chosen = kept[i:i + ROWS_TOGETHER]
            yield rows(self.langs.take(pa.array(chosen)), self.texts.take(pa.array(chosen)), self.counts[chosen])
        sums = np.bincount(self.langs.indices.to_numpy(), self.counts, len(self.langs.dictionary)).astype(np.int64)
        yield rows(self.langs.dictionary, pa.nulls(len(sums), pa.binary()), sums)


def rows(langs: pa.Array, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs.cast(pa.string()), phrases.cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


def counted_parts(texts: DataFrame, counts_of: Callable[[Part], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``counts_of`` returns for the words of ``lang, text`` rows, some texts or part of one at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, words, langs, numbers, size = [], [], [], {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                for stretch in stretches(text.as_py()):
                    if lang not in numbers:
                        numbers[lang] = WordNumbers(words, langs, lang)
                    found.append(numbered_words(stretch, numbers[lang]))
                    size += len(found[-1])
                    if words and (size >= COUNTED_TOGETHER or len(words) >= MOST_WORDS):
                        yield from counts_of(Part(found, words, langs))
                        found, words, langs, numbers, size = [], [], [], {}, 0
        if words:
            yield from counts_of(Part(found, words, langs))

    return texts.mapInArrow(releasing(count), schema)


def phrase_counts(texts: DataFrame, frequent: Sequence[np.ndarray], longest: int, at_least: int) -> DataFrame:
    """``lang, phrase, n`` of frequent phrases of ``lang, text`` rows.

    The first bit array in ``frequent`` knows words and pairs. With it alone, phrases of one to three words are counted,
    up to ``longest``, and a row per language has null for its phrase and the number of all words. Each further array knows
    phrases one word longer, and only those that extend the last ones are counted.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tuple(frequent))

    def counts_of(part: Part) -> Iterator[pa.RecordBatch]:
        if len(shared.value) == 1:
            yield from part.single_words(shared.value[0])
        for bits in shared.value:
            part.extend(bits)
        if len(shared.value) == 1:
            yield from part.own_phrases()
        if part.length < longest:
            yield from part.longer_phrases()

    counts = counted_parts(texts, counts_of, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where(F.col("phrase").isNull() | (F.col("n") >= at_least))


def bits_of(hashes: DataFrame) -> np.ndarray:
    """An array with a bit for each ``hash``; its size follows their number, up to FILTER_BITS."""
    size = min(FILTER_BITS, 2 ** max(16, (16 * hashes.count()).bit_length()))
    places = hashes.select(F.col("hash").bitwiseAND(F.lit(size - 1)).alias("place"))
    cells = places.groupBy(F.shiftright("place", 5).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits")).toArrow()
    bits = np.zeros(size // 32, "<u4")
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bits.view(np.uint8)


def weakest_cuts(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of each phrase of two words or more, at the cut with the lowest score (the first of equal ones)."""
    words = F.split("phrase", " ")
    phrases = counts.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")), " ").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    # Decimals hold the products exactly; the quotient is a million at most.
    score = F.expr("(cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) "
                   "div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def within_longer(counts: DataFrame, longest: int) -> DataFrame:
    """``lang, phrase, longer``: the greatest count of a longer phrase that holds it."""
    inner = F.expr(f"""flatten(transform(sequence(2, {longest - 1}), length -> if(size(words) > length,
        transform(sequence(1, size(words) - length + 1), i -> array_join(slice(words, i, length), ' ')), array())))""")
    longer = counts.select("lang", "n", F.split("phrase", " ").alias("words")).where(F.size("words") > 2)
    return longer.select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def mine_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = 3, at_least: int = 10, most_absorbed: int = 50,
                 best: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of each language whose words belong together most.

    Upper-case A-Z count as lower case. Phrases of 2 to ``longest`` words within a piece of text count if they occur ``at_least``
    times; ``a`` is that number. ``score`` is 1,000,000 a² / (l r), rounded down, where ``l`` and ``r`` are the counts of the two
    parts at the cut where this is lowest, and ``n`` is the number of the language's words. A phrase is left out if a longer
    one that holds it has ``most_absorbed`` per cent of its count or more. Equal scores rank by ``a``, then by phrase.

    A null language is ``und``. Null texts are empty, repeated rows count each time, and other columns are ignored. A
    language without frequent phrases has no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    hashes = counted_parts(texts, Part.hashes, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    frequent = [bits_of(staged(hashes.where(F.col("n") >= at_least)))]
    counts = staged(phrase_counts(texts, frequent, longest, at_least))
    for length in range(3, longest):
        words = F.split("phrase", " ")
        frequent.append(bits_of(counts.where(F.size(words) == length).select(phrase_hash(F.col("lang"), words).alias("hash"))))
        counts = counts.unionByName(staged(phrase_counts(texts, frequent, longest, at_least)))
    found = weakest_cuts(counts)
    if longest > 2:
        absorbed = F.coalesce(100 * F.col("longer") >= most_absorbed * F.col("a"), F.lit(False))
        found = found.join(within_longer(counts, longest), ["lang", "phrase"], "left").where(~absorbed)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    totals = counts.where(F.col("phrase").isNull()).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
