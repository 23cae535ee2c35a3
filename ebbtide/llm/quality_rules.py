"""Quality rules: repetition, length and character n-gram perplexity.

Two language models are counted over all texts with Spark: one of the sequences
of eight characters inside words, and one of how a word starts after the last
three characters of the word before.  The second one notices words out of order,
as when capitals don't follow the end of a sentence.  Characters fall into 64
classes.  Sequences of four are smoothed by modified Kneser-Ney, and kept as at
most 2^24 sorted hashes a model.  Those of eight are as many as the texts hold,
so they stay in a table: tasks know the most frequent ones, and the others are
joined to the texts that hold them.  A text is rejected when
either perplexity lies far above or below that of its language: above for
gibberish, below for text made from a template.  How far is usual depends on
the length, as the mean of a short text strays more.  Copies and near copies
count once for what is usual, and little in the models, so a page that is found
everywhere doesn't set it.  A language of few texts is judged by what is usual in all languages
together.  Nothing depends on how the input is split into tasks.

Words are what stands between ASCII white space.  Null texts have no words.
Texts are read whole.  A null language is a language of its own.  Repeated rows
are each judged.  Output columns replace input columns of the
same names.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.llm.blocks import Numbering, Slices, in_blocks, texts_of
from ebbtide.session import setting, work_dir

ORDER = 4
LONG_ORDER = 8
BITS = 6
SHORT = (1 << BITS * ORDER) - 1
WORD_END = 63
SYMBOLS = b"#*$%&|<>"

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEATED_WINDOW = 5
# How many standard deviations a text's log-perplexity may lie off the middle.
BAND_WIDTH = 8.0
# Texts of a language may be so much alike that rounding would reject them.
MIN_DEVIATION = 0.004
# A language with fewer different texts has no band of its own.
MIN_TEXTS = 100
# These bound the memory of a task, as several share an executor: how many new words are
# described at once, how many it knows before it forgets them, and how many rows it is sent at once.
WORDS_AT_ONCE = 20_000
MAX_WORDS = 200_000
ROWS_AT_ONCE = 1000
# Near copies count at most like this share of all texts in the language models.
COMMON_SHARE = 1e-4
# The weight of a usual text, in whole numbers so that sums don't depend on their order.
FULL_WEIGHT = 1 << 20
# Gains are whole numbers for the same reason: so many make up a gain of 1.
GAIN_UNIT = 1 << 20
# The model of short sequences counts like so many characters after each longer beginning,
# so that a few near copies don't make each other's rare words likely.
EXPECTED = 256
# How many of the long sequences each task knows at most.
FREQUENT = 1 << 21


def character_classes() -> np.ndarray:
    """The class of each byte: letters, digits, punctuation and bytes of other characters."""
    classes = np.zeros(256, np.int64)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    classes[ord("0") : ord("9") + 1] = 27
    punctuation = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~\\", np.uint8)
    classes[punctuation] = 28 + np.arange(len(punctuation)) % 24
    classes[128:] = 52 + np.arange(128) % 11
    return classes


def start_classes() -> np.ndarray:
    """The class of a word's first byte, with capitals apart from small letters."""
    classes = 54 + np.arange(256) % 9
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    classes[ord("0") : ord("9") + 1] = 27
    classes[ord("A") : ord("Z") + 1] = np.arange(28, 54)
    return classes


CLASSES = character_classes()
START_CLASSES = start_classes()


def edges(words: list[bytes]) -> np.ndarray:
    """How each word starts, and its last characters as what stands before the next word."""
    starts = START_CLASSES[np.frombuffer(b"".join(word[:1] for word in words), np.uint8)]
    ends = CLASSES[np.frombuffer(
        b"".join(word[1 - ORDER :].lower().rjust(ORDER - 1) for word in words), np.uint8
    )].reshape(-1, ORDER - 1)
    return np.stack([starts, ends @ (1 << BITS * np.arange(ORDER - 1, 0, -1))], 1)


def sequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every character with the seven before it, and each word's number of them.

    The end of a word counts as a character and stands for those before its start.
    The last bits are the hash of the character with the three before it.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    text = b" ".join(words).lower() + b" "
    classes = CLASSES[np.frombuffer(text, np.uint8)]
    ends = np.cumsum(lengths)
    classes[ends - 1] = WORD_END
    place = np.arange(len(classes)) - np.repeat(ends - lengths, lengths)
    hashes = classes.copy()
    for back in range(1, LONG_ORDER):
        before = np.full(len(classes), WORD_END)
        before[back:] = classes[:-back]
        hashes |= np.where(place < back, WORD_END, before) << BITS * back
    return hashes, lengths


def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    """The values of the wanted keys in a sorted array."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


class KneserNey:
    """A modified Kneser-Ney model in sorted arrays of sequence hashes."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order].astype(float)
        levels = [(hashes, counts)]
        for length in range(ORDER - 1, 0, -1):
            # Shorter sequences count the different characters that stand before them.
            levels.append(np.unique(levels[-1][0] & (1 << BITS * length) - 1, return_counts=True))
        single, counts = levels.pop()
        self.single = np.full(1 << BITS, 0.5)
        self.single[single] += counts
        self.single /= self.single.sum()
        self.levels = [self.discounted(*level) for level in reversed(levels)]

    @staticmethod
    def discounted(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sequences with their discounted shares, and contexts with what is left for shorter ones."""
        ones, twos, threes, fours = (np.sum(counts == n) + 1 for n in (1, 2, 3, 4))
        y = ones / (ones + 2 * twos)
        discounts = np.clip(
            [0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes],
            [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95],
        )
        taken = discounts[np.minimum(counts, 3).astype(int)]
        contexts, inverse = np.unique(hashes >> BITS, return_inverse=True)
        totals = np.bincount(inverse, counts)
        return (hashes, (counts - taken) / totals[inverse], contexts,
                np.bincount(inverse, taken) / totals)

    def surprise(self, hashes: np.ndarray) -> np.ndarray:
        """The negative log-probability of each character after those before it."""
        different, inverse = np.unique(hashes, return_inverse=True)
        chance = self.single[different & (1 << BITS) - 1]
        for length, (keys, shares, contexts, left) in enumerate(self.levels, 2):
            wanted = different & (1 << BITS * length) - 1
            chance = chance * find(contexts, left, wanted >> BITS, 1) + find(keys, shares, wanted, 0)
        return -np.log(chance)[inverse]


@dataclass
class Band:
    """The usual log-perplexity of a language, whose spread shrinks with a power of the length."""

    middle: float
    scale: float
    power: float


@dataclass
class LongSequences:
    """How much likelier a character is after the seven before it than after three.

    `gains` has a row for every sequence in the texts, and `frequent` the sorted
    hashes and the gains of those found most often.
    """

    gains: DataFrame
    frequent: tuple[np.ndarray, np.ndarray]


@dataclass
class QualityModel:
    """The models of characters inside words and at word borders, with their usual perplexities.

    Each kind of perplexity has a band for every common language, and one for
    all languages together under None.
    """

    characters: KneserNey
    borders: KneserNey
    longer: LongSequences
    bands: tuple[dict[str | None, Band], dict[str | None, Band]]


class HashedWords:
    """The different words of a task, with a hash of each that all tasks share."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.words = Numbering()
        self.hashes = np.zeros(0, np.uint64)
        self.edges = np.zeros((0, 2), np.int64)

    def numbers(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.words) > MAX_WORDS:
            self.forget()
        found = [self.words.numbers(text.split()) for text in texts]
        for i in range(0, len(self.words.new), WORDS_AT_ONCE):
            self.describe(self.words.new[i : i + WORDS_AT_ONCE])
        self.words.new = []
        return found

    def describe(self, new: list[bytes]) -> None:
        digests = b"".join(hashlib.blake2b(word, digest_size=8).digest() for word in new)
        self.hashes = np.concatenate([self.hashes, np.frombuffer(digests, np.uint64)])
        self.edges = np.concatenate([self.edges, edges(new)])

    def borders(self, words: np.ndarray) -> np.ndarray:
        """The hash of each word's start with the end of the word before."""
        return self.edges[words[1:], 0] | self.edges[words[:-1], 1]

    def windows(self, words: np.ndarray) -> np.ndarray:
        """The hash of each few words in a row; a text shorter than that has none."""
        count = max(0, len(words) - REPEATED_WINDOW + 1)
        single, hashes = self.hashes[words], np.zeros(count, np.uint64)
        for i in range(REPEATED_WINDOW):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + single[i : i + count]
        return hashes

    def likeness(self, words: np.ndarray) -> int:
        """A number that copies share, and near copies mostly: their smallest window."""
        if not len(words):
            return 0
        if len(words) < REPEATED_WINDOW:
            words = np.resize(words, REPEATED_WINDOW)
        return int(self.windows(words).min().view(np.int64))


class WordFacts(HashedWords):
    """What is known about each different word of a task."""

    def __init__(
        self, characters: KneserNey, borders: KneserNey, frequent: tuple[np.ndarray, np.ndarray]
    ) -> None:
        self.characters, self.border_model, self.frequent = characters, borders, frequent
        super().__init__()

    def forget(self) -> None:
        super().forget()
        # Surprise, length of the sequence with its end, characters, symbols.
        self.facts = np.zeros((0, 4))
        # The sequences whose gain is not known here.
        self.rare = Slices(np.int64)

    def describe(self, new: list[bytes]) -> None:
        super().describe(new)
        hashes, lengths = sequences(new)
        starts = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b" ".join(new) + b" ", np.uint8)
        different, inverse = np.unique(hashes, return_inverse=True)
        gains = find(*self.frequent, different, np.nan)
        rare = np.isnan(gains)[inverse]
        self.rare.add(hashes[rare], np.add.reduceat(rare.astype(int), starts))
        surprise = self.characters.surprise(different & SHORT) - np.nan_to_num(gains) / GAIN_UNIT
        sums = [np.add.reduceat(values, starts) for values in (
            surprise[inverse], (flat & 0xC0 != 0x80).astype(int),
            np.isin(flat, np.frombuffer(SYMBOLS, np.uint8)).astype(int),
        )]
        facts = np.stack([sums[0], lengths, sums[1] - 1, sums[2]], 1)
        self.facts = np.concatenate([self.facts, facts])

    def log_perplexities(self, texts: list[np.ndarray]) -> list[tuple[float, float]]:
        """The mean surprise inside words and at the borders of each text, 0 where there are none."""
        borders = [self.borders(words) for words in texts]
        surprise = self.border_model.surprise(np.concatenate(borders)).astype(np.float32)
        stops, found = np.cumsum([len(b) for b in borders]), []
        for words, border, stop in zip(texts, borders, stops, strict=True):
            inside, length = self.facts[words, :2].sum(0)
            across = surprise[stop - len(border) : stop]
            found.append((float(inside / length) if length else 0.0,
                          float(across.mean(dtype=float)) if len(across) else 0.0))
        return found

    def repeated_words(self, words: np.ndarray) -> int:
        """How many words stand in a window that occurs twice or more in the text."""
        hashes = self.windows(words)
        windows = len(hashes)
        if windows < 2:
            return 0
        ordered = np.sort(hashes)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(again):
            return 0
        repeated, covered = np.isin(hashes, again), np.zeros(len(words), bool)
        for i in range(REPEATED_WINDOW):
            covered[i : i + windows] |= repeated
        return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def language_code(language: str | None) -> str:
    """The two letters of a language, so that there are only so many bands."""
    code = (language or "").lower()[:2]
    return code if code.isascii() and code.isalpha() else ""


def write_in_small_batches(df: DataFrame, folder: str) -> None:
    """Write what tasks make of texts, and send them no more than `ROWS_AT_ONCE` texts at a time."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(df.sparkSession.conf.get(key))
    with setting(df.sparkSession, key, str(min(rows, ROWS_AT_ONCE) if rows > 0 else ROWS_AT_ONCE)):
        df.write.parquet(folder)


def common_texts(df: DataFrame, text: str) -> dict[int, int]:
    """What a text weighs whose near copies hold more than a small share of all texts.

    Together they weigh as much as that share.  There can be no more than
    `1 / COMMON_SHARE` such groups, whatever the size of the table.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = HashedWords()
        for batch in in_blocks(batches, text):
            found = [words.likeness(n) for n in words.numbers(texts_of(batch.column(text))) if len(n)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["likeness"])

    folder = work_dir(df.sparkSession, "likeness")
    write_in_small_batches(df.select(text).mapInArrow(describe, "likeness long").groupBy("likeness").agg(
        F.count("*").alias("texts")
    ), folder)
    groups = df.sparkSession.read.parquet(folder)
    usual = max(1, int((groups.agg(F.sum("texts")).first()[0] or 0) * COMMON_SHARE))
    return {row["likeness"]: max(1, FULL_WEIGHT * usual // row["texts"])
            for row in groups.where(F.col("texts") > usual).collect()}


def count_sequences(df: DataFrame, text: str) -> DataFrame:
    """How often each hashed character sequence occurs in all texts, in words or at `border`s.

    `weight` counts common texts for less, and `seen` is the plain number for those in words.
    """
    common = common_texts(df, text)

    def tally(words: Numbering, counts: np.ndarray) -> pa.RecordBatch:
        different, parts = list(words), []
        for i in range(0, len(words), WORDS_AT_ONCE):
            hashes, lengths = sequences(different[i : i + WORDS_AT_ONCE])
            parts.append(added(hashes, np.repeat(counts[:, i : i + WORDS_AT_ONCE], lengths, 1)))
        return to_batch(False, *added(*(np.concatenate(p, -1) for p in zip(*parts, strict=True))))

    def added(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, inverse = np.unique(hashes, return_inverse=True)
        return found, np.stack([np.bincount(inverse, c) for c in counts])

    def to_batch(border: bool, hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.repeat(border, len(hashes)), pa.array(hashes),
             *(pa.array(c.astype(np.int64)) for c in counts)],
            names=["border", "hash", "weight", "seen"],
        )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = HashedWords(), np.zeros((2, 0))
        for batch in in_blocks(batches, text):
            numbers = words.numbers(texts_of(batch.column(text)))
            weights = [common.get(words.likeness(n), FULL_WEIGHT) for n in numbers]
            borders = [words.borders(n) for n in numbers]
            different, inverse = np.unique(np.concatenate(borders), return_inverse=True)
            sums = np.bincount(inverse, np.repeat(weights, list(map(len, borders))), len(different))
            yield to_batch(True, different, np.stack([sums, np.zeros(len(sums))]))
            together = np.concatenate(numbers)
            found = np.stack([
                np.bincount(together, np.repeat(weights, list(map(len, numbers))), len(words.words)),
                np.bincount(together, minlength=len(words.words)),
            ]).astype(float)
            found[:, : counts.shape[1]] += counts
            counts = found
            if len(words.words) > MAX_WORDS:
                yield tally(words.words, counts)
                words.forget()
                counts = np.zeros((2, 0))
        if len(words.words):
            yield tally(words.words, counts)

    return (
        df.select(text).mapInArrow(count, "border boolean, hash long, weight long, seen long")
        .groupBy("border", "hash").agg(F.sum("weight").alias("weight"), F.sum("seen").alias("seen"))
        .where("weight > 0")
    )


def find_gains(counted: DataFrame, characters: KneserNey) -> LongSequences:
    """How much each long sequence in words tells beyond its last four characters.

    One occurrence is left out of each count, as it belongs to the text that is judged.
    """

    def gain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, count, total, followers = (batch.column(i).to_numpy() for i in range(4))
            short = np.exp(-characters.surprise(hashes & SHORT))
            gains = np.log(((count - 1) / short + followers + EXPECTED) / (total + EXPECTED))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.rint(gains * GAIN_UNIT).astype(np.int64)), batch.column(4)],
                names=["hash", "gain", "seen"],
            )

    # No more than 64 sequences begin alike.
    alike = Window.partitionBy(F.shiftright("hash", BITS))
    folder = work_dir(counted.sparkSession, "sequence-gains")
    counted.where("not border").withColumn("count", F.ceil(F.col("weight") / FULL_WEIGHT)).select(
        "hash", "count", F.sum("count").over(alike).alias("total"),
        F.count("*").over(alike).alias("followers"), "seen",
    ).mapInArrow(gain, "hash long, gain long, seen long").write.parquet(folder)
    gains = counted.sparkSession.read.parquet(folder)
    # The frequent ones are those seen at least so many times, a power of two.
    doublings = gains.groupBy(F.floor(F.log2("seen")).alias("doubling")).count().collect()
    least, known = 64, 0
    for row in sorted(doublings, reverse=True):
        known += row["count"]
        if known > FREQUENT:
            break
        least = row["doubling"]
    frequent = gains.where(F.log2("seen") >= least).select("hash", "gain").toArrow()
    hashes, values = (frequent.column(i).to_numpy() for i in range(2))
    order = np.argsort(hashes)
    # The first is no sequence's hash, so that there always is one.
    return LongSequences(gains, (np.append(-1, hashes[order]), np.append(0, values[order]).astype(np.int32)))


def fit_band(spreads: list) -> Band:
    """One band through the quartiles of all lengths, each weighing as much as it has texts."""
    texts, log_words = (np.array([row[c] for row in spreads], float) for c in ("texts", "log_words"))
    low, middles, high = np.array([row["quartiles"] for row in spreads]).T
    order = np.argsort(middles)
    half = np.searchsorted(np.cumsum(texts[order]), texts.sum() / 2)
    spread = np.log(np.maximum((high - low) / 1.349, MIN_DEVIATION))
    away = log_words - np.average(log_words, weights=texts)
    # Independent words would give -1/2, texts of different kinds 0.
    power = np.clip((texts * away * spread).sum() / max((texts * away**2).sum(), 1e-9), -0.5, 0)
    scale = np.exp(np.average(spread - power * log_words, weights=texts))
    return Band(float(middles[order][half]), float(scale), float(power))


def count_models(df: DataFrame, text: str) -> tuple[KneserNey, KneserNey, LongSequences]:
    """Count the models of characters inside words and at word borders over all texts."""
    folder = work_dir(df.sparkSession, "sequences")
    write_in_small_batches(count_sequences(df, text), folder)
    counted = df.sparkSession.read.parquet(folder)
    # At most 2^24 rows of each kind.
    short = counted.groupBy("border", F.col("hash").bitwiseAND(SHORT).alias("hash")).agg(
        F.ceil(F.sum("weight") / FULL_WEIGHT).alias("count")
    ).toPandas()

    def model_of(rows: pd.DataFrame) -> KneserNey:
        if rows.empty:
            return KneserNey(np.array([WORD_END]), np.array([1]))
        return KneserNey(rows["hash"].to_numpy(), rows["count"].to_numpy())

    characters = model_of(short[~short["border"]])
    return characters, model_of(short[short["border"]]), find_gains(counted, characters)


def fit_bands(measured: DataFrame) -> tuple[dict[str | None, Band], dict[str | None, Band]]:
    """Find the usual perplexities of measured texts, inside words and at word borders."""
    # Of near copies, the one with the smallest numbers stands for all.
    different = measured.where("n_words > 0").groupBy("quality_language", "quality_likeness").agg(
        F.min(F.struct("n_words", "perplexity", "border_perplexity")).alias("text")
    )
    found = F.array(F.log("text.perplexity"), F.log("text.border_perplexity"))
    rounded = different.select(
        F.col("quality_language").alias("language"), F.col("text.n_words").alias("words"),
        F.posexplode(found).alias("kind", "value"),
    ).groupBy(
        "kind", F.floor(F.log2("words")).alias("length"), "language", F.round("value", 4).alias("value")
    ).agg(F.count("*").alias("texts"), F.sum(F.log("words")).alias("log_words"))
    # One row for each doubling of length and two-letter language, or null for all languages.
    spreads = rounded.rollup("kind", "length", "language").agg(
        F.sum("texts").alias("texts"), (F.sum("log_words") / F.sum("texts")).alias("log_words"),
        F.percentile("value", [0.25, 0.5, 0.75], F.col("texts")).alias("quartiles"),
    ).where("length is not null").collect()
    bands = ({None: Band(0.0, np.inf, 0.0)}, {None: Band(0.0, np.inf, 0.0)})
    by_language = defaultdict(list)
    for row in spreads:
        by_language[row["kind"], row["language"]].append(row)
    for (kind, code), rows in by_language.items():
        if code is None or sum(row["texts"] for row in rows) >= MIN_TEXTS:
            bands[kind][code] = fit_band(rows)
    return bands


def fit_quality_model(df: DataFrame, text: str = "text", language: str = "lang") -> QualityModel:
    """Count the language models over all texts, then find the bands of their perplexities."""
    models = count_models(df, text)
    measured = with_measures(df.select(text, language), *models, text, language, keep_text=False)
    return QualityModel(*models, fit_bands(measured))


COUNTS = [
    T.StructField("n_words", T.LongType(), False),
    T.StructField("word_chars", T.LongType(), False),
    T.StructField("n_symbols", T.LongType(), False),
    T.StructField("n_dup_lines", T.LongType(), False),
    T.StructField("n_repeat_words", T.LongType(), False),
    T.StructField("base_failed", T.BooleanType(), False),
    T.StructField("perplexity", T.DoubleType(), False),
    T.StructField("border_perplexity", T.DoubleType(), False),
]
# What the bands are found by.
GROUPS = [
    T.StructField("quality_language", T.StringType(), False),
    T.StructField("quality_likeness", T.LongType(), False),
]
# What the gains of rare sequences are added by.
RARE = [
    T.StructField("quality_length", T.LongType(), False),
    T.StructField("quality_rare", T.ArrayType(T.LongType(), False), False),
]


def with_measures(
    df: DataFrame, characters: KneserNey, borders: KneserNey, longer: LongSequences, text: str,
    language: str, keep_text: bool = True,
) -> DataFrame:
    """Add each text's counts and perplexities, its language code and what near copies share.

    The rows are written and read again, so that each text is measured once.
    """
    added = [*COUNTS, *GROUPS, *RARE]
    names = ["kept", "quality_row", *(f.name for f in added)]
    fields = [f for f in df.schema.fields if f.name not in names and (keep_text or f.name != text)]
    schema = T.StructType([*fields, *added])
    frequent = longer.frequent

    def measure(words: np.ndarray, found: tuple, body: bytes, code: str | None, facts: WordFacts) -> tuple:
        count, repeated = len(words), facts.repeated_words(words)
        failed = count < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * count
        length, chars, symbols = facts.facts[words, 1:].sum(0).astype(int).tolist()
        return (count, chars, symbols, repeated_lines(body), repeated, failed, *np.exp(found).tolist(),
                language_code(code), facts.likeness(words), length)

    def rules(batches):
        facts = WordFacts(characters, borders, frequent)
        for batch in in_blocks(batches, text):
            texts = texts_of(batch.column(text))
            numbers = facts.numbers(texts)
            rows = [measure(*row, facts) for row in zip(
                numbers, facts.log_perplexities(numbers), texts, batch.column(language).to_pylist(),
                strict=True,
            )]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in fields),
                 *(pa.array(c) for c in zip(*rows, strict=True)),
                 pa.array(facts.rare.take_each(numbers), pa.list_(pa.int64()))],
                names=schema.names,
            )

    folder = work_dir(df.sparkSession, "quality")
    write_in_small_batches(
        df.mapInArrow(rules, schema).withColumn("quality_row", F.monotonically_increasing_id()), folder
    )
    return with_rare_gains(df.sparkSession.read.parquet(folder), longer.gains)


def with_rare_gains(measured: DataFrame, gains: DataFrame) -> DataFrame:
    """Correct the perplexity inside words by the sequences that tasks don't know.

    A sequence that was in no text when the model was counted is judged by its
    last four characters.
    """
    folder = work_dir(measured.sparkSession, "rare-gains")
    measured.select("quality_row", F.explode("quality_rare").alias("hash")).join(
        gains.select("hash", "gain"), "hash"
    ).groupBy("quality_row").agg(F.sum("gain").alias("quality_gain")).write.parquet(folder)
    found = measured.sparkSession.read.parquet(folder)
    gain = F.coalesce("quality_gain", F.lit(0)) / GAIN_UNIT / F.greatest("quality_length", F.lit(1))
    return measured.join(found, "quality_row", "left").withColumn(
        "perplexity", F.col("perplexity") * F.exp(-gain)
    ).drop("quality_row", "quality_gain", *(f.name for f in RARE))


def with_verdict(measured: DataFrame, bands: tuple[dict, dict]) -> DataFrame:
    """Add `kept` to measured texts: base rules passed, and both perplexities in their bands."""
    usual = ~F.col("base_failed")
    for name, by_code in zip(("perplexity", "border_perplexity"), bands, strict=True):
        lookup = F.create_map(*(
            part for code, band in by_code.items()
            for part in (F.lit("all" if code is None else code),
                         F.array(F.lit(band.middle), F.lit(band.scale), F.lit(band.power)))
        ))
        band = F.coalesce(F.element_at(lookup, F.col("quality_language")), F.element_at(lookup, F.lit("all")))
        deviation = F.greatest(
            band[1] * F.pow(F.greatest("n_words", F.lit(1)), band[2]), F.lit(MIN_DEVIATION)
        )
        usual &= F.abs(F.log(name) - band[0]) <= BAND_WIDTH * deviation
    return measured.withColumn("kept", usual).drop(*(f.name for f in GROUPS))


def with_quality(
    df: DataFrame, model: QualityModel, text: str = "text", language: str = "lang"
) -> DataFrame:
    """Add each text's counts, its perplexities and whether it is kept.

    `base_failed` marks texts of fewer than 10 words, and those where more
    than a fifth of the words stand in repeated passages.
    """
    measured = with_measures(df, model.characters, model.borders, model.longer, text, language)
    return with_verdict(measured, model.bands)


def judge_texts(df: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Fit a model to the texts and judge them by it; returns all columns but the text.

    Each text is measured once, and its numbers serve for the bands and the verdict.
    """
    measured = with_measures(df, *count_models(df, text), text, language, keep_text=False)
    return with_verdict(measured, fit_bands(measured))
