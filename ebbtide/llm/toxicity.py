"""Toxic texts by a string-kernel classifier with Nyström landmarks.

Two words are alike when they share subsequences of three characters, where
characters skipped in between lower the weight and punctuation doesn't count.
So an insult is still known with letters inserted, left out or spaced apart.  A
sentence is the sum of its words.  The kernel is only worked out against a set
of landmark words; in the space they span, a linear support vector machine is
trained on sentences that carry their document's label.  As most sentences of a
toxic document are harmless, it is trained again on those that it finds toxic.

The trained machine gives each subsequence a weight, so scoring a word takes
one look-up for each of its subsequences.  A document's score rests on its two
most toxic words: one look-alike in a long text is not enough.

Null and empty texts have no such words and score lowest.  Texts are scored
whole.  Without labelled documents of both kinds, every score is the share of
toxic ones, or 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.llm.blocks import MAX_WORDS, Numbering, in_blocks, texts_of

# Offsets of a subsequence's second and third character, and how many are skipped.
SUBSEQUENCES = [(1, 2, 0), (1, 3, 1), (2, 3, 1), (1, 4, 2), (2, 4, 2), (3, 4, 2)]
GAP_WEIGHT = 0.5
HASHES = 1 << 15
PUNCTUATION = b".,;:!?\"'()[]{}#*$%&|<>-_"
SENTENCE_END = re.compile(rb"[.!?\n]+")
SPACED_LETTERS = re.compile(rb"(?<![^\s])(?:[a-z][ \t]){2,}[a-z](?![^\s])")

LANDMARKS = 128
# At most so many labelled documents of either kind are learned from.
MAX_TOXIC, MAX_CLEAN = 800, 1600
TRAINING_ROUNDS = 4
ROWS_AT_ONCE = 1000
WORDS_AT_ONCE = 20_000
SENTENCES_AT_ONCE = 10_000

def words_of(text: bytes) -> list[bytes]:
    """The lower-case words of a UTF-8 text; letters spaced apart make one word."""
    text = text.lower()
    return SPACED_LETTERS.sub(lambda run: b"".join(run[0].split()), text).split()


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed subsequences of all words, with their weights and their words' numbers.

    Weights are scaled by word, so that long words don't weigh more.
    """
    marked = [b"^" + word.translate(None, PUNCTUATION) + b"$" for word in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    chars = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint32)
    word = np.repeat(np.arange(len(words)), lengths)
    found = []
    for second, third, skipped in SUBSEQUENCES:
        here = np.flatnonzero(word[: max(0, len(word) - third)] == word[third:])
        packed = chars[here] << 16 | chars[here + second] << 8 | chars[here + third]
        hashes = packed * np.uint32(2654435761) >> np.uint32(17)
        found.append((hashes, np.full(len(here), GAP_WEIGHT**skipped, np.float32), word[here]))
    hashes, weights, owners = map(np.concatenate, zip(*found, strict=True))
    norms = np.sqrt(np.bincount(owners, weights**2, len(words)))
    return hashes, (weights / norms[owners]).astype(np.float32), owners


def sums_by_word(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """For each word, the weighted sum of its subsequences' rows of `table`."""
    sums = np.zeros((len(words), table.shape[1]), np.float32)
    for i in range(0, len(words), ROWS_AT_ONCE):
        hashes, weights, owners = subsequences(words[i : i + ROWS_AT_ONCE])
        order = np.argsort(owners, kind="stable")
        starts = np.flatnonzero(np.diff(owners[order], prepend=-1))
        if len(order):
            rows = table[hashes[order]] * weights[order, None]
            sums[i + owners[order][starts]] = np.add.reduceat(rows, starts)
    return sums


def squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Train a linear support vector machine by Newton's method; the last weight is the bias.

    Rows with cost 0 are left out.
    """
    ridge = np.diag([*np.ones(x.shape[1]), 1e-6])
    weights = np.zeros(len(ridge))
    for _ in range(20):
        curve, pull = ridge.copy(), np.zeros(len(ridge))
        for i in range(0, len(x), ROWS_AT_ONCE):
            part, sign = x[i : i + ROWS_AT_ONCE], y[i : i + ROWS_AT_ONCE]
            part = np.hstack([part, np.ones((len(part), 1))])
            inside = (sign * (part @ weights) < 1) & (cost[i : i + ROWS_AT_ONCE] > 0)
            scaled = part[inside] * cost[i : i + ROWS_AT_ONCE][inside, None]
            curve += scaled.T @ part[inside]
            pull += scaled.T @ sign[inside]
        new = np.linalg.solve(curve, pull)
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """The slope and bias that turn evidence into probabilities of label 1."""
    x, weights = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2) * 1e-3,
                               x.T @ (p - y) + 1e-3 * weights)
        weights = weights - np.clip(step, -5, 5)
    return float(weights[0]), float(weights[1])


@dataclass
class ToxicityModel:
    """A weight for each hashed subsequence, and how evidence becomes a score."""

    weights: np.ndarray
    slope: float
    bias: float

    def word_evidence(self, words: list[bytes]) -> np.ndarray:
        found = [np.zeros(0)]
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i : i + WORDS_AT_ONCE]
            hashes, weights, owners = subsequences(part)
            found.append(np.bincount(owners, self.weights[hashes] * weights, len(part)))
        return np.concatenate(found)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.bias, -700, 700)))


def document_evidence(words: np.ndarray) -> float:
    """The evidence of a document: that of its two most toxic words."""
    return float(np.partition(np.append(words, [0, 0]), -2)[-2:].sum())


def train_toxicity(
    texts: list[bytes], toxic: list[int], landmarks: int = LANDMARKS, seed: int = 0
) -> ToxicityModel:
    """Train on whole texts with labels 0 and 1."""
    labels = np.array(toxic, int)
    if len(set(toxic)) < 2 or not any(text.split() for text in texts):
        rate = float(labels.mean()) if len(labels) else 0.0
        return ToxicityModel(np.zeros(HASHES), 0.0, 750.0 * (2 * rate - 1))
    vocabulary = Numbering()
    sentences, owners = [], []
    for i, text in enumerate(texts):
        for sentence in SENTENCE_END.split(text):
            if words := words_of(sentence):
                sentences.append(vocabulary.numbers(words))
                owners.append(i)
    words, owners = list(vocabulary), np.array(owners, int)
    lengths = np.fromiter(map(len, sentences), int, len(sentences))
    flat, starts = np.concatenate(sentences), np.cumsum(lengths) - lengths
    y = np.where(labels[owners] == 1, 1.0, -1.0)

    # Half of the landmarks are the words most bound to toxic documents, half are any words.
    pairs = np.unique(np.stack([flat, np.repeat(owners, lengths)]), axis=1)
    seen = [np.bincount(pairs[0][labels[pairs[1]] == kind], minlength=len(words)) for kind in (0, 1)]
    share = [(s + 0.5) / ((labels == kind).sum() + 1) for kind, s in enumerate(seen)]
    bound = (np.log(share[1]) - np.log(share[0])) * np.sqrt(seen[0] + seen[1])
    chance = np.random.default_rng(seed).permutation(len(words))[: landmarks // 2]
    chosen = np.unique(np.concatenate([np.argsort(-bound)[: landmarks // 2], chance]))
    spectra = np.zeros((len(chosen), HASHES), np.float32)
    hashes, weights, own = subsequences([words[i] for i in chosen])
    np.add.at(spectra, (own, hashes), weights)
    values, vectors = np.linalg.eigh((spectra @ spectra.T).astype(float))
    kept = values > 1e-4
    basis = np.ascontiguousarray(spectra.T @ (vectors[:, kept] / np.sqrt(values[kept])), np.float32)

    x = np.zeros((len(starts), basis.shape[1]), np.float32)
    for i in range(0, len(starts), SENTENCES_AT_ONCE):
        part = starts[i : i + SENTENCES_AT_ONCE]
        end = part[-1] + lengths[i + len(part) - 1]
        different, inverse = np.unique(flat[part[0] : end], return_inverse=True)
        sums = sums_by_word([words[w] for w in different], basis)
        for j in range(0, len(part), ROWS_AT_ONCE):
            some = part[j : j + ROWS_AT_ONCE] - part[0]
            stop = some[-1] + lengths[i + j + len(some) - 1]
            x[i + j : i + j + len(some)] = np.add.reduceat(
                sums[inverse[some[0] : stop]], some - some[0]
            )
    used = np.ones(len(y), bool)
    for _ in range(TRAINING_ROUNDS):
        rare = (y[used] < 0).sum() / (y[used] > 0).sum()
        plane = squared_hinge(x, y, np.where(y > 0, rare, 1.0) * used)
        margin = x @ plane[:-1] + plane[-1]
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, owners, margin)
        # A toxic document has at least one toxic sentence.
        used = (y < 0) | (margin > 0) | (margin == best[owners])
    model = ToxicityModel(basis @ plane[:-1], 1.0, 0.0)
    evidence = model.word_evidence(words)
    by_text = np.split(flat, np.cumsum(np.bincount(owners, lengths, len(texts)))[:-1].astype(int))
    found = np.array([document_evidence(evidence[numbers]) for numbers in by_text])
    model.slope, model.bias = logistic(found, labels)
    return model


def labelled_texts(
    documents: DataFrame, labels: DataFrame, key: str, text: str, label: str,
    max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN,
) -> tuple[list[bytes], list[int]]:
    """A bounded sample of labelled documents, taken by a hash of the key."""
    known = labels.select(key, F.col(label).cast("int").alias("label")).orderBy(F.xxhash64(key))
    sample = known.where("label = 1").limit(max_toxic).unionByName(
        known.where("label = 0").limit(max_clean)
    )
    texts = F.col(text).cast("binary").alias("text")
    # The sample has at most max_toxic + max_clean rows.
    rows = documents.select(key, texts).join(F.broadcast(sample), key).orderBy(key).collect()
    return [bytes(row["text"] or b"") for row in rows], [row["label"] for row in rows]


def with_toxicity(
    df: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity"
) -> DataFrame:
    """Add the score of each text, from 0 to 1."""
    fields = [f for f in df.schema.fields if f.name != output]
    schema = T.StructType([*fields, T.StructField(output, T.DoubleType(), False)])

    def score(batches):
        words, evidence = Numbering(), np.zeros(0)
        for batch in in_blocks(batches, text):
            if len(words) > MAX_WORDS:
                words, evidence = Numbering(), np.zeros(0)
            numbers = [words.numbers(words_of(t)) for t in texts_of(batch.column(text))]
            if words.new:
                evidence = np.concatenate([evidence, model.word_evidence(words.new)])
                words.new = []
            found = np.array([document_evidence(evidence[n]) for n in numbers])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in fields), pa.array(model.score(found))],
                names=schema.names,
            )

    return df.mapInArrow(score, schema)
