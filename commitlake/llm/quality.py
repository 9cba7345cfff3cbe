"""A quality classifier on random-indexing word vectors.

Every term has a fixed sparse random index vector.  Its learned vector adds the mean of
its neighbours' index vectors over the training texts.  Terms are the frequent words and
the forms of words: a frequent word counts with its own vector and that of its form, a
rare one with its form's.  A document is the mean of its words, which a network with one
hidden layer turns into a score.  The score's temperature is fitted on training rows that
the network has not seen.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import tables
from commitlake.session import stage_table

DIM, SIGNS, HIDDEN, EPOCHS = 48, 6, 24, 400
# The classifier is fitted on at most so many labelled rows, chosen by a hash of their id.
TRAINING_ROWS = 8000
# Most frequent words with a vector of their own, and how often they occur at least.
TERMS, FREQUENT = 20_000, 5
REMEMBERED = 200_000
# Longer words count as several, so that text without spaces is seen whole.
LONGEST = 60
THRESHOLD = 0.3
AGAIN, EDGE = "<again>", "<edge>"
RUNS = re.compile(r"([^\W\d_])[^\W\d_]+|(\d)\d+|([^\w\s])\3{3,}")


def words_of(text: str) -> list[str]:
    words = text.split()
    if max(map(len, words), default=0) > LONGEST:
        return [word[at:at + LONGEST] for word in words for at in range(0, len(word), LONGEST)]
    return words


def form(word: str) -> str:
    """Capitals, digits and signs of a word; a short word is its own form."""
    if len(word) <= 4:
        return word
    letters = "".join(c for c in word if c.isalpha())
    case = "A" if letters.isupper() else "Aa" if letters[:1].isupper() else "a"
    return RUNS.sub(lambda m: case if m[1] else "9" if m[2] else m[3] * 3, word)


def index_vector(name: str) -> np.ndarray:
    random = np.random.default_rng(zlib.crc32(name.encode()))
    vector = np.zeros(DIM, np.float32)
    vector[random.permutation(DIM)[:SIGNS]] = random.choice([-1.0, 1.0], SIGNS)
    return vector


@dataclass
class WordVectors:
    """Vectors of words; forms without a learned vector get their index vector when first seen."""

    learned: dict[str, np.ndarray]
    rows: dict[str, int] = field(default_factory=dict)
    words: dict[str, int] = field(default_factory=dict)
    matrix: np.ndarray = field(default_factory=lambda: np.zeros((1024, DIM), np.float32))

    def vector(self, name: str) -> np.ndarray:
        return self.learned[name] if name in self.learned else index_vector(name)

    def row(self, word: str) -> int:
        """The row of a frequent word, or of the form that a rare one shares with others."""
        shape = word if word == AGAIN else form(word)
        name = word if word in self.learned else shape
        if name not in self.rows:
            if len(self.rows) == len(self.matrix):
                self.matrix = np.concatenate([self.matrix, np.zeros_like(self.matrix)])
            self.matrix[len(self.rows)] = self.vector(shape) + (self.learned[name] if name != shape else 0)
            self.rows[name] = len(self.rows)
        return self.rows[name]

    def places(self, text: str) -> np.ndarray:
        """Rows of the words of a text; a word that repeats the one before is a term of its own."""
        words = words_of(text)
        if len(self.words) > REMEMBERED:
            self.words, self.rows = {}, {}
        again, known = self.row(AGAIN), self.words
        for word in set(words):
            if word not in known:
                known[word] = self.row(word)
        found = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        found[1:][np.fromiter(map(str.__eq__, words[1:], words), bool, max(0, len(words) - 1))] = again
        return found

    def document(self, text: str) -> np.ndarray:
        """The mean vector; an empty text is the zero vector."""
        found = self.places(text)
        total = np.zeros(DIM)
        for at in range(0, len(found), 1 << 16):
            total += self.matrix[found[at:at + (1 << 16)]].sum(0)
        return total / max(1, len(found))


@dataclass
class Classifier:
    """A two-layer network over document vectors with a calibrated temperature."""

    vectors: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def fit_network(vectors: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> Classifier:
    """Train with Adam on nine tenths of the rows and set the temperature on the rest.

    Without rows every score is 0.5.
    """
    random = np.random.default_rng(0)
    layers = [random.normal(0, DIM ** -0.5, (DIM, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if not len(x):
        return Classifier(vectors, np.zeros(DIM), np.ones(DIM), layers)
    layers[2] = random.normal(0, HIDDEN ** -0.5, HIDDEN)
    model = Classifier(vectors, x.mean(0), x.std(0) + 1e-6, layers)
    test = np.arange(len(x)) % 10 == 9
    inputs, wanted = (x[~test] - model.mean) / model.scale, y[~test]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, EPOCHS + 1):
        w1, b1, w2, b2 = layers
        hidden = np.tanh(inputs @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -40, 40))) - wanted) / len(wanted)
        back = np.outer(error, w2) * (1 - hidden ** 2)
        slopes = [inputs.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            layers[i] -= 0.02 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if test.any():
        logits, wanted = model.logits(x[test]), y[test]
        choices = np.geomspace(0.5, 8, 41)
        model.temperature = float(min(
            choices, key=lambda t: np.logaddexp(0, np.where(wanted > 0, -1, 1) * logits / t).mean()))
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Classifier:
    """Fit on the texts of up to ``rows`` labelled ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without either are
    ignored, and of several labels of one id the best counts.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
                    .groupBy("doc_id").agg(F.max("quality").alias("_quality"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most ``rows`` ids are broadcast, so no text is shuffled to find the sample.
    sample = stage_table(docs.select("doc_id", tables.whole_text("text").alias("text"))
                         .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "quality-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(w for text in batch["text"].to_pylist() for w in words_of(text))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    frequent = [r.word for r in sample.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "word").limit(TERMS).collect()]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = WordVectors({word: index_vector(word) for word in frequent})
        edge = index_vector(EDGE)[None]
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text in batch["text"].to_pylist():
                found = plain.places(text)
                own = plain.matrix[found]
                around = (np.concatenate([edge, own[:-1]]) + np.concatenate([own[1:], edge])) / 2 if len(own) else own
                which, back = np.unique(found, return_inverse=True)
                added = np.zeros((len(which), DIM + 1))
                np.add.at(added, back, np.column_stack([around, np.ones(len(own))]))
                names = list(plain.rows)
                for i, vector in zip(which, added, strict=True):
                    sums[names[i]] = sums.get(names[i], 0) + vector
        yield pa.RecordBatch.from_pydict({"term": list(sums), "sums": [v.tolist() for v in sums.values()]},
                                         schema=pa.schema([("term", pa.string()), ("sums", pa.list_(pa.float64()))]))

    common = (sample.select("text").mapInArrow(neighbours, "term string, sums array<double>").groupBy("term")
                    .agg(*[F.sum(F.col("sums")[i]).alias(f"v{i}") for i in range(DIM + 1)])
                    .orderBy(F.desc(f"v{DIM}"), "term").limit(TERMS).collect())
    learned = {r[0]: (index_vector(r[0]) + np.array(r[1:-1]) / r[-1]).astype(np.float32) for r in common}

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordVectors(learned)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["_quality"].cast(pa.int32()),
                 pa.array([words.document(t).tolist() for t in batch["text"].to_pylist()], pa.list_(pa.float64()))],
                ["doc_id", "_quality", "x"])

    kind = dict(sample.dtypes)["doc_id"]
    pooled = sample.mapInArrow(pool, f"doc_id {kind}, _quality int, x array<double>").orderBy(
        F.xxhash64("doc_id"), "doc_id").collect()
    return fit_network(learned, np.array([r.x for r in pooled]).reshape(-1, DIM),
                       np.array([float(r["_quality"] > 0) for r in pooled]))


def score(docs: DataFrame, model: Classifier, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability that a whole text is good; a missing text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != out]
    schema = docs.select(*kept, F.lit(0.0).alias(out)).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordVectors(shared.value.vectors)
        for batch in batches:
            pooled = np.array([words.document(t or "") for t in batch[text].to_pylist()]).reshape(-1, DIM)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in kept], pa.array(shared.value.probabilities(pooled))], [*kept, out])

    return docs.mapInArrow(convert, schema)


def training_model(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> Classifier:
    """A classifier fitted on labelled documents outside the test fold."""
    docs = tables.read(spark, base_dir, "documents") if docs is None else docs
    return fit(docs, tables.read(spark, base_dir, "labels").filter(~tables.held_out(5, 0)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to train on."""
    scored = score(tables.documents(spark, base_dir), training_model(spark, base_dir))
    return scored.select("doc_id", tables.held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
