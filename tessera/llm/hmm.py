"""Score texts with a hidden Markov language model trained on the corpus itself.

A latent state follows each word of a text.  States emit word classes: the
most frequent words are classes of their own, all others share a class by
their last bytes, and within such a class a word has its share of the training
counts.  Baum-Welch training runs in rounds; in each, every partition computes
its expected counts with the current model and Spark sums them.  A text's
score is its exact log-likelihood by the scaled forward recursion.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.language import held_out
from tessera.llm.shards import new_folder
from tessera.session import checkpoint_root, read_table

STATES = 8
ROUNDS = 6
#: Words with a class of their own, classes of the others, and words whose counts every worker holds.
OWN_CLASSES, SHARED_CLASSES, WORDS_HELD = 8_192, 1_024, 1 << 18
#: Training cuts texts into windows of so many tokens; scoring never cuts.
WINDOW = 512
WINDOWS_PER_STEP = 1_024
TOKENS_PER_STEP = 1 << 22
COUNTER_ENTRIES = 1_000_000
ROW_SHIFT = 36


def shared_class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % SHARED_CLASSES


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or b"").lower().split()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, shared, n``: how often each word occurs, with its shared class."""

    def batch_of(counts: Counter) -> pa.RecordBatch:
        words = list(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array(map(shared_class, words), pa.int32()), pa.array(counts.values(), pa.int64())],
            names=["word", "shared", "n"])

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for t in batch.column(0).to_pylist():
                counts.update(words_of(t))
                if len(counts) > COUNTER_ENTRIES:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    parts = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(run, "word binary, shared int, n long")
    return parts.groupBy("word", "shared").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Training totals and the frequent words that every worker holds.

    Class 0 is the end of a text.  ``log_share`` has, for each class, what its
    members' ``log10(count + 1)`` loses to become a share of the class.
    """

    words: list[bytes]
    counts: np.ndarray
    classes: np.ndarray
    class_tokens: np.ndarray
    log_share: np.ndarray
    ends: int
    tokens: int
    log_total: float


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Choose the words to hold and sum up the rest by class; the driver gets at most ``WORDS_HELD`` words."""
    spread = sorted(((r["n"], r["count"]) for r in counts.groupBy("n").count().collect()), reverse=True)
    least = held = 0
    for n, words in spread:
        if held + words > WORDS_HELD:
            least = n + 1
            break
        held += words
    top = counts.filter(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    own = top[:OWN_CLASSES]
    classes = np.concatenate([np.arange(1, len(own) + 1), top["shared"].to_numpy()[len(own):] + 1 + OWN_CLASSES]).astype(np.uint16)
    tokens, types = np.zeros(1 + OWN_CLASSES + SHARED_CLASSES), np.zeros(1 + OWN_CLASSES + SHARED_CLASSES)
    for r in counts.groupBy("shared").agg(F.sum("n").alias("n"), F.count("n").alias("types")).collect():
        tokens[1 + OWN_CLASSES + r["shared"]], types[1 + OWN_CLASSES + r["shared"]] = r["n"], r["types"]
    np.subtract.at(tokens, own["shared"].to_numpy() + 1 + OWN_CLASSES, own["n"].to_numpy())
    np.subtract.at(types, own["shared"].to_numpy() + 1 + OWN_CLASSES, 1)
    tokens[0], tokens[1:len(own) + 1] = texts, own["n"]
    total = int(tokens.sum())
    log_share = np.where(np.arange(len(tokens)) > OWN_CLASSES, -np.log10(tokens + types + 1), 0.0)
    n_types = sum(words for _, words in spread) + (texts > 0)
    return Vocabulary([bytes(w) for w in top["word"]], top["n"].to_numpy(np.int64), classes, tokens, log_share, texts, total,
                      float(np.log10(total + n_types + 1)))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, learn: Column, key: str, text: str) -> DataFrame:
    """Classes and count sums of every text, written once to the shared folder.

    Words that the workers don't hold are listed with their repeats in
    ``tail`` and ``tail_n``, for a join with the full counts.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast((vocabulary.words, vocabulary.counts, vocabulary.classes, vocabulary.log_share, vocabulary.ends))

    def run(batches):
        words, counts, classes, log_share, ends = shipped.value
        place = dict(zip(words, range(len(words)))).get
        log_count = np.log10(counts + 1)
        within = np.where(classes > OWN_CLASSES, log_count + log_share[classes], 0.0)
        log_count, within, classes = np.append(log_count, 0.0), np.append(within, 0.0), np.append(classes, 0).astype("<u2")
        row = TaskContext.get().partitionId() << ROW_SHIFT
        for batch in batches:
            out = []
            for k, train, t in zip(*(c.to_pylist() for c in batch.columns)):
                own = words_of(t)
                at = np.fromiter(map(place, own, repeat(-1)), np.int32, len(own))
                ids, missing = classes[at], np.flatnonzero(at < 0)
                tail = Counter(own[i] for i in missing)
                shared = {w: 1 + OWN_CLASSES + shared_class(w) for w in tail}
                ids[missing] = [shared[own[i]] for i in missing]
                out.append((row, k, train, len(own) + 1, len(own) - len(missing) + (ends > 0),
                            float(log_count[at].sum() + np.log10(ends + 1)), float(within[at].sum() + log_share[ids[missing]].sum()),
                            np.append(ids, 0).astype("<u2").tobytes(), list(tail), list(tail.values())))
                row += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    kind = docs.select(key).schema[0].dataType.simpleString()
    names = ["row", "key", "train", "n_tokens", "n_known", "base", "within", "ids", "tail", "tail_n"]
    types = [pa.int64(), to_arrow_type(docs.schema[key].dataType), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
             pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    schema = (f"row long, key {kind}, train boolean, n_tokens long, n_known long, base double, within double, ids binary, "
              "tail array<binary>, tail_n array<long>")
    rows = docs.select(F.col(key).alias("key"), learn.alias("train"), F.col(text).cast("binary").alias("text"))
    folder = new_folder(spark, "hmm")
    rows.mapInArrow(run, schema).write.parquet(folder)
    return spark.read.parquet(folder)


@dataclass
class Model:
    """First state, next state and emission odds (by class, then state)."""

    first: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    @classmethod
    def fresh(cls, class_tokens: np.ndarray, states: int, seed: int) -> Model:
        """States that last, each with its own random leaning from the corpus's class shares."""
        rng = np.random.default_rng(seed)
        lean = np.exp(rng.normal(0, 0.5, (len(class_tokens), states)))
        emit = (class_tokens[:, None] + 1) * lean
        return cls(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(0))

    def refit(self, first: np.ndarray, step: np.ndarray, emit: np.ndarray, class_tokens: np.ndarray) -> Model:
        """The next model from summed expected counts; each class keeps a little of its corpus share."""
        usual = (class_tokens + 1) / (class_tokens + 1).sum()
        first, step, emit = first + 1 / len(first), step + 1 / len(first), emit + usual[:, None]
        return Model(first / first.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(0))


def _by_time(parts: list[np.ndarray]) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Order sequences by length; give the order, all ids, each one's start and how many last to each step."""
    order = sorted(range(len(parts)), key=lambda i: -len(parts[i]))
    sizes = np.array([len(parts[i]) for i in order])
    starts = np.cumsum(np.append(0, sizes[:-1]))
    lasting = len(sizes) - np.cumsum(np.bincount(sizes, minlength=sizes[0] + 1))[:sizes[0]]
    return order, np.concatenate([parts[i] for i in order]), starts, lasting


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """log10 likelihood of each class sequence, by the forward recursion scaled at every step."""
    order, ids, starts, lasting = _by_time(texts)
    state = np.tile(model.first, (len(texts), 1))
    total = np.zeros(len(texts))
    for t, n in enumerate(lasting):
        state = state[:n] @ model.step if t else state
        state *= model.emit[ids[starts[:n] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(texts))
    out[order] = total
    return out


def expected_counts(model: Model, windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of first states, state changes and emissions over the windows."""
    _, ids, starts, lasting = _by_time(windows)
    n, states = len(windows), len(model.first)
    x = np.zeros((len(lasting), n), np.int64)
    for t, m in enumerate(lasting):
        x[t, :m] = ids[starts[:m] + t]
    emit = model.emit.astype(np.float32)[x]
    held, scale = np.zeros_like(emit), np.ones((len(lasting), n, 1), np.float32)
    step = model.step.astype(np.float32)
    state = np.tile(model.first.astype(np.float32), (n, 1))
    for t, m in enumerate(lasting):
        state = (state[:m] @ step if t else state) * emit[t, :m]
        scale[t, :m] = state.sum(1, keepdims=True)
        state /= scale[t, :m]
        held[t, :m] = state
    emit /= scale
    after, changes = np.ones((n, states), np.float32), np.zeros((states, states))
    for t in range(len(lasting) - 1, 0, -1):
        m = lasting[t]
        ahead = emit[t, :m] * after[:m]
        changes += held[t - 1, :m].T @ ahead
        held[t, :m] *= after[:m]
        after[:m] = ahead @ step.T
    held[0] *= after
    flat = x.ravel()
    emitted = np.stack([np.bincount(flat, held[:, :, s].ravel(), len(model.emit)) for s in range(states)], 1)
    return held[0].sum(0, dtype=float), changes * model.step, emitted


def train_model(encoded: DataFrame, class_tokens: np.ndarray, states: int = STATES, rounds: int = ROUNDS, seed: int = 0) -> Model:
    """Baum-Welch over all training texts; each round sums the partitions' counts by class in Spark."""
    model = Model.fresh(class_tokens, states, seed)
    columns = [f"s{i}" for i in range(states)]
    train = encoded.filter("train").select("ids")
    for _ in range(rounds):
        def run(batches, model=model):
            # Rows of the sum: classes, then the first states, then the changes from each state.
            total = np.zeros((len(model.emit) + 1 + states, states))

            def add(windows):
                first, step, emit = expected_counts(model, windows)
                total[:len(emit)] += emit
                total[len(emit)] += first
                total[len(emit) + 1:] += step

            held = []
            for batch in batches:
                for ids in batch.column(0).to_pylist():
                    ids = np.frombuffer(ids, "<u2")
                    held += [ids[i:i + WINDOW] for i in range(0, len(ids), WINDOW)]
                    while len(held) >= WINDOWS_PER_STEP:
                        add(held[:WINDOWS_PER_STEP])
                        held = held[WINDOWS_PER_STEP:]
            if held:
                add(held)
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)], names=["part", *columns])

        parts = train.mapInArrow(run, "part long, " + ", ".join(f"{c} double" for c in columns))
        summed = parts.groupBy("part").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        total = np.zeros((len(class_tokens) + 1 + states, states))
        total[summed["part"].to_numpy(int)] = summed[columns].to_numpy(float)
        model = model.refit(total[len(class_tokens)], total[len(class_tokens) + 1:], total[:len(class_tokens)], class_tokens)
    return model


def score_texts(docs: DataFrame, learn: Column | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, train, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    The model learns from the rows where ``learn`` is true (default all) and
    scores all.  Scores are log10 probabilities of the whole text and its end;
    ``base_score`` is that of a model of single words with one added to each
    count.  A null text counts as empty: its end is its only token.  Null and
    repeated keys keep their rows.
    """
    checkpoint_root(docs.sparkSession)
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    counts = word_counts(docs.filter(learn), text).checkpoint()
    vocabulary = learn_vocabulary(counts, docs.filter(learn).count())
    encoded = encode_documents(docs, vocabulary, learn, key, text)
    model = train_model(encoded, vocabulary.class_tokens)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for row, ids in zip(*(c.to_pylist() for c in batch.columns)):
                held.append((row, np.frombuffer(ids, "<u2")))
                size += len(held[-1][1])
                if size > TOKENS_PER_STEP:
                    yield scored(held)
                    held, size = [], 0
        if held:
            yield scored(held)

    def scored(held):
        return pa.RecordBatch.from_arrays([pa.array([r for r, _ in held]), pa.array(log_likelihoods(model, [x for _, x in held]))], names=["row", "hmm"])

    tail = (
        encoded.select("row", F.explode(F.arrays_zip("tail", "tail_n")).alias("t"))
        .select("row", F.col("t.tail").alias("word"), F.col("t.tail_n").alias("times")).join(counts.select("word", "n"), "word")
        .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("tail_log"), F.sum("times").alias("tail_known"))
    )
    more = F.coalesce("tail_log", F.lit(0.0))
    return (
        encoded.select("row", "ids").mapInArrow(run, "row long, hmm double")
        .join(encoded.drop("ids", "tail", "tail_n"), "row").join(tail, "row", "left")
        .select(F.col("key").alias(key), "train", "n_tokens", (F.col("n_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
                F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                (F.col("base") + more - F.col("n_tokens") * vocabulary.log_total).alias("base_score"),
                (F.col("hmm") + F.col("within") + more).alias("score"))
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    apart = held_out(parts=7, part=2)
    return score_texts(docs, ~apart).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
