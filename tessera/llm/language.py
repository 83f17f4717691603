"""Language identification with a small convolutional network over bytes.

The network looks at fixed-length windows of UTF-8 bytes.  Filters two, three
and four bytes wide slide over a window, the strongest response of each filter
is kept (max pooling), and a softmax turns the responses into language odds.
A text's odds are the mean over all its windows.

Training runs in NumPy on the driver, over a bounded sample of windows of
labelled texts.  For scoring, the filters' weights are summed into two tables
indexed by byte pairs, so each byte costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Bounds of the training sample: texts of each language, and windows of each text.
TEXTS_PER_LANGUAGE = 1_000
WINDOWS_PER_TEXT = 4
EPOCHS = 4
BATCH = 64
WINDOWS_PER_STEP = 32
BYTES_PER_STEP = 1 << 21


def windows_of(text: bytes) -> np.ndarray:
    """A text's bytes cut into windows; the last is filled with spaces."""
    n = max(1, -(-len(text) // WINDOW))
    out = np.full(n * WINDOW, 32, np.uint8)
    out[:len(text)] = np.frombuffer(text, np.uint8)
    return out.reshape(n, WINDOW)


@dataclass
class ByteNetwork:
    """Weights by filter width, byte and filter; then the softmax layer."""

    languages: list[str]
    taps: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def odds(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.bias, 0) @ self.dense + self.dense_bias
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = EPOCHS, seed: int = 0) -> ByteNetwork:
    """Fit the network by Adam on cross-entropy."""
    rng = np.random.default_rng(seed)
    n_features = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(n_features, np.float32), rng.normal(0, 0.1, (n_features, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32))
    weights = [*net.taps, net.bias, net.dense, net.dense_bias]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), BATCH):
            x, y = windows[order[i:i + BATCH]], labels[order[i:i + BATCH]]
            peaks, pooled = [], []
            for taps in net.taps:
                length = WINDOW - len(taps) + 1
                response = sum(taps[k][x[:, k:k + length]] for k in range(len(taps)))
                peaks.append(response.argmax(1))
                pooled.append(response.max(1))
            pooled = np.concatenate(pooled, 1)
            hidden = np.maximum(pooled + net.bias, 0)
            error = net.odds(pooled)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.dense.T) * (hidden > 0)
            slopes = []
            for j, taps in enumerate(net.taps):
                # Only the bytes under a filter's strongest response get a gradient.
                own, slope = back[:, j * FILTERS:(j + 1) * FILTERS], np.zeros_like(taps)
                for k in range(len(taps)):
                    at = np.take_along_axis(x, peaks[j] + k, 1)
                    np.add.at(slope[k], (at, np.arange(FILTERS)), own)
                slopes.append(slope)
            slopes += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, mean, spread):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


class Scorer:
    """Applies a network to windows through tables of byte pairs."""

    def __init__(self, net: ByteNetwork):
        self.net = net
        first, second = np.divmod(np.arange(1 << 16), 256)
        two, three, four = net.taps
        none = np.zeros((1 << 16, FILTERS), np.float32)
        self._near = np.concatenate([two[0][first] + two[1][second], three[0][first] + three[1][second], four[0][first] + four[1][second]], 1)
        self._far = np.concatenate([none, three[2][first], four[2][first] + four[3][second]], 1)

    def odds(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.empty((len(windows), self._near.shape[1]), np.float32)
        for i in range(0, len(windows), WINDOWS_PER_STEP):
            part = windows[i:i + WINDOWS_PER_STEP].astype(np.intp)
            part = (part[:, :-1] << 8) | part[:, 1:]
            response = self._near.take(part[:, :-2], 0)
            response += self._far.take(part[:, 2:], 0)
            response.max(1, out=pooled[i:i + WINDOWS_PER_STEP])
        return self.net.odds(pooled)

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """Each text's language and its mean odds over the text's windows, by their length."""
        cut = [windows_of(t) for t in texts]
        odds = self.odds(np.concatenate(cut))
        starts = np.cumsum([0] + [len(w) for w in cut])
        size = np.full(len(odds), WINDOW, float)
        size[starts[1:] - 1] = [max(1, len(t) - (len(w) - 1) * WINDOW) for t, w in zip(texts, cut)]
        mean = np.add.reduceat(odds * size[:, None], starts[:-1]) / np.add.reduceat(size, starts[:-1])[:, None]
        return [self.net.languages[i] for i in mean.argmax(1)], np.clip(mean.max(1), 0, 1).astype(float).tolist()


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, text: str = "text", label: str = "lang") -> ByteNetwork | None:
    """Train on a sample of ``labelled``; None if no row has both a label and a letter.

    About ``texts_per_language`` distinct texts of each label are drawn by a
    hash of the text, however often one is repeated, and of each
    ``WINDOWS_PER_TEXT`` windows spread over its length.
    """
    rows = labelled.filter(F.col(label).isNotNull() & has_letter(text)).select(
        F.col(label).alias("label"), F.lower(F.col(text)).alias("text"))
    texts = rows.select("label", F.xxhash64("text").alias("hash")).distinct()
    counts = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])
    steps = 1 << 30
    drawn = rows.filter(F.pmod(F.xxhash64("text"), F.lit(steps)) < F.element_at(share, F.col("label")) * steps)
    # Window k starts somewhere in the k-th part of the text, so that every part is seen.
    room = F.length("text") / F.lit(WINDOWS_PER_TEXT)
    spots = [F.substring(F.col("text"), F.floor(room * (k + F.pmod(F.xxhash64("text", F.lit(k)), F.lit(1000)) / 1000)).cast("int") + 1, F.lit(WINDOW))
             for k in range(WINDOWS_PER_TEXT)]
    sample = drawn.select("label", F.xxhash64("text").alias("hash"), F.array(*spots).alias("spots")).dropDuplicates(["label", "hash"]).toPandas()
    if sample.empty:
        return None
    languages = sorted(sample["label"].unique())
    pairs = pd.DataFrame({"label": sample["label"], "spot": sample["spots"]}).explode("spot").sort_values(["label", "spot"])
    windows = np.stack([windows_of(s.encode()[:WINDOW])[0] for s in pairs["spot"]])
    return train(windows, np.searchsorted(languages, pairs["label"].to_numpy()), languages)


def identify(docs: DataFrame, net: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred, lang_score`` to every row of ``docs``.

    Texts that are null or have no letter, and all texts without a trained
    network, are ``und`` with score 0.  Repeated rows are judged alike and long
    texts by all their windows.  All other columns pass unchanged, whatever
    their names; earlier columns of the two names are replaced.
    """
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(net)
        for column in batches:
            texts, langs, scores = column.tolist(), [UNKNOWN] * len(column), [0.0] * len(column)
            group, size = [], 0
            for i, t in enumerate(texts):
                if t is not None:
                    group.append(i)
                    size += len(t)
                if group and (size > BYTES_PER_STEP or i + 1 == len(texts)):
                    for at, lang, score in zip(group, *scorer.predict([texts[j] for j in group])):
                        langs[at], scores[at] = lang, score
                    group, size = [], 0
            yield pd.DataFrame({"lang": langs, "score": scores})

    predict = F.pandas_udf(run, "lang string, score double")
    found = predict(F.when(has_letter(text), F.lower(F.col(text)).cast("binary")))
    return docs.select(F.struct("*").alias("row"), found.alias("found")).select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "lang_score")],
        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("lang_score"))


def held_out(doc_id: str = "doc_id", parts: int = 5, part: int = 0) -> Column:
    """True for the fixed part of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents written in a language; what has none (null, no letters) goes.

    This also holds where no document has a label to learn from.
    """
    net = learn_languages(docs.filter(~held_out()))
    if net is None:
        return docs.filter(has_letter())
    rows = docs.select(F.struct("*").alias("row"), "text")
    return identify(rows, net).filter(F.col("lang_pred") != UNKNOWN).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    net = learn_languages(docs.filter(~held_out()))
    return identify(docs, net).select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
