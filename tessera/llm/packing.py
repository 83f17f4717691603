"""Pack examples into fixed-length training sequences under several limits at once.

Vector bin packing with the dot-product heuristic: an example demands tokens,
a segment slot and loss-bearing tokens; the open sequence has some of each
left.  The next example placed is the one whose demands (as shares of the
limits) have the largest dot product with what is left, so an example that is
heavy where there is room goes first.  When nothing fits whole, the best
example is cut to fill the gap and its rest is packed later.

Every task packs the examples it reads, from a pool of bounded size, so no
shuffle is needed and at most one sequence per task ends short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.encoding import default_tokenizer, encoder
from tessera.session import read_table

END_ID = 0
DOCS_PER_STEP = 1024
#: Sequences are numbered within a task; the task's number stands above these bits.
TASK_SHIFT = 36


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss: int = 1024


class Packer:
    """Packs examples given as (tokens, loss tokens), the loss-bearing ones last.

    ``add`` and ``finish`` yield pieces ``(example, start, length, sequence,
    offset)``; the pieces of an example cover it exactly once.
    """

    def __init__(self, limits: Limits, pool: int = DOCS_PER_STEP):
        if min(limits.tokens, limits.segments, limits.loss) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits, self.pool = limits, pool
        self._caps = np.array([limits.tokens, limits.segments, limits.loss], float)
        self._example = self._start = self._tokens = self._loss = np.zeros(0, np.int64)
        self._sequence = 0

    def add(self, examples: np.ndarray, tokens: np.ndarray, loss: np.ndarray) -> Iterator[tuple]:
        """Take more examples; sequences are closed while the pool holds more than it keeps."""
        start = np.zeros(len(tokens), np.int64)
        tokens, loss = tokens.copy(), np.minimum(loss, tokens)
        # The part of a long example that fills whole sequences on its own needs no partner.
        for i in np.flatnonzero(tokens >= self.limits.tokens):
            while tokens[i] >= self.limits.tokens:
                n = self._cut(tokens[i], loss[i], self.limits.tokens, self.limits.loss)
                if n < self.limits.tokens:
                    break
                yield examples[i], int(start[i]), n, self._sequence, 0
                self._sequence += 1
                start[i], tokens[i] = start[i] + n, tokens[i] - n
                loss[i] = min(loss[i], tokens[i])
        some = tokens > 0
        self._example = np.concatenate([self._example, examples[some]])
        self._start = np.concatenate([self._start, start[some]])
        self._tokens = np.concatenate([self._tokens, tokens[some]])
        self._loss = np.concatenate([self._loss, loss[some]])
        while len(self._tokens) > self.pool:
            yield from self._fill()

    def finish(self) -> Iterator[tuple]:
        """Pack what is left in the pool."""
        while len(self._tokens):
            yield from self._fill()

    @staticmethod
    def _cut(tokens: int, loss: int, room: int, loss_room: int) -> int:
        """Length of the longest head of an example that fits."""
        return int(min(tokens, room, tokens - loss + loss_room))

    def _fill(self) -> Iterator[tuple]:
        left, offset, kept = self._caps.copy(), 0, np.ones(len(self._tokens), bool)
        demand = np.stack([self._tokens, np.ones(len(self._tokens)), self._loss], 1) / self._caps
        while left[0] > 0 and left[1] > 0:
            score = demand @ (left / self._caps)
            whole = kept & (self._tokens <= left[0]) & (self._loss <= left[2])
            best = int(np.argmax(np.where(whole if whole.any() else kept, score, -1.0)))
            if not kept[best]:
                break
            tokens, loss = int(self._tokens[best]), int(self._loss[best])
            n = self._cut(tokens, loss, int(left[0]), int(left[2]))
            if n == 0:
                break
            yield self._example[best], int(self._start[best]), n, self._sequence, offset
            rest = tokens - n
            left -= n, 1, loss - min(loss, rest)
            offset += n
            self._start[best] += n
            self._tokens[best], self._loss[best] = rest, min(loss, rest)
            kept[best] = False  # the rest of a cut example waits for the next sequence
        self._sequence += 1
        more = self._tokens > 0
        self._example, self._start, self._tokens, self._loss = (
            x[more] for x in (self._example, self._start, self._tokens, self._loss))


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int | None = END_ID,
                   key: str = "doc_id", text: str = "text", loss_share: Column | None = None, control: bool = False) -> DataFrame:
    """Encode documents and pack their ids; one row per piece.

    Returns ``key, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    ``loss_share`` gives the share of a document's ids, at its end, that bear
    loss (an answer after its prompt); by default all do.  ``control`` lets
    control tokens' strings in a text stand for the tokens.  A null text counts
    as empty and still has its end id; with no end id it has no piece.  Null
    and repeated keys are packed like any others, and an empty table gives no
    rows.
    """
    share = F.lit(1.0) if loss_share is None else F.coalesce(loss_share.cast("double"), F.lit(1.0))

    def pack(batches):
        use, packer = encoder(tokenizer, control), Packer(limits)
        end = np.array([] if end_id is None else [end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << TASK_SHIFT
        held: dict[int, list] = {}  # examples with ids still to place: key, ids, ids left
        seen = 0

        def emit(pieces):
            rows = []
            for example, start, n, sequence, offset in pieces:
                k, ids, left = doc = held[example]
                rows.append((k, start, n, zlib.crc32(ids[4 * start:4 * (start + n)]), len(ids) // 4, first + sequence, offset))
                doc[2] = left - n
                if doc[2] == 0:
                    del held[example]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

        for batch in batches:
            for i in range(0, batch.num_rows, DOCS_PER_STEP):
                part = batch.slice(i, DOCS_PER_STEP)
                encoded = [ids + end for ids in use.encode(part.column(1).to_pylist())]
                size = np.array([len(ids) // 4 for ids in encoded], np.int64)
                number = np.arange(seen, seen + len(encoded))
                seen += len(encoded)
                held.update((int(e), [k, ids, int(n)]) for e, k, ids, n in zip(number, part.column(0).to_pylist(), encoded, size) if n)
                bears = np.ceil(size * np.clip(part.column(2).to_numpy(zero_copy_only=False), 0, 1)).astype(np.int64)
                yield from emit(packer.add(number, size, bears))
        yield from emit(packer.finish())

    names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    out = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), share.alias("share")).mapInArrow(
        pack, ", ".join(f"{n} long" for n in names))
    return out.withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens, however many short documents one takes."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer(), Limits(segments=1024), control=True)
