"""A document quality classifier on averaged word and character n-gram embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.llm.common import map_batches, read_table, seeds, text_slices, utf8_buffers
from slowlens.llm.shingles import word_hashes

#: Labelled documents the classifier is fitted on, about.
FIT_ROWS = 8000
#: Length of an embedding, passes over the labelled documents, first learning rate.
DIMENSIONS, EPOCHS, RATE = 8, 8, 1.0

_BUCKETS = 1 << 16
_CODE = (seeds(256, start=700) >> np.uint64(32)).astype(np.uint32)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and of all three-byte sequences, each with where a text's own begin.

    Words ignore the case of A-Z, character sequences keep it.
    """
    words, word_starts = word_hashes(texts)
    data, starts = utf8_buffers(texts)
    code = _CODE[data]
    grams = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA6B) + code[2:] * np.uint32(0xC2B2AE35)
    return ((words >> np.uint64(48)).astype(np.int64), word_starts,
            (grams >> np.uint32(16)).astype(np.int64) + _BUCKETS, starts)


@dataclass
class QualityModel:
    """What each bucket adds to the log-odds of the good label when it makes up a whole text, and a constant."""

    buckets: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of the good label for each text, whole; a text without features gets the constant's."""
        words, word_starts, grams, starts = text_features(texts)
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for found, begin, end in ((words, word_starts[:-1], word_starts[1:]),
                                  (grams, starts[:-1], np.maximum(starts[:-1], starts[1:] - 2))):
            sums = np.concatenate([[0.0], np.cumsum(self.buckets[found], dtype=np.float64)])
            total += np.where(end > begin, sums[np.minimum(end, len(found))] - sums[np.minimum(begin, len(found))], 0)
            count += end - begin
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.constant)))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> QualityModel:
    """Stochastic gradient descent over texts given as (distinct buckets, their shares of the text).

    A text is the mean of its buckets' vectors; a softmax layer turns it into
    the chances of both labels. As both are linear up to the softmax, the fitted vectors
    fold into one number per bucket.
    """
    rng = np.random.default_rng(10)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (2 * _BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            rate = RATE * (1 - done / steps)
            done += 1
            buckets, shares = texts[i]
            hidden = shares @ vectors[buckets]
            logits = output @ hidden + bias
            chances = np.exp(logits - logits.max())
            error = chances / chances.sum()
            error[labels[i]] -= 1
            step = error @ output
            output -= rate * np.outer(error, hidden)
            bias -= 0.1 * rate * error
            vectors[buckets] -= np.outer(shares * (rate * len(buckets) ** 0.5), step)
    return QualityModel((vectors @ (output[1] - output[0])).astype(np.float64), float(bias[1] - bias[0]))


def fit_quality(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit the classifier on ``doc_id``, ``text`` and ``quality`` (0 or 1), using about ``fit_rows`` documents.

    Rows without a label are left out. The fit runs in one task, which the
    row bound keeps small. Without labelled rows every score is one half.
    """
    labelled = labelled.where("quality IN (0, 1)").select("doc_id", "text", F.col("quality").cast("long"))
    share = min(1.0, fit_rows / max(1, labelled.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) <= share * 1_000_003

    def fit(table: pa.Table) -> pa.Table:
        texts = []
        table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
        for batch in table.to_batches():
            for part in text_slices(batch, "text"):
                words, word_starts, grams, starts = text_features(part.column("text"))
                for i in range(part.num_rows):
                    own = np.concatenate([words[word_starts[i] : word_starts[i + 1]],
                                          grams[starts[i] : max(starts[i], starts[i + 1] - 2)]])
                    buckets, counts = np.unique(own, return_counts=True)
                    texts.append((buckets.astype(np.int32), (counts / max(1, len(own))).astype(np.float32)))
        model = train(texts, table.column("quality").to_numpy())
        return pa.table({"buckets": [model.buckets.tobytes()], "constant": [model.constant]})

    row = labelled.where(drawn).groupBy().applyInArrow(fit, "buckets binary, constant double").first()
    return QualityModel(np.frombuffer(row.buckets), row.constant) if row else QualityModel(np.zeros(2 * _BUCKETS), 0.0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of each row: the chance, from 0 to 1, that its whole text is good. A null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [shared.value.scores(part.column("text")) for part in text_slices(batch, "text")]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, score double")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document; a quarter of the documents is held out of fitting."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = labels.where("doc_id IS NOT NULL").where(~held_out).select("doc_id", "quality")
    model = fit_quality(docs.select("doc_id", "text").join(known, "doc_id"))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
