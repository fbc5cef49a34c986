"""Toxicity of documents and of their sentences, learnt from document labels alone.

Multiple-instance learning: a document is a bag of sentences and toxic when at least one of them is.
Each sentence has a probability from its words, a noisy-or joins them to the document's score, and the
document's label trains the word weights through it.  The same weights then point at the sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tidemark.llm.text import NOT_LETTER, hash_words, text_slices

#: Labelled documents that the model is fitted on, drawn by a hash of their ids.
TRAINING_DOCS = 20_000
#: Words with a weight: those most tied to the label in the training documents.
MODEL_WORDS = 1_000
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


class ToxicityModel(NamedTuple):
    words: np.ndarray
    weights: np.ndarray
    bias: float


class _Hits(NamedTuple):
    """Model words found in a slice: their sentence and place in the model; sentences number through the slice."""

    sentence: np.ndarray
    word: np.ndarray
    bounds: np.ndarray
    cuts: np.ndarray


def _find(data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> _Hits:
    words = hash_words(data, offsets, NOT_LETTER)
    opens = _ENDS[data]
    opens[1:], opens[:1] = opens[:-1].copy(), False
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    cuts = np.flatnonzero(opens)
    place = np.searchsorted(known, words.hashes)
    hit = np.flatnonzero(known[np.minimum(place, len(known) - 1)] == words.hashes) if len(known) else np.zeros(0, int)
    sentence = np.searchsorted(cuts, words.starts[hit], "right") - 1
    return _Hits(sentence, place[hit], np.searchsorted(cuts, offsets), np.append(cuts, len(data)))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice: in how many toxic and other documents each word is."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for row, end, data, offsets in text_slices(batch["text"]):
            words = hash_words(data, offsets, NOT_LETTER)
            of = np.repeat(np.arange(end - row), np.diff(words.first))
            pairs = np.unique(np.rec.fromarrays([words.hashes, of], names="w,d"))
            word, inverse = np.unique(pairs.w, return_inverse=True)
            bad = np.bincount(inverse, toxic[row:end][pairs.d], len(word)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(bad),
                                              pa.array(np.bincount(inverse, minlength=len(word)) - bad)], ["word", "bad", "good"])


def _bags(known: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_pylist()
            for row, end, data, offsets in text_slices(batch["text"]):
                hits = _find(data, offsets, known)
                at = np.searchsorted(hits.sentence, hits.bounds)
                cut = list(zip(at[:-1], at[1:], hits.bounds[:-1], strict=True))
                yield pa.RecordBatch.from_pydict({
                    "toxic": toxic[row:end], "sentences": np.diff(hits.bounds),
                    "sentence": [(hits.sentence[a:b] - s).tolist() for a, b, s in cut], "word": [hits.word[a:b].tolist() for a, b, _ in cut]},
                    schema=pa.schema([("toxic", pa.int32()), ("sentences", pa.int64()),
                                      ("sentence", pa.list_(pa.int32())), ("word", pa.list_(pa.int32()))]))

    return run


def _fit(rows: list, n_words: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Gradient descent (Adam) on the noisy-or likelihood of the labels."""
    label = np.array([r.toxic for r in rows], float)
    total = np.array([r.sentences for r in rows], float)
    size = [len(r.word) for r in rows]
    doc = np.repeat(np.arange(len(rows)), size)
    key = doc * (1 << 32) + np.array([s for r in rows for s in r.sentence], np.int64)
    word = np.array([w for r in rows for w in r.word], np.int64)
    lit, sentence = np.unique(key, return_inverse=True)
    doc_of = lit >> 32
    dark = (total > 0).astype(float)  # the background counts once per document, so length alone is not toxic
    theta, mean, square = np.append(np.full(n_words, 1.0), -6.0), 0.0, 0.0
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(theta[-1] + np.bincount(sentence, theta[word], len(lit)), -30, 30)))
        base = 1 / (1 + np.exp(-theta[-1]))
        log_clean = dark * np.log1p(-base) + np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-12)), len(rows))
        clean = np.exp(log_clean)
        push = (1 - label) - label * clean / np.maximum(1 - clean, 1e-9)
        slope = p * push[doc_of]
        gradient = np.append(np.bincount(word, slope[sentence], n_words), slope.sum() + (base * dark * push).sum())
        gradient = gradient / len(rows) + 1e-5 * np.append(theta[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS, model_words: int = MODEL_WORDS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs``.

    Takes up to ``training_docs`` labelled documents.  Null labels are ignored; without any toxic
    document every score will be near 0.
    """
    sample = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs))
    bags = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").select("text", "toxic")
    counts = bags.mapInArrow(_word_counts, "word long, bad long, good long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    sizes = {r.toxic: r["count"] for r in bags.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -20.0)
    share = (F.col("bad") + F.col("good")) / (bad + good)
    tie = (F.col("bad") / bad - F.col("good") / max(good, 1)) / F.sqrt(share * (1 - share + 1e-9) * (1 / bad + 1 / max(good, 1)))
    chosen = counts.where("bad >= 3").withColumn("tie", tie).where("tie > 3").orderBy(F.desc("tie"), "word").limit(model_words).collect()
    known = np.sort(np.array([r.word for r in chosen], np.int64).astype(np.uint64))
    rows = bags.mapInArrow(_bags(known), "toxic int, sentences long, sentence array<int>, word array<int>").collect()
    return ToxicityModel(known, *_fit(rows, len(known)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, score (0 to 1) and the sentences that alone are likelier toxic than not.

    Other columns are ignored.  A null or empty text scores 0 and has no sentences.  Repeated rows are scored
    each.  Sentences without a model word add nothing, however many a text has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = 1 / (1 + np.exp(-model.bias))
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                hits = _find(data, offsets, model.words)
                lit, inverse = np.unique(hits.sentence, return_inverse=True)
                p = 1 / (1 + np.exp(-np.clip(model.bias + np.bincount(inverse, model.weights[hits.word], len(lit)), -30, 30)))
                of = np.searchsorted(hits.bounds, lit, "right") - 1
                n = end - row
                clean = ((np.diff(hits.bounds) > 0) * np.log1p(-base)
                         + np.bincount(of, np.log1p(-np.minimum(p, 1 - 1e-12)), n))
                found: list[list[str]] = [[] for _ in range(n)]
                for k in np.flatnonzero(p >= 0.5):
                    text = data[hits.cuts[lit[k]]:hits.cuts[lit[k] + 1]].tobytes()
                    found[of[k]].append(text.decode("utf-8", "replace").strip())
                yield pa.RecordBatch.from_arrays(
                    [batch[id_column].slice(row, n), pa.array(1 - np.exp(clean)), pa.array(found, pa.list_(pa.string()))],
                    [id_column, "score", "toxic_sentences"])

    schema = StructType([docs.schema[id_column]]).add("score", "double").add("toxic_sentences", ArrayType(StringType()))
    return docs.select(id_column, F.col("text").cast("string")).mapInArrow(run, schema)
