"""Language of texts and of the spans within them.

The script of a word's first letter narrows the languages it can be in; letter trigrams score it in each
of those.  Viterbi then labels the words of a text at once, paying a penalty for every change of
language, so that a stray word doesn't break a span but a quoted sentence makes one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidemark.llm.text import NOT_LETTER, hash_words, text_slices

#: Labelled documents that the model is fitted on, drawn by a hash of their ids.
TRAINING_DOCS = 20_000
SWITCH_PENALTY = 12.0
NO_LANGUAGE = "und"
GRAM_CELLS = 1 << 17
#: Words whose languages are decided together.
GROUP_WORDS = 2_000_000
#: First code points of script blocks: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic scripts,
#: Thai and its neighbours, Georgian, Hangul Jamo, Ethiopic and others, Latin and Greek additions, symbols,
#: kana, Han, others, Hangul, private use and compatibility forms.
SCRIPT_STARTS = (0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x2000, 0x3040,
                 0x3400, 0xA000, 0xAC00, 0xE000)


def _script_table() -> np.ndarray:
    """Script by a character's first two UTF-8 bytes."""
    first, second = np.arange(256)[:, None], np.arange(256) & 63
    point = np.where(first < 0xC0, first, np.where(first < 0xE0, (first & 31) << 6 | second,
                     np.where(first < 0xF0, (first & 15) << 12 | second << 6, 0x20000)))
    return (np.searchsorted(SCRIPT_STARTS, point.ravel(), "right") - 1).astype(np.uint8)


_SCRIPTS = _script_table()
_SPANS = ArrayType(StructType().add("lang", "string").add("first_word", "long").add("words", "long"))
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # log-likelihood by trigram cell and language
    scripts: np.ndarray  # likewise by script
    usual: int  # the most frequent language


def _features(data: np.ndarray, offsets: np.ndarray):
    """(words, trigram cell at each byte, whether the byte is in a word, script of each word)."""
    words = hash_words(data, offsets, NOT_LETTER)
    inside = ~NOT_LETTER[data]
    letters = np.where(inside, _LOWER[data], np.uint32(32))
    around = np.concatenate(([32], letters, [32])).astype(np.uint32)
    edge = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    before, after = around[:-2].copy(), around[2:].copy()
    before[edge], after[edge - 1] = 32, 32
    cell = ((before * np.uint32(0x01000193) ^ letters) * np.uint32(0x01000193) ^ after) * np.uint32(0x9E3779B1) >> np.uint32(15)
    second = data[np.minimum(words.starts + 1, max(len(data) - 1, 0))].astype(np.int64)
    return words, cell, inside, _SCRIPTS[(data[words.starts].astype(np.int64) << 8) | second]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = np.array(batch["lang"].to_pylist())
        for row, end, data, offsets in text_slices(batch["text"]):
            words, cell, inside, script = _features(data, offsets)
            names, code = np.unique(language[row:end], return_inverse=True)
            by_byte = np.repeat(code, np.diff(offsets))[inside]
            by_word = np.repeat(code, np.diff(words.first))
            for kind, values, of, width in (("gram", cell[inside], by_byte, GRAM_CELLS), ("script", script, by_word, len(SCRIPT_STARTS)),
                                            ("text", np.zeros(end - row, int), code, 1)):
                n = np.bincount(of * width + values, minlength=1)
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(used), pa.string()), pa.array(names[used // width].tolist(), pa.string()),
                                                  pa.array(used % width), pa.array(n[used])], ["kind", "lang", "cell", "n"])


def fit_languages(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from documents with a text and a language (columns text, lang and doc_id), up to ``training_docs`` of them."""
    sample = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs).select("doc_id").distinct()
    texts = (docs.where("lang IS NOT NULL AND text IS NOT NULL").join(F.broadcast(sample), "doc_id")
             .select(F.col("text").cast("string"), F.col("lang").cast("string")))
    counted = (texts.mapInArrow(_gram_counts, "kind string, lang string, cell long, n long")
               .groupBy("kind", "lang", "cell").agg(F.sum("n").alias("n")).toPandas())  # at most the model's size
    languages = sorted(set(counted["lang"]))
    if not languages:
        return LanguageModel([NO_LANGUAGE], np.zeros((GRAM_CELLS, 1), np.float32), np.zeros((len(SCRIPT_STARTS), 1), np.float32), 0)

    def table(kind: str, width: int) -> np.ndarray:
        out, mine = np.zeros((width, len(languages))), counted[counted["kind"] == kind]
        out[mine["cell"], [languages.index(x) for x in mine["lang"]]] = mine["n"]
        return out

    grams, scripts = table("gram", GRAM_CELLS), table("script", len(SCRIPT_STARTS))
    smooth = lambda x, a: np.log((x + a) / (x + a).sum(0)).astype(np.float32)
    narrow = np.where(scripts >= 0.001 * scripts.sum(0), 0, -50).astype(np.float32)
    narrow[narrow.max(1) < 0] = 0  # a script of no language narrows nothing
    return LanguageModel(languages, smooth(grams, 0.5), narrow, int(table("text", 1)[0].argmax()))


def best_paths(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word: rows ``first[i]`` to ``first[i + 1]`` of ``scores`` are text i.

    All texts advance together, one word a step; the longest come first so that those still running
    are always the leading ones.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = first[:-1][order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(steps), "left")
    path = np.zeros(len(scores), np.int16)
    if scores.shape[1] == 1:
        return path
    came = np.zeros(len(scores), np.int16)
    switched = np.zeros(scores.shape, bool)
    total = scores[start[sizes > 0]]
    for t in range(1, steps):
        at, now = start[:running[t]] + t, total[:running[t]]
        came[at] = now.argmax(1)
        jump = now.max(1, keepdims=True) - penalty
        switched[at] = jump > now
        total[:running[t]] = np.maximum(now, jump) + scores[at]
    state = total.argmax(1)
    for t in range(steps - 1, -1, -1):
        at, now = start[:running[t]] + t, state[:running[t]]
        path[at] = now
        state[:running[t]] = np.where(switched[at, now], came[at], now)
    return path


def _labelled(model: LanguageModel, penalty: float):
    n_languages = len(model.languages)

    def group(parts: list, ids: pa.Array) -> pa.RecordBatch:
        scores, sizes, letters = (np.concatenate(x) for x in zip(*parts, strict=True))
        first = np.concatenate(([0], np.cumsum(sizes)))
        path = best_paths(scores, first, penalty)
        of = np.repeat(np.arange(len(sizes)), sizes)
        votes = np.bincount(of * n_languages + path, minlength=len(sizes) * n_languages).reshape(-1, n_languages)
        votes[sizes == 0, model.usual] = 1
        opens = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (of[1:] != of[:-1]))) if len(path) else np.zeros(0, int)
        words = np.diff(np.append(opens, len(path)))
        spans = pa.StructArray.from_arrays(
            [pa.array(model.languages).take(pa.array(path[opens].astype(np.int64))), pa.array(opens - first[of[opens]]), pa.array(words)],
            ["lang", "first_word", "words"])
        bounds = pa.array(np.searchsorted(opens, first).astype(np.int32))
        best = votes.argmax(1)
        names = [model.languages[b] if l else NO_LANGUAGE for b, l in zip(best, letters, strict=True)]
        score = np.where(letters, votes.max(1) / votes.sum(1), 0.0)
        return pa.RecordBatch.from_arrays([ids, pa.array(names), pa.array(score), pa.ListArray.from_arrays(bounds, spans)],
                                          ["id", "lang_pred", "score", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, begun, held = [], 0, 0
            for row, end, data, offsets in text_slices(batch["text"]):
                words, cell, inside, script = _features(data, offsets)
                scores = np.zeros((0, n_languages), np.float32)
                if len(words.starts):
                    by_byte = model.grams[cell]
                    by_byte[~inside] = 0
                    scores = np.add.reduceat(by_byte, words.starts) + model.scripts[script]
                plain = np.flatnonzero(inside & (data < 128))
                letters = np.diff(np.searchsorted(plain, offsets)) > 0
                for k in np.flatnonzero(~letters):
                    letters[k] = any(map(str.isalpha, data[offsets[k]:offsets[k + 1]].tobytes().decode("utf-8", "replace")))
                parts.append((scores, np.diff(words.first), letters))
                held += len(scores)
                if held >= GROUP_WORDS or end == len(batch):
                    yield group(parts, batch["id"].slice(begun, end - begun))
                    parts, begun, held = [], end, 0

    return run


def label_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """One row per document: its id, lang_pred, score and spans (language, first word, words).

    ``lang_pred`` is the language of most words and ``score`` their share.  A text that is null or has no
    letter is ``und`` with score 0.  Other columns are ignored.  Repeated rows are labelled each; of languages
    with equally many words, the first by name counts.
    """
    schema = StructType().add("id", docs.schema[id_column].dataType).add("lang_pred", "string").add("score", "double").add("spans", _SPANS)
    return (docs.select(F.col(id_column).alias("id"), F.col("text").cast("string"))
            .mapInArrow(_labelled(model, penalty), schema).withColumnRenamed("id", id_column))
