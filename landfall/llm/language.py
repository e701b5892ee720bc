"""Languages of texts: per-word scores, and the likeliest labelling of mixed text.

Character trigrams of the labelled documents, counted over all of them in Spark,
score every word for each language.  The script of a word narrows its candidate
languages.  A Viterbi pass with a penalty for switching then labels spans, so
that a quoted sentence in another language becomes a span of its own while a
single borrowed word does not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.texts import ALPHABETIC, SLICE_BYTES, annotated, free_name, remainder, slices, text_groups, word_edges

TRIGRAM_BITS = 15
UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
_PLAIN_LETTER = re.compile(rb"[A-Za-z]")

# First UTF-8 byte of each script's letters, by range: Latin, Greek, Cyrillic,
# Armenian and Hebrew, Arabic and Syriac, South Asian, South-East Asian and
# Georgian, Chinese and Japanese, Korean.  Other bytes say nothing.
SCRIPTS = (
    (0x61, 0x7A), (0xC3, 0xC9), (0xCD, 0xCF), (0xD0, 0xD4), (0xD5, 0xD7),
    (0xD8, 0xDD), (0xE0, 0xE0), (0xE1, 0xE1), (0xE3, 0xE9), (0xEA, 0xED),
)
SCRIPT_COUNT = len(SCRIPTS)


def _script_of_byte() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for number, (low, high) in enumerate(SCRIPTS):
        table[low : high + 1] = max(number, 1)
    return table


class Model(NamedTuple):
    """``trigrams``: log-probability by language and bucket; ``uses``: whether a language uses a script."""

    languages: list[str]
    trigrams: np.ndarray
    uses: np.ndarray


def _buckets(codes: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that ends at each byte."""
    wide = np.zeros(len(codes) + 2, np.uint32)
    wide[:2], wide[2:] = 32, codes
    key = wide[:-2] << np.uint32(8)
    key |= wide[1:-1]
    key <<= np.uint32(8)
    key |= wide[2:]
    key *= np.uint32(0x9E3779B1)
    key >>= np.uint32(32 - TRIGRAM_BITS)
    return key.astype(np.uint16)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts per language of one task's documents."""
    totals: dict[str, np.ndarray] = {}
    scripts = _script_of_byte()
    size = 1 << TRIGRAM_BITS
    for batch, texts in slices(batches, 1):
        langs = batch.column(0).to_pylist()
        order = sorted(range(len(langs)), key=langs.__getitem__)
        for lang, rows in groupby(order, key=langs.__getitem__):
            total = totals.setdefault(lang, np.zeros(size + SCRIPT_COUNT, np.int64))
            for _, _, joined, _ in text_groups([texts[row] for row in rows], ALPHABETIC):
                codes = np.frombuffer(joined, np.uint8)
                starts, ends = word_edges(codes)
                if not len(starts):
                    continue
                # A trigram belongs to the word that its middle byte is in.
                middle = np.zeros(len(codes) + 1, bool)
                middle[1:] = codes != 32
                total[:size] += np.bincount(_buckets(codes)[middle[: len(codes)]], minlength=size)
                total[size:] += np.bincount(np.maximum.reduceat(scripts[codes], starts), minlength=SCRIPT_COUNT)
    for lang, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at])], names=["lang", "feature", "n"])


def train(documents: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Learn trigram statistics from all rows whose text and language are known.

    Only the summed counts reach the driver: at most 2^15 and a few numbers for
    each language.  With no labelled rows the model has no languages.
    """
    known = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    summed = known.mapInArrow(_counts, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    names, features, counts = (summed.column(i).to_pylist() for i in range(3))
    languages = sorted(set(names))
    place = {name: number for number, name in enumerate(languages)}
    table = np.zeros((len(languages), (1 << TRIGRAM_BITS) + SCRIPT_COUNT))
    table[[place[name] for name in names], features] = counts
    trigrams, scripts = table[:, : 1 << TRIGRAM_BITS], table[:, 1 << TRIGRAM_BITS :]
    smoothed = trigrams + 0.5
    uses = scripts >= 0.001 * scripts.sum(1, keepdims=True)
    uses[:, 0] = True
    return Model(languages, np.log(smoothed / smoothed.sum(1, keepdims=True)).astype(np.float32), uses)


def word_scores(model: Model, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word in each language, languages of other scripts ruled out."""
    buckets = _buckets(np.append(codes, np.full(2, 32, np.uint8)))
    edges = np.empty(2 * len(starts), np.int64)
    edges[::2], edges[1::2] = starts + 1, ends + 1
    scores = np.empty((len(starts), len(model.languages)), np.float32)
    for number, table in enumerate(model.trigrams):
        scores[:, number] = np.add.reduceat(table[buckets], edges)[::2]
    script = np.maximum.reduceat(_script_of_byte()[codes], starts)
    fits = model.uses.T[script]
    return np.where(fits | ~fits.any(1, keepdims=True), scores, scores.min(1, keepdims=True) - np.float32(2 * SWITCH_PENALTY))


def viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best-scoring language of each word when every change of language costs ``penalty``.

    ``bounds`` delimits the texts.  All texts advance together, word by word;
    ties go to the language that comes first.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = bounds[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    live = np.searchsorted(-lengths, -np.arange(longest), side="left")
    total = np.zeros((len(lengths), scores.shape[1]), np.float64)
    rows = np.arange(len(lengths))
    stayed = np.empty(scores.shape, bool)
    before = np.empty(len(scores), np.int16)
    for step, count in enumerate(live.tolist()):
        at = begin[:count] + step
        held = total[:count]
        top = held.argmax(1)
        other = (held[rows[:count], top] - penalty)[:, None]
        stayed[at] = held >= other
        before[at] = top
        np.maximum(held, other, out=held)
        held += scores[at]
    path = np.empty(len(scores), np.int16)
    state = total.argmax(1)
    for step in range(longest - 1, -1, -1):
        count = live[step]
        at = begin[:count] + step
        now = state[:count]
        path[at] = now
        state[:count] = np.where(stayed[at, now], now, before[at])
    return path


def _has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    return bool(_PLAIN_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def _labeller(model: Model, penalty: float):
    names = np.array([*model.languages, UNDETERMINED], object)
    unknown = len(model.languages)

    def label(texts: list[bytes | None]) -> dict[str, object]:
        best, share, spans = np.full(len(texts), unknown), np.zeros(len(texts)), [[] for _ in texts]
        for first, last, joined, text_starts in text_groups(texts, ALPHABETIC, SLICE_BYTES) if unknown else ():
            codes = np.frombuffer(joined, np.uint8)
            starts, ends = word_edges(codes)
            if not len(starts):
                continue
            bounds = np.searchsorted(starts, text_starts)
            path = viterbi(word_scores(model, codes, starts, ends), bounds, penalty)
            owner = np.repeat(np.arange(last - first), np.diff(bounds))
            letters = np.bincount(owner * unknown + path, ends - starts, minlength=(last - first) * unknown).reshape(-1, unknown)
            some = letters.sum(1) > 0
            best[first:last][some] = letters[some].argmax(1)
            share[first:last][some] = letters[some].max(1) / letters[some].sum(1)
            turns = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
            stops = np.append(turns[1:], len(path))
            for at, stop, row, lang in zip(turns.tolist(), stops.tolist(), owner[turns].tolist(), path[turns].tolist()):
                spans[first + row].append({"first_word": at - int(bounds[row]), "words": stop - at, "lang": names[lang]})
        for row, text in enumerate(texts):
            # Bytes beyond ASCII may be symbols instead of letters.
            if best[row] < unknown and not _has_letter(text):
                best[row], share[row], spans[row] = unknown, 0.0, []
        return {"lang": names[best], "share": share, "spans": spans}

    return label


def identify(documents: DataFrame, model: Model, keep: list[str], text: str = "text", into: str = "language", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The columns ``keep`` and a struct ``into`` with the language of every text.

    ``lang`` is the language with most letters, or ``und`` for a text that is
    null or has no letter (or if the model knows no language); ``share`` is its
    part of the letters; ``spans`` lists runs of words in one language, words
    counted from 0.
    """
    fields = "lang string, share double, spans array<struct<first_word: int, words: int, lang: string>>"
    return annotated(documents, text, keep, into, fields, lambda: _labeller(model, penalty))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fifth."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(documents.where(remainder("doc_id", 5) != 0))
    found = identify(documents, model, ["doc_id"])
    return found.select(
        "doc_id",
        (remainder("doc_id", 5) == 0).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.share").alias("score"),
        F.size("language.spans").alias("n_spans"),
    )


def known_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: drop documents without a recognisable language, keep all others whole."""
    name = free_name(documents, "language")
    found = identify(documents, train(documents), documents.columns, into=name)
    return found.where(F.col(f"{name}.lang") != UNDETERMINED).select(*[F.col(f"`{column}`") for column in documents.columns])
