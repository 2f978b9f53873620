"""Label the language of every word of a text, and with it the text.

A word scores each language by how often it, its first and its last letters
occur in that language's texts.  Its script leaves only languages written in
it.  The best sequence of labels pays a penalty for each change of language,
so short foreign words do not break a passage but foreign passages are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_hashes import text_groups, word_bounds, word_hashes

CELLS = 1 << 16
_GROUP_WORDS = 2_000_000
_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[65:91] = _NOT_LETTER[97:123] = _NOT_LETTER[128:] = False

#: First UTF-8 byte from which a script runs: Latin, Greek, Cyrillic, Hebrew, Arabic, Indic, other, kana, Han, Hangul, rest.
_SCRIPT_STARTS = [0x00, 0xCD, 0xD0, 0xD6, 0xD8, 0xE0, 0xE1, 0xE3, 0xE4, 0xEA, 0xEE]
_SCRIPT = np.searchsorted(_SCRIPT_STARTS, np.arange(256), "right") - 1


class LanguageModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # CELLS x languages, log probability
    allowed: np.ndarray  # scripts x languages
    learned: np.ndarray  # scripts that some language uses


def _word_cells(texts: pa.Array):
    """For groups of texts: words before each text, and three cells and the script of each word."""
    for _, data, offsets in text_groups(texts):
        starts, ends, before = word_bounds(data, offsets, _NOT_LETTER)
        parts = [(starts, ends), (starts, np.minimum(starts + 3, ends)), (np.maximum(ends - 3, starts), ends)]
        cells = [(word_hashes(data, a, b) + np.uint64(7 * k)) % np.uint64(CELLS) for k, (a, b) in enumerate(parts)]
        yield before, np.stack(cells, 1).astype(np.int64), _SCRIPT[data[starts]]


def _count_cells(batches) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, row = batch.column("lang").to_pylist(), 0
        for before, cells, scripts in _word_cells(batch.column("text")):
            for a, b in zip(before[:-1], before[1:], strict=True):
                found = counts.setdefault(langs[row], np.zeros(CELLS + len(_SCRIPT_STARTS), np.int64))
                found += np.bincount(np.concatenate((cells[a:b].ravel(), CELLS + scripts[a:b])), minlength=len(found))
                row += 1
    for lang, found in counts.items():
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(found[at])],
                                         ["lang", "cell", "n"])


def fit_languages(docs: DataFrame, *, text: str = "text", lang: str = "lang", texts_per_language: int = 20_000) -> LanguageModel:
    """Learn from texts with a language; from about ``texts_per_language`` of each, chosen by hash.

    Rows without text or language are left out.  Without any, no language is known.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    shares = {r.lang: texts_per_language / r.n for r in known.groupBy("lang").agg(F.count("lang").alias("n")).collect()}
    many = {k: s for k, s in shares.items() if s < 1}
    if many:
        share = F.lit(1.0)
        for k, s in many.items():
            share = F.when(F.col("lang") == k, s).otherwise(share)
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counts = known.mapInArrow(_count_cells, "lang string, cell long, n long").groupBy("lang", "cell").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(shares)
    table = np.zeros((CELLS + len(_SCRIPT_STARTS), len(languages)))
    table[counts["cell"].to_numpy(np.int64), np.searchsorted(languages, counts["lang"].to_numpy(str))] = counts["n"]
    cells, scripts = table[:CELLS], table[CELLS:]
    scores = np.log((cells + 0.1) / (cells.sum(0) + 0.1 * CELLS)).astype(np.float32)
    allowed = scripts >= 0.001 * np.maximum(scripts.sum(0), 1)
    learned = allowed.any(1)
    allowed[~learned] = True
    return LanguageModel(languages, scores, allowed, learned)


def best_labels(scores: np.ndarray, before: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word: the best sequence of each text, ``penalty`` off for every change.

    ``scores`` is words x labels; text i has the words from ``before[i]`` to
    ``before[i + 1]``.  All texts advance together, longest first.
    """
    sizes = np.diff(before)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = before[:-1][order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1 if len(sizes) else 1), "right")
    stay, came = np.ones(scores.shape, bool), np.zeros(len(scores), np.int64)
    total = np.zeros((len(sizes), scores.shape[1]), np.float64)
    for t, n in enumerate(running):
        at, now = first[:n] + t, total[:n]
        best = now.argmax(1)
        jump = now[np.arange(n), best][:, None] - penalty
        stay[at], came[at] = now >= jump, best
        total[:n] = np.maximum(now, jump) + scores[at]
    labels = np.empty(len(scores), np.int64)
    label = total.argmax(1)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = first[:n] + t
        labels[at] = label[:n]
        label[:n] = np.where(stay[at, label[:n]], label[:n], came[at])
    return labels


def _label_rows(batches, model: LanguageModel, penalty: float, only_learned: bool) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, "und"], object)
    languages = len(model.languages)
    for batch in batches:
        out, scores, strange, before, row = [], [], [], [np.zeros(1, np.int64)], 0
        groups = list(batch.schema.names)
        for counts, cells, scripts in _word_cells(batch.column("text")):
            word = model.scores[cells].sum(1) + np.where(model.allowed[scripts], 0, -50).astype(np.float32)
            scores.append(word)
            strange.append(~model.learned[scripts])
            before.append(counts[1:] + before[-1][-1])
            row += len(counts) - 1
            if before[-1][-1] < _GROUP_WORDS and row < batch.num_rows:
                continue
            stops, words = np.concatenate(before), np.concatenate(scores)
            labels = best_labels(words, stops, penalty) if languages else np.zeros(len(words), np.int64)
            sizes = np.diff(stops)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            share = np.zeros((len(sizes), max(languages, 1)))
            np.add.at(share, (owner, labels), 1)
            edge = np.flatnonzero(np.concatenate(([True], (np.diff(labels) != 0) | (np.diff(owner) != 0)))[:len(labels)])
            spans = np.searchsorted(edge, stops).astype(np.int32)
            lang = np.where((sizes > 0) & (languages > 0), share.argmax(1), languages)
            if only_learned:
                lang[2 * np.bincount(owner, np.concatenate(strange), len(sizes)) > sizes] = languages
            out.append(pa.table({
                "lang_pred": pa.array(names[lang], pa.string()),
                "score": np.where(lang < languages, share.max(1) / np.maximum(sizes, 1), 0.0),
                "span_langs": pa.ListArray.from_arrays(pa.array(spans), pa.array(names[labels[edge]], pa.string())),
                "span_words": pa.ListArray.from_arrays(pa.array(spans), pa.array(np.diff(np.append(edge, len(labels))))),
            }))
            scores, strange, before = [], [], [np.zeros(1, np.int64)]
        if out:
            found = pa.concat_tables(out).combine_chunks()
            kept = [n for n in groups if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in kept] + [x.chunk(0) for x in found.columns], kept + found.column_names)


def label_languages(docs: DataFrame, model: LanguageModel, *keep: Column, text: str = "text",
                    penalty: float = 12.0, only_learned: bool = False) -> DataFrame:
    """The language of each text: columns ``keep``, ``lang_pred``, ``score``, ``span_langs`` and ``span_words``.

    ``lang_pred`` is the language of most words and ``score`` their share; the
    spans are the runs of words of one language.  A null text, one without
    letters, and every text if the model knows no language, is ``und`` with score 0.  With
    ``only_learned``, so is a text most of whose words are in a script that no
    language of the model uses.
    """
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    rows = docs.select(*keep, lettered.alias("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("text").schema)
    return rows.mapInArrow(partial(_label_rows, model=model, penalty=penalty, only_learned=only_learned),
                           f"{kept}, lang_pred string, score double, span_langs array<string>, span_words array<long>")


def with_known_language(docs: DataFrame, *, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` whose text is mostly in scripts of the languages that the labelled rows among them teach.

    Columns stay as they are.  A text in another language of such a script
    stays too: it counts as the learned language that it is most like.  Without any labelled row, all texts that have letters stay.
    """
    model = fit_languages(docs, text=text, lang=lang)
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found = label_languages(docs, model, F.struct(*docs.columns).alias("row"), text=text, only_learned=True)
    return found.where("lang_pred != 'und'").select("row.*")
