"""Language identification by cross-parsing against labelled text.

A text is read as a chain of phrases, each the longest piece that also occurs in a language's sample
text. The language whose sample explains the text with the fewest phrases is predicted. A suffix
automaton per language accepts exactly the substrings of its sample, so reading one more byte is one
table lookup, done for many stretches of text and all languages at the same time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myolake.llm.byte_kernels import LOWER, text_slices

UNDETERMINED = "und"
# The sample of a language: this many excerpts of this many characters at most.
SAMPLE_TEXTS = 16
EXCERPT_CHARACTERS = 600
# Texts are parsed in stretches of this many bytes; a phrase ends where its stretch ends.
STRETCH = 256


class LanguageModel(NamedTuple):
    languages: list[str]
    symbol: np.ndarray  # byte -> column of the table
    width: int  # columns of the table
    roots: np.ndarray  # start state of each language
    follow: np.ndarray  # state * symbols + symbol -> state; ~state where a new phrase begins


def _fold() -> np.ndarray:
    """Bytes as the models see them: ASCII letters in lower case, other ASCII as a space."""
    table = np.full(256, 32, np.uint8)
    table[0x61:0x7B] = np.arange(0x61, 0x7B)
    table[0x80:] = np.arange(0x80, 0x100)
    return table[LOWER]


FOLD = _fold()


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts the substrings of ``text``."""
    follow: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = follow[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and follow[at].get(symbol) == target:
                    follow[at][symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return follow


def learn_languages(
    labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, excerpt_characters: int = EXCERPT_CHARACTERS
) -> LanguageModel:
    """Build the model from (text, lang) rows; rows without a label or a letter are passed over.

    Per language at most ``sample_texts`` excerpts of ``excerpt_characters`` characters are used,
    drawn by a hash of the text, so the model's size depends on the number of languages alone.
    """
    draw = F.xxhash64("text")
    start = F.pmod(draw, F.greatest(F.length("text") - excerpt_characters, F.lit(1))).cast("int") + 1
    excerpts = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", draw.alias("draw"), F.substring("text", start, F.lit(excerpt_characters)).alias("excerpt"))
        .groupBy("lang", F.pmod("draw", F.lit(sample_texts)).alias("slot"))
        .agg(F.min_by("excerpt", "draw").alias("excerpt"))
        .orderBy("lang", "slot")
        .collect()
    )
    samples: dict[str, bytes] = {}
    for row in excerpts:
        samples[row["lang"]] = samples.get(row["lang"], b"") + FOLD[np.frombuffer(row["excerpt"].encode(), np.uint8)].tobytes() + b" "
    used = sorted(set(b"".join(samples.values())))
    column = np.full(256, len(used), np.int32)  # a byte that no sample has
    column[used] = np.arange(len(used))
    width, tables, roots, states = len(used) + 1, [], [], 0
    for sample in samples.values():
        automaton = suffix_automaton(sample)
        table = np.full((len(automaton), width), ~np.int32(states), np.int32)
        for symbol, target in automaton[0].items():
            table[:, column[symbol]] = ~np.int32(states + target)
        for state, targets in enumerate(automaton):
            for symbol, target in targets.items():
                table[state, column[symbol]] = states + target
        roots.append(states)
        states += len(automaton)
        tables.append(table.ravel())
    follow = np.concatenate(tables) if tables else np.zeros(0, np.int32)
    return LanguageModel(list(samples), column[FOLD], width, np.array(roots, np.int32), follow)


def count_phrases(model: LanguageModel, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(texts, languages) phrases needed to read each text."""
    sizes = np.diff(offsets)
    stretches = -(-sizes // STRETCH)
    text_of = np.repeat(np.arange(len(sizes)), stretches)
    number = np.arange(len(text_of)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    starts = offsets[text_of] + number * STRETCH
    length = np.minimum(offsets[text_of + 1] - starts, STRETCH)
    order = np.argsort(-length, kind="stable")
    starts, length, text_of = starts[order], length[order], text_of[order]
    symbols = model.symbol[raw]
    state = np.repeat(model.roots[:, None], len(starts), axis=1)
    phrases = np.ones((len(model.roots), len(starts)), np.int32)
    still = np.searchsorted(-length, -np.arange(1, int(length.max(initial=0)) + 1), "right")
    for step, m in enumerate(still):
        reached = model.follow[state[:, :m] * model.width + symbols[starts[:m] + step]]
        fresh = reached >> 31  # -1 where a new phrase begins
        phrases[:, :m] -= fresh
        state[:, :m] = reached ^ fresh
    return np.stack([np.bincount(text_of, p, len(sizes)) for p in phrases], axis=1)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from its whole text alone.

    ``score`` is the share of phrases that the best language saves over the next best (1 if only
    one language is known). Equal counts give the first language in alphabetical order and 0. A
    text that is null or has no letters is ``und`` with score 0, as is every text if no language
    could be learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for rows, raw, offsets in text_slices(batch):
                known = rows.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
                best, score = np.full(len(rows), len(model.languages)), np.zeros(len(rows))
                if model.languages:
                    phrases = count_phrases(model, raw, offsets)
                    best = np.where(known, phrases.argmin(axis=1), best)
                    ranked = np.sort(phrases, axis=1)
                    score = np.where(known, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if ranked.shape[1] > 1 else 1.0, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select(F.col("doc_id").cast("long"), "text", has_letter.alias("has_letter")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
