"""Count the tokens of texts under a unigram vocabulary without building the tokens.

An Aho-Corasick automaton over the vocabulary reports every piece that ends at a byte, and dynamic
programming keeps the best score and its number of pieces for the last few positions. Texts are cut
at white space, where pieces always begin, and each distinct word of a batch is counted once, all
words advancing byte by byte together.

Ties follow the tokenizer: of equally good splits the one whose last piece begins first wins.
"""

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myolake.llm.byte_kernels import text_slices

VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# How far below the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0


class PieceAutomaton(NamedTuple):
    follow: np.ndarray  # (state, byte) -> state
    piece_state: np.ndarray  # state -> the longest suffix that is a piece (perhaps itself), or 0
    shorter: np.ndarray  # state of a piece -> the next shorter piece that is its suffix, or 0
    length: np.ndarray
    score: np.ndarray
    unknown_score: float


def load_pieces(tokenizer_dir: str | None = None) -> list[tuple[str, float]]:
    """(piece, score) of the ordinary pieces in the vocabulary file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    ordinary = (i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in ordinary]


def build_automaton(pieces: Iterable[tuple[str, float]]) -> PieceAutomaton:
    """The automaton of a vocabulary in which no piece continues after a space mark that follows
    another character, so that words can be counted on their own."""
    children: list[dict[int, int]] = [{}]
    ends: dict[int, tuple[int, float]] = {}
    for piece, score in pieces:
        if SPACE_MARK in piece.lstrip(SPACE_MARK):
            raise ValueError(f"piece {piece!r} goes beyond a word")
        state = 0
        text = piece.replace(SPACE_MARK, " ").encode()
        for byte in text:
            if byte not in children[state]:
                children[state][byte] = len(children)
                children.append({})
            state = children[state][byte]
        if text:
            ends[state] = (len(text), score)
    n = len(children)
    follow = np.zeros((n, 256), np.int32)
    piece_state, shorter = np.zeros(n, np.int32), np.zeros(n, np.int32)
    queue = [(child, 0) for child in children[0].values()]
    follow[0, list(children[0])] = list(children[0].values())
    for state, suffix in queue:  # breadth first: a state's suffix is complete before it
        follow[state] = follow[suffix]
        shorter[state] = piece_state[suffix]
        piece_state[state] = state if state in ends else piece_state[suffix]
        for byte, child in children[state].items():
            queue.append((child, int(follow[suffix, byte])))
            follow[state, byte] = child
    length, score = np.zeros(n, np.int32), np.zeros(n)
    for state, (size, value) in ends.items():
        length[state], score[state] = size, value
    worst = min((value for _, value in ends.values()), default=0.0)
    return PieceAutomaton(follow, piece_state, shorter, length, score, worst - UNKNOWN_PENALTY)


def count_pieces(automaton: PieceAutomaton, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pieces in the best split of each word ``raw[start:end]``. A character without a piece counts
    one token per byte."""
    order = np.argsort(starts - ends, kind="stable")
    starts, sizes = starts[order], (ends - starts)[order]
    ring = max(4, int(automaton.length.max(initial=0))) + 1
    best, count = np.full((ring, len(starts)), -np.inf), np.zeros((ring, len(starts)), np.int64)
    best[0] = 0.0
    raw = np.append(raw, np.uint8(0))
    state, char_size = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
    totals = np.zeros(len(starts), np.int64)
    still = np.searchsorted(-sizes, -np.arange(1, int(sizes.max(initial=0)) + 1), "right")
    for step, m in enumerate(still, 1):
        at = starts[:m] + step
        byte = raw[at - 1]
        state[:m] = automaton.follow[state[:m], byte]
        char_size[:m] = np.where(byte & 0xC0 == 0x80, char_size[:m], 0) + 1
        slot = step % ring
        top, pieces = np.full(m, -np.inf), np.zeros(m, np.int64)
        whole = np.ones(m, bool)  # no piece is exactly this character
        piece = automaton.piece_state[state[:m]]
        lanes = np.flatnonzero(piece)
        piece = piece[lanes]
        while len(lanes):  # from the longest piece to the shortest
            size = automaton.length[piece]
            source = (step - size) % ring
            score = best[source, lanes] + automaton.score[piece]
            better = score > top[lanes]
            changed = lanes[better]
            top[changed] = score[better]
            pieces[changed] = count[source[better], changed] + 1
            whole[lanes[size == char_size[lanes]]] = False
            piece = automaton.shorter[piece]
            more = piece > 0
            lanes, piece = lanes[more], piece[more]
        last_byte = (raw[at] & 0xC0 != 0x80) | (sizes[:m] == step)
        lanes = np.flatnonzero(whole & last_byte)
        if len(lanes):
            source = (step - char_size[lanes]) % ring
            score = best[source, lanes] + automaton.unknown_score
            better = score > top[lanes]
            changed = lanes[better]
            top[changed] = score[better]
            pieces[changed] = count[source[better], changed] + char_size[changed]
        best[slot, :m], count[slot, :m] = top, pieces
        longer = still[step] if step < len(still) else 0
        totals[longer:m] = pieces[longer:]
    out = np.zeros(len(starts), np.int64)
    out[order] = totals
    return out


def token_counts(documents: DataFrame, pieces: list[tuple[str, float]] | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row. A null or empty text has no tokens. ``pieces`` is
    a vocabulary of (piece, score); without it the vocabulary file in TOKENIZER_DIR is read."""
    built = build_automaton(pieces if pieces is not None else load_pieces())
    shared = documents.sparkSession.sparkContext.broadcast(tuple(built))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = PieceAutomaton(*shared.value)
        for batch in batches:
            for rows, raw, offsets in text_slices(batch, max_bytes=4 << 20):
                space = raw == 32
                cut = np.zeros(len(raw) + 1, bool)
                cut[1:-1] = space[1:] & ~space[:-1]
                cut[offsets] = True
                cuts = np.flatnonzero(cut)
                buffers = [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(raw))]
                words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
                ends = np.frombuffer(words.dictionary.buffers()[1], np.int64)[: len(words.dictionary) + 1]
                data = words.dictionary.buffers()[2]
                known = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
                per_word = count_pieces(automaton, known, ends[:-1], ends[1:])[words.indices.to_numpy()]
                total = np.append(0, np.cumsum(per_word))[np.searchsorted(cuts, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("n_bytes"), pa.array(np.diff(total))], ["doc_id", "n_bytes", "n_tokens"]
                )

    # The vocabulary writes a space as its mark and expects one before the first word.
    marked = F.when(F.length("text") > 0, F.concat(F.lit(" "), F.replace(F.col("text"), F.lit(SPACE_MARK), F.lit(" "))))
    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), marked.alias("text")
    ).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
