"""Sorted runs of byte strings, front-coded, and their merge.

In a sorted run most strings begin like the one before. A front-coded run stores for each string how
many bytes it shares with its predecessor, and only the rest. The merge uses those lengths: of two
candidates the one that shares more with the string last put out comes first, and bytes known to be
equal are never compared again.
"""

from collections.abc import Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are known to be equal."""
    end, step = min(len(a), len(b)), 16
    while known < end:
        if a[known : known + step] == b[known : known + step]:
            known = min(end, known + step)
            step *= 2
        elif step == 1:
            break
        else:
            step = max(1, step // 4)
    return known


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """(shared lengths, rest lengths, rests) of sorted strings, as bytes."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(strings, strings[1:]))][: len(strings)]
    rests = [s[n:] for s, n in zip(strings, shared, strict=True)]
    return np.array(shared, "<i4").tobytes(), np.array([len(r) for r in rests], "<i4").tobytes(), b"".join(rests)


def decode_run(shared: bytes, sizes: bytes, rests: bytes, counts: bytes) -> Iterator[tuple[int, bytes, int]]:
    """(length shared with the string before, string, count) in order."""
    at, last = 0, b""
    for n, size, count in zip(*(np.frombuffer(x, "<i4").tolist() for x in (shared, sizes, counts)), strict=True):
        last = last[:n] + rests[at : at + size]
        at += size
        yield n, last, count


def merge_runs(runs: list[Iterator[tuple[int, bytes, int]]]) -> Iterator[tuple[bytes, int]]:
    """Distinct strings of all runs in order, with the sum of their counts.

    A loser tree holds the runs' next strings. Every string that lost against the last winner knows
    how many bytes it shares with it, so a new game compares those lengths first.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [None] * width
    shared, counts = [0] * width, [0] * width

    def advance(run: int) -> None:
        item = next(runs[run], None) if run < len(runs) else None
        shared[run], heads[run], counts[run] = item or (-1, None, 0)  # an empty run loses every game

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared length then refers to the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if heads[a] is None or heads[b] is None:
            return a, b
        n = common_prefix(heads[a], heads[b], shared[a])
        winner, loser = (a, b) if heads[a][n : n + 1] <= heads[b][n : n + 1] else (b, a)
        shared[loser] = n
        return winner, loser

    losers = [0] * width
    for run in range(width):
        advance(run)
    level = list(range(width))
    while len(level) > 1:
        games = [play(a, b) for a, b in zip(level[::2], level[1::2], strict=True)]
        for i, (_, loser) in enumerate(games):
            losers[len(games) + i] = loser
        level = [winner for winner, _ in games]
    winner, last, total = level[0], None, 0
    while heads[winner] is not None:
        head = heads[winner]
        if last is not None and shared[winner] == len(head) == len(last):
            total += counts[winner]
        else:
            if last is not None:
                yield last, total
            last, total = head, counts[winner]
        advance(winner)
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    if last is not None:
        yield last, total
