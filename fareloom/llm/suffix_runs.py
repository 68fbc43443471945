"""Front coding for sorted runs of byte strings, and a k-way merge using an LCP-aware loser tree.

Front coding stores each string as the length of its longest common prefix (LCP) with the previous string, plus the
remaining bytes. The loser tree of Bingmann, Eberle and Sanders (2017) operates directly on this form: of two candidates,
the one with the longer LCP with the last output sorts first. Bytes are compared only on a tie, starting after the LCP.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

FrontCodedRun = Iterable[tuple[int, bytes]]
_EXHAUSTED = -1


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    min_length = min(len(first), len(second))
    return (
        min_length
        - (
            (
                int.from_bytes(first[:min_length]) ^ int.from_bytes(second[:min_length])
            ).bit_length()
            + 7
        )
        // 8
    )


def front_code(sorted_strings: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    previous = b""
    for string in sorted_strings:
        lcp = common_prefix_length(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge_runs(runs: Sequence[FrontCodedRun]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs into one front-coded run, yielding (source run index, LCP, remainder) for each string.

    Strings are never reconstructed. Each run's head is stored as its LCP with the string it last lost to, plus the
    remaining bytes, so known common prefixes are discarded and never compared again.
    """
    if not runs:
        return
    n_runs = len(runs)
    iterators = [iter(run) for run in runs]
    lcps, remainders = map(
        list, zip(*(next(iterator, (_EXHAUSTED, b"")) for iterator in iterators))
    )

    def break_tie(first: int, second: int) -> tuple[int, int]:
        """Return (winner, loser) for two heads with equal LCPs, and re-encode the loser relative to the winner."""
        if lcps[first] == _EXHAUSTED:
            return first, second
        first_remainder = remainders[first]
        second_remainder = remainders[second]
        extra_lcp = (
            common_prefix_length(first_remainder, second_remainder)
            if first_remainder[:1] == second_remainder[:1]
            else 0
        )
        if (
            first_remainder[extra_lcp : extra_lcp + 1]
            > second_remainder[extra_lcp : extra_lcp + 1]
        ):
            first, second, second_remainder = second, first, first_remainder
        lcps[second] += extra_lcp
        remainders[second] = second_remainder[extra_lcp:]
        return first, second

    # Node i has children 2i and 2i + 1; run r is leaf n_runs + r.
    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        if lcps[left] == lcps[right]:
            winners[node], losers[node] = break_tie(left, right)
        else:
            winners[node], losers[node] = (
                (left, right) if lcps[left] > lcps[right] else (right, left)
            )

    winner = winners[1]
    while lcps[winner] != _EXHAUSTED:
        yield winner, lcps[winner], remainders[winner]
        lcps[winner], remainders[winner] = next(iterators[winner], (_EXHAUSTED, b""))
        node = (n_runs + winner) >> 1
        while node:
            stored_loser = losers[node]
            if lcps[stored_loser] > lcps[winner]:
                winner, losers[node] = stored_loser, winner
            elif lcps[stored_loser] == lcps[winner]:
                winner, losers[node] = break_tie(winner, stored_loser)
            node >>= 1
