"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterator, Sequence


def merge_sorted_runs[T](runs: Sequence[Iterator[T]]) -> Iterator[T]:
    """Merge sorted runs into one sorted stream, breaking ties in favour of the earlier run.

    Each internal node stores the loser of its comparison. After the winner is yielded, the next
    item from its run is compared only along the path to the root: one comparison per level.
    Runs are read lazily: once at the start, then only after their previous item has been yielded.
    """
    num_runs = len(runs)
    if not num_runs:
        return

    def read_next_entry(run_idx: int) -> tuple:
        """Return ``(exhausted, item, run_idx)`` for the next item, so exhausted runs sort last."""
        for item in runs[run_idx]:
            return False, item, run_idx
        return True, None, run_idx

    winners = [None] * num_runs + [
        read_next_entry(run_idx) for run_idx in range(num_runs)
    ]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1]
    while not winner[0]:
        _, item, run_idx = winner
        yield item
        winner = read_next_entry(run_idx)
        node = (num_runs + run_idx) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
