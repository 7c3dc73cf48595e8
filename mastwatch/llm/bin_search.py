"""Bin packing by best-fit decreasing, refined by local search. A bin is a list of item sizes."""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

Bin = list[int]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_spaces = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(free_spaces, size)
        if position == len(free_spaces):
            free_space, target = capacity, []
            bins.append(target)
        else:
            free_space = free_spaces[position]
            target = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[position]
        target.append(size)
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(target)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins while the sum of squared loads increases.

    An exchange is a single-item move, a one-for-one swap or a two-for-one swap. Squaring rewards
    shifting load from emptier bins to fuller ones, which consolidates free space until a bin is
    empty. The search stops when no exchange helps or the total free space is less than one bin.
    """
    min_bins = -(-sum(map(sum, bins)) // capacity)
    bins = [list(items) for items in bins]
    while len(bins) > min_bins and _run_exchange_pass(
        [b for b in bins if sum(b) < capacity], capacity
    ):
        bins = [items for items in bins if items]
    return bins


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin through exchanges with the others, and return whether any item moved.

    The emptiest bins go first: they are the hardest to fill, so they get the most candidates.
    """
    exchange_index = _ExchangeIndex(bins)
    moved = False
    for target_id in sorted(range(len(bins)), key=lambda i: sum(bins[i])):
        exchange_index.withdraw(target_id)
        target = bins[target_id]
        while target and (exchange := exchange_index.best_trade(target, capacity)):
            outgoing, source_id, incoming = exchange
            exchange_index.withdraw(source_id)
            _move_items(incoming, bins[source_id], target)
            _move_items(outgoing, target, bins[source_id])
            exchange_index.offer(source_id)
            moved = True
        exchange_index.offer(target_id)
    return moved


def _move_items(items: tuple[int, ...], source: Bin, target: Bin) -> None:
    for size in items:
        source.remove(size)
        target.append(size)


def _item_combinations(items: Bin) -> Iterator[tuple[int, ...]]:
    """Yield each distinct combination of one or two items."""
    counts = Counter(items)
    yield from ((size,) for size in counts)
    yield from ((size, size) for size, count in counts.items() if count > 1)
    yield from combinations(counts, 2)


class _ExchangeIndex:
    """Index of the item combinations available for exchange, keyed by item count and total size."""

    def __init__(self, bins: list[Bin]) -> None:
        self._bins, self._fills = bins, {}
        self._offers = defaultdict(dict)
        self._totals = {1: 0, 2: 0}
        for bin_id in range(len(bins)):
            self.offer(bin_id)

    def offer(self, bin_id: int) -> None:
        self._fills[bin_id] = sum(self._bins[bin_id])
        for items in _item_combinations(self._bins[bin_id]):
            self._offers[len(items), sum(items)][bin_id] = items
            self._totals[len(items)] |= 1 << sum(items)

    def withdraw(self, bin_id: int) -> None:
        for items in _item_combinations(self._bins[bin_id]):
            candidates = self._offers[len(items), sum(items)]
            candidates.pop(bin_id, None)
            if not candidates:
                self._totals[len(items)] &= ~(1 << sum(items))

    def best_trade(self, target: Bin, capacity: int) -> tuple[tuple, int, tuple] | None:
        """Find the exchange that fills ``target`` most while increasing the sum of squared loads.

        Returns (outgoing items, source bin id, incoming items), or None if no exchange qualifies.
        """
        load = sum(target)
        best_exchange = None
        best_gain = 0
        capacity_mask = (2 << (capacity - load)) - 1
        for outgoing in ((), *_item_combinations(target)):
            for count in (1, 2) if len(outgoing) == 1 else (1,):
                # Bit g is set if an indexed combination is larger than the outgoing one by g.
                gain_mask = (self._totals[count] >> sum(outgoing)) & capacity_mask
                while (gain := gain_mask.bit_length() - 1) > best_gain:
                    candidates = self._offers[count, sum(outgoing) + gain]
                    source_id = min(candidates, key=self._fills.__getitem__)
                    if self._fills[source_id] < load + gain:
                        best_exchange = (outgoing, source_id, candidates[source_id])
                        best_gain = gain
                    gain_mask ^= 1 << gain
        return best_exchange
