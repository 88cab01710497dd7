"""Bin packing within a single task, using bin completion (Korf, 2003).

Items of equal length are interchangeable, so the search operates on a histogram of lengths. Sets
of lengths and subset sums are stored as integer bitsets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

BinContents = tuple[int, ...]

_BEST_FITS_PER_DESCENT = 16


def best_fit_decreasing(counts: list[int]) -> list[BinContents]:
    """Pack items using the best-fit decreasing heuristic.

    ``counts[n]`` is the number of items of length n, and the last index is the bin capacity.
    """
    capacity = len(counts) - 1
    bins_by_residual: list[list[BinContents]] = [[] for _ in counts]
    residuals = 1 << capacity
    for length in range(capacity, 0, -1):
        for _ in range(counts[length]):
            feasible = residuals >> length
            residual, contents = length + (feasible & -feasible).bit_length() - 1, ()
            if residual < capacity:
                contents = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residuals ^= 1 << residual
            bins_by_residual[residual - length].append((*contents, length))
            residuals |= 1 << (residual - length)
    return [contents for bins in bins_by_residual for contents in bins]


def waste_lower_bound(counts: list[int]) -> int:
    """Return a lower bound on wasted capacity.

    This is the space left unused in bins holding an item longer than half the capacity, even if
    shorter items could be split.
    """
    capacity = len(counts) - 1
    waste = surplus = 0
    for residual in range(1, (capacity + 1) // 2):
        surplus += residual * (counts[residual] - counts[capacity - residual])
        if surplus < 0:
            waste, surplus = waste - surplus, 0
    return waste


def solve_bin_packing(counts: list[int], max_steps: int) -> list[BinContents]:
    """Return the best packing found, which is optimal if the search ends within ``max_steps``.

    The result is deterministic and never uses more bins than best-fit decreasing.
    """
    return _BinCompletionSearch(counts, max_steps).run()


@dataclass
class _SearchNode:
    """Search state for one bin, including the cumulative waste of the preceding bins."""

    fillings: Iterator[BinContents]
    waste: int
    sums: list[int]
    chosen: BinContents = ()


class _BinCompletionSearch:
    """Depth-first branch-and-bound search that completes one bin at a time."""

    def __init__(self, counts: list[int], max_steps: int) -> None:
        self.counts = list(counts)
        self.capacity = len(counts) - 1
        self.total = sum(length * count for length, count in enumerate(counts))
        self.lengths = sum(1 << length for length, count in enumerate(counts) if count)
        self.mirrored = sum(
            1 << bit for bit, count in enumerate(reversed(counts)) if count
        )
        self.steps_left = max_steps
        self.incumbent = best_fit_decreasing(counts)

    def allowed_waste(self) -> int:
        """Return the maximum waste of any packing that uses fewer bins than the incumbent."""
        return (len(self.incumbent) - 1) * self.capacity - self.total

    def run(self) -> list[BinContents]:
        min_waste = waste_lower_bound(self.counts)
        stride = next_best_fit = max(1, len(self.incumbent) // _BEST_FITS_PER_DESCENT)
        path = [self.open_bin(0, self.reachable_sums())]
        while path and self.steps_left > 0 and min_waste <= self.allowed_waste():
            node = path[-1]
            self.steps_left -= 1
            self.adjust(node.chosen, 1)
            node.chosen = next(node.fillings, ())
            if not node.chosen:
                path.pop()
                continue
            previous_lengths = self.lengths
            self.adjust(node.chosen, -1)
            waste = node.waste + self.capacity - sum(node.chosen)
            sums = node.sums
            if not self.lengths or len(path) >= next_best_fit:
                next_best_fit = len(path) + stride
                candidate = [step.chosen for step in path] + best_fit_decreasing(
                    self.counts
                )
                self.incumbent = min(self.incumbent, candidate, key=len)
            if self.lengths != previous_lengths:
                self.steps_left -= self.capacity // 32
                if (
                    not self.lengths
                    or waste + waste_lower_bound(self.counts) > self.allowed_waste()
                ):
                    continue
                sums = self.reachable_sums()
            path.append(self.open_bin(waste, sums))
        return self.incumbent

    def adjust(self, contents: BinContents, delta: int) -> None:
        for length in contents:
            self.counts[length] += delta
            if self.counts[length] == max(delta, 0):
                self.lengths ^= 1 << length
                self.mirrored ^= 1 << self.capacity - length

    def reachable_sums(self) -> list[int]:
        """Return, for each length, a bitset of the subset sums of items up to that length.

        Some sums become unreachable deeper in the search. Stale entries cost extra steps but never
        cause a solution to be missed.
        """
        capacity_mask = (2 << self.capacity) - 1
        reachable = 1
        sums = [1]
        for length in range(1, self.capacity // 2 + 1):
            for _ in range(min(self.counts[length], self.capacity // length)):
                previous = reachable
                reachable = (reachable | reachable << length) & capacity_mask
                if reachable == previous:
                    break
            sums.append(reachable)
        return sums

    def open_bin(self, waste: int, sums: list[int]) -> _SearchNode:
        return _SearchNode(self.undominated_fillings(waste, sums), waste, sums)

    def undominated_fillings(
        self, waste: int, sums: list[int]
    ) -> Iterator[BinContents]:
        """Yield undominated bins for the longest item, fullest first, within the waste bound."""
        longest = self.lengths.bit_length() - 1
        residual = self.capacity - longest
        targets = sums[min(residual, longest)] & ((2 << residual) - 1)
        while targets:
            target = targets.bit_length() - 1
            targets ^= 1 << target
            for contents in self.completions(longest, target, sums):
                if waste + residual - target > self.allowed_waste():
                    return
                if not self.dominated(contents, residual - target):
                    yield contents
            if self.counts[target] > (target == longest):
                return

    def completions(
        self, longest: int, target: int, sums: list[int]
    ) -> Iterator[BinContents]:
        """Yield every combination of the longest item with other items that sum to ``target``.

        Single items are tried first, then pairs of similar length. This saves short items for bins
        that nothing else can fill.
        """
        if not target or self.counts[target] > (target == longest):
            yield (longest, target) if target else (longest,)
        shorter = (
            self.lengths
            & self.mirrored >> self.capacity - target
            & (2 << target // 2) - 1
        )
        while shorter and self.steps_left > 0:
            self.steps_left -= 1
            length = shorter.bit_length() - 1
            shorter ^= 1 << length
            contents = (longest, target - length, length)
            if all(self.counts[item] >= contents.count(item) for item in contents):
                yield contents
        yield from (
            subset for subset in self.subsets(longest, target, sums) if len(subset) > 3
        )

    def subsets(
        self, longest: int, target: int, sums: list[int]
    ) -> Iterator[BinContents]:
        stack = [((longest,), target, self.lengths)]
        while stack and self.steps_left > 0:
            self.steps_left -= 1
            contents, remaining, candidates = stack.pop()
            candidates &= (2 << remaining) - 1
            if not remaining:
                yield contents
            elif candidates:
                length = candidates.bit_length() - 1
                reachable = sums[min(length, len(sums) - 1)]
                if not reachable >> remaining & 1:
                    continue
                stack.append((contents, remaining, candidates ^ 1 << length))
                if (
                    self.counts[length] > contents.count(length)
                    and reachable >> remaining - length & 1
                ):
                    stack.append(((*contents, length), remaining - length, candidates))

    def dominated(self, contents: BinContents, slack: int) -> bool:
        """Check whether swapping in an excluded item would give a dominating bin.

        The item must fit and replace either one shorter item or several whose total length does
        not exceed its own.
        """
        excluded = self.lengths
        for length in set(contents):
            if self.counts[length] == contents.count(length):
                excluded ^= 1 << length
        subset_sums, multi_item_sums = 1, 0
        for length in contents[1:]:
            multi_item_sums |= (subset_sums ^ 1) << length
            subset_sums |= subset_sums << length
        larger_lengths = subset_sums << 1 if slack else 0
        span = 1
        while span < slack:
            step = min(span, slack - span)
            larger_lengths = larger_lengths | larger_lengths << step
            span = span + step
        return bool(excluded & (multi_item_sums | larger_lengths))
