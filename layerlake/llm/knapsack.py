"""Fill a length budget with whole documents, using only a histogram of document lengths."""

import numpy as np

# Budget reserved for the exact solver: this value or twice the longest usable length, whichever is larger.
_MIN_EXACT_BUDGET = 1 << 14


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many documents of each positive length to select so that the total length is close to `budget`.

    Most of the budget is allocated proportionally, which preserves the length distribution. An exact
    solver handles the remainder, whose size does not grow with the budget. Selection is biased
    towards earlier lengths, so callers should pass them in random order.
    """
    reserved_budget = max(
        _MIN_EXACT_BUDGET, 2 * int(lengths[lengths <= 2 * budget].max(initial=0))
    )
    base_counts = _allocate_proportionally(
        lengths, counts, max(budget - reserved_budget, 0)
    )
    return base_counts + solve_bounded_knapsack(
        lengths, counts - base_counts, budget - int(lengths @ base_counts)
    )


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the counts whose total length is closest to `budget`, preferring the lower total on ties.

    Binary decomposition splits each count into bundles of 1, 2, 4, ... documents. Reachable totals
    are tracked in an integer bitset, and the first bundle to reach each is recorded for backtracking.
    """
    mask, reachable = (1 << 2 * budget + 1) - 1, 1
    bundles = []
    first_bundle = np.zeros(2 * budget + 1, np.int32)
    for index, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        remaining = min(count, 2 * budget // length)
        bundle_size = 1
        while remaining and not reachable >> budget & 1:
            bundle_size = min(bundle_size, remaining)
            if (
                newly_reachable := (reachable << bundle_size * length)
                & mask
                & ~reachable
            ):
                first_bundle[_get_set_bit_indices(newly_reachable)] = len(bundles)
                bundles.append((index, bundle_size))
                reachable |= newly_reachable
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
    totals = _get_set_bit_indices(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected_counts = np.zeros_like(counts)
    while total:
        index, bundle_size = bundles[first_bundle[total]]
        selected_counts[index] += bundle_size
        total -= bundle_size * lengths[index]
    return selected_counts


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of every count, carrying the rounding error over to the next length."""
    total_length = int(lengths @ counts)
    carry = 0
    selected_counts = []
    for length, count in zip(lengths.tolist(), counts.tolist()):
        carry += budget * length * count
        selected_counts.append(
            min(
                max(
                    (2 * carry + total_length * length) // (2 * total_length * length),
                    0,
                ),
                count,
            )
        )
        carry -= total_length * length * selected_counts[-1]
    return np.array(selected_counts, np.int64)


def _get_set_bit_indices(bitset: int) -> np.ndarray:
    packed_bytes = np.frombuffer(
        bitset.to_bytes(bitset.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed_bytes, bitorder="little"))
