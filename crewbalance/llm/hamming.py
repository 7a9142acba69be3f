"""Hamming distance search over 64-bit codes, based on the generalised pigeonhole principle.

Split the bits into m partitions, and assign partition i a threshold t[i] >= -1 so that the sum of t[i] + 1
exceeds the maximum distance. Two codes within that distance then differ in at most t[i] bits of some
partition i (Qin et al., 2018). Thresholds are chosen per code to minimise the estimated search cost.

Each partition's routing bits map codes to a cell. A code is indexed in its own cell and probes every cell
within its threshold, looking up the signatures that lie within the remaining threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from crewbalance.llm.arrays import expand_ranges, run_starts
from crewbalance.operators.joins import join_summary

BITS = 64
_HISTOGRAM_BITS = 11
_INDEX_ROW_MARKER = -1
_SLICE_ROWS = 1 << 20
_MAX_BATCH_WORK = 1 << 19
# Cost of shuffling one probe and of verifying one candidate, relative to one signature lookup.
_ROUTE_COST, _CANDIDATE_COST = 10, 2


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, of which the last `routing` determine the cell."""

    bits: tuple[int, ...]
    routing: int

    @property
    def cell_bits(self) -> tuple[int, ...]:
        return self.bits[len(self.bits) - self.routing :]

    @property
    def signature_bits(self) -> tuple[int, ...]:
        return self.bits[: len(self.bits) - self.routing]

    @property
    def fields(self) -> list[tuple[int, ...]]:
        """The partition's bits, split into chunks small enough for an exact histogram."""
        return [
            self.bits[start : start + _HISTOGRAM_BITS]
            for start in range(0, len(self.bits), _HISTOGRAM_BITS)
        ]

    def probe_cost(self, threshold: int) -> int:
        return _hamming_ball_size(
            len(self.bits), threshold
        ) + _ROUTE_COST * _hamming_ball_size(self.routing, threshold)


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions and, for each field value, the fraction of codes at each Hamming distance from it."""

    distance: int
    size: int
    partitions: list[BitPartition]
    shares: dict[tuple[int, ...], np.ndarray]

    def candidates(self, codes: np.ndarray, partition: BitPartition) -> np.ndarray:
        """Estimate the candidate count per code and threshold, assuming the partition's fields are independent."""
        joint = np.zeros((len(codes), self.distance + 1))
        joint[:, 0] = self.size
        for field in partition.fields:
            probs = self.shares[field][_field_values(codes, field)]
            joint = np.stack(
                [
                    (joint[:, : d + 1] * probs[:, d::-1]).sum(axis=1)
                    for d in range(joint.shape[1])
                ],
                1,
            )
        return joint.cumsum(axis=1)

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        probe_costs = (
            [partition.probe_cost(t) for t in range(self.distance + 1)]
            for partition in self.partitions
        )
        candidate_counts = (
            self.candidates(codes, partition) for partition in self.partitions
        )
        return allocate_thresholds(
            [
                _CANDIDATE_COST * n + cost
                for n, cost in zip(candidate_counts, probe_costs)
            ]
        )


def find_hamming_edges(
    codes: DataFrame, max_distance: int, max_cell_rows: int | None = None
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as the graph of code pairs within `max_distance` bits.

    `codes` must have distinct longs in `code`, and is scanned several times. Each task returns a spanning forest
    of its verified pairs rather than all pairs. To handle skew, a cell with more than `max_cell_rows` codes (by
    default four times the mean, capped at a million) is salted, and every probe slice is paired with every index slice.
    """
    codes = codes.select("code")
    plan = plan_search(codes, max_distance)
    index_limit = max_cell_rows or min(
        max(1024, 4 * plan.size >> plan.partitions[0].routing), _SLICE_ROWS
    )
    probe_limit = min(index_limit * (1 + plan.partitions[0].routing), _SLICE_ROWS)
    routed = codes.mapInArrow(
        lambda batches: _route_to_cells(batches, plan),
        "part int, cell long, code long, spare int",
    )
    is_index = col("spare") == _INDEX_ROW_MARKER
    skewed_cells = (
        routed.groupBy("part", "cell")
        .agg(
            ceil(count_if(is_index) / index_limit).alias("files"),
            ceil(count_if(~is_index) / probe_limit).alias("probes"),
        )
        .filter("files > 1 OR probes > 1")
    )
    salted = join_summary(routed, skewed_cells, ["part", "cell"])
    for side, is_on_side in (("files", is_index), ("probes", ~is_index)):
        num_slices = greatest(side, lit(1))
        salts = when(is_on_side, array(pmod(xxhash64("code"), num_slices))).otherwise(
            sequence(lit(0), num_slices - 1)
        )
        salted = salted.withColumn(side, explode(salts))
    cells = salted.groupBy("part", "cell", "files", "probes")
    return cells.applyInArrow(lambda cell: _search_cell(cell, plan), "a long, b long")


def plan_search(codes: DataFrame, max_distance: int) -> SearchPlan:
    """Choose partitions from the bit correlations across all codes, and compute histograms of their fields."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be between 0 and {BITS - 1}")
    totals = _sum_count_vectors(codes, _count_bit_pairs, 1 + BITS * BITS)
    num_codes = int(totals[0])
    cooccurrence = totals[1:].reshape(BITS, BITS) / max(totals[0], 1)
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance) / np.outer(stddev, stddev)

    def build_partitions(num_partitions: int) -> list[BitPartition]:
        num_routing_bits = min(
            max(num_codes.bit_length() // 2 - 1, 0), BITS // num_partitions
        )
        return [
            BitPartition(bits, num_routing_bits)
            for bits in group_correlated_bits(correlation, num_partitions)
        ]

    partitions = min(
        map(build_partitions, range(1, max_distance + 2)),
        key=lambda parts: _estimate_uniform_cost(parts, max_distance, num_codes),
    )
    fields = [field for partition in partitions for field in partition.fields]
    num_bins = 1 << _HISTOGRAM_BITS

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_field_values(values, field), minlength=num_bins)
                for field in fields
            ]
        )

    frequencies = _sum_count_vectors(
        codes, compute_histograms, len(fields) * num_bins
    ).reshape(len(fields), num_bins) / max(num_codes, 1)
    shares = {
        field: _shares_by_distance(freq, len(field), max_distance)
        for field, freq in zip(fields, frequencies)
    }
    return SearchPlan(max_distance, num_codes, partitions, shares)


def group_correlated_bits(
    correlation: np.ndarray, num_groups: int
) -> list[tuple[int, ...]]:
    """Greedily cluster bits by correlation into balanced groups, seeding each with the most correlated unassigned bit."""
    affinity = correlation - np.diag(correlation.diagonal())
    unassigned = list(range(len(affinity)))
    groups = []
    for remaining in range(num_groups, 0, -1):
        group_size = len(unassigned) // remaining
        group = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < group_size:
            group.append(
                unassigned.pop(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost thresholds for each code, one per partition, using dynamic programming.

    `costs[i][code, t]` is the cost of threshold t in partition i, for t from 0 to the maximum distance; -1
    costs nothing. Each threshold uses t + 1 units of a budget of distance + 1, which must be fully allocated.
    """
    num_codes, budget = costs[0].shape
    min_cost = np.full((num_codes, budget + 1), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for cost in costs:
        cost_by_units = np.column_stack([np.zeros(num_codes), cost])
        options = [
            min_cost[:, units::-1] + cost_by_units[:, : units + 1]
            for units in range(budget + 1)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_cost = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(num_codes, budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_codes), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack(allocations[::-1]) - 1


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], plan: SearchPlan
) -> Iterator[pa.RecordBatch]:
    """Yield each code's index row and probe rows per bit partition. A probe's `spare` is its remaining threshold."""
    for batch in batches:
        codes = batch["code"].to_numpy()
        thresholds = plan.thresholds(codes)
        for partition_id, partition in enumerate(plan.partitions):
            index_cells = codes & _mask(partition.cell_bits)
            yield _cell_rows(
                partition_id, index_cells, codes, np.full(len(codes), _INDEX_ROW_MARKER)
            )
            for flip_mask in _flip_masks(
                partition.cell_bits, thresholds[:, partition_id].max(initial=-1)
            ):
                radii = thresholds[:, partition_id] - _popcount(flip_mask)
                should_probe = radii >= 0
                yield _cell_rows(
                    partition_id,
                    index_cells[should_probe] ^ flip_mask,
                    codes[should_probe],
                    radii[should_probe],
                )


def _cell_rows(
    partition_id: int, cells: np.ndarray, codes: np.ndarray, radii: np.ndarray
) -> pa.RecordBatch:
    partition_ids = np.full(len(codes), partition_id, np.int32)
    return pa.record_batch(
        {
            "part": partition_ids,
            "cell": cells,
            "code": codes,
            "spare": radii.astype(np.int32),
        }
    )


def _search_cell(cell: pa.Table, plan: SearchPlan) -> pa.Table:
    """Find and verify candidates in one cell, and link each matched code to the smallest code in its component."""
    bits = plan.partitions[cell["part"][0].as_py()].signature_bits
    codes, node_ids = np.unique(cell["code"].to_numpy(), return_inverse=True)
    radii = cell["spare"].to_numpy()
    signatures = codes & _mask(bits)
    index_nodes = node_ids[radii == _INDEX_ROW_MARKER]
    index_nodes = index_nodes[np.argsort(signatures[index_nodes])]
    index = signatures[index_nodes]
    roots = np.arange(len(codes))
    for radius in np.unique(radii[radii != _INDEX_ROW_MARKER]):
        flip_masks = _flip_masks(bits, radius)
        probe_nodes = node_ids[radii == radius]
        for probe_batch in np.array_split(
            probe_nodes, 1 + len(probe_nodes) * len(flip_masks) // _MAX_BATCH_WORK
        ):
            for query_pos, index_pos in _iter_matches(
                index, (signatures[probe_batch, None] ^ flip_masks).ravel()
            ):
                a = probe_batch[query_pos // len(flip_masks)]
                b = index_nodes[index_pos]
                is_match = _popcount(codes[a] ^ codes[b]) <= plan.distance
                roots = _merge(roots, a[is_match], b[is_match])
    is_non_root = codes != codes[roots]
    return pa.table({"a": codes[is_non_root], "b": codes[roots[is_non_root]]})


def _iter_matches(
    index: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions of matching values in `queries` and the sorted `index`, in batches of bounded size."""
    starts = np.searchsorted(index, queries)
    match_counts = np.searchsorted(index, queries, side="right") - starts
    hits = np.flatnonzero(match_counts)
    for batch in np.split(
        hits, run_starts(np.cumsum(match_counts[hits]) // _MAX_BATCH_WORK)[1:]
    ):
        batch_pos, index_pos = expand_ranges(starts[batch], match_counts[batch])
        yield batch[batch_pos], index_pos


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _sum_count_vectors(
    codes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], length: int
) -> np.ndarray:
    """Sum the count vectors from `count_fn` over all codes. Only the total is collected to the driver."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["code"].to_numpy()) for batch in batches),
            np.zeros(length, np.int64),
        )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "amount": counts[counts != 0]}
        )

    sums = (
        codes.mapInArrow(compute_partial_sums, "place long, amount long")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    totals = np.zeros(length, np.int64)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def _count_bit_pairs(codes: np.ndarray) -> np.ndarray:
    """Return the number of codes, followed by the flattened co-occurrence matrix of their set bits."""
    bits = (codes[:, None] >> np.arange(BITS) & 1).astype(float)
    return np.append(len(codes), bits.T @ bits).astype(np.int64)


def _shares_by_distance(
    frequencies: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    flip_masks = _flip_masks(range(width), max_distance)
    masks_by_distance = (
        flip_masks[_popcount(flip_masks) == d] for d in range(max_distance + 1)
    )
    return np.column_stack(
        [
            frequencies[values[:, None] ^ masks].sum(axis=1)
            for masks in masks_by_distance
        ]
    ).astype(np.float32)


def _estimate_uniform_cost(
    partitions: list[BitPartition], max_distance: int, num_codes: int
) -> float:
    """Estimate the search cost per code, assuming uniformly distributed codes and evenly allocated thresholds."""
    thresholds = (
        (max_distance + 1 + i) // len(partitions) - 1 for i in range(len(partitions))
    )
    return sum(
        part.probe_cost(t)
        + _CANDIDATE_COST
        * num_codes
        * _hamming_ball_size(len(part.bits), t)
        / 2 ** len(part.bits)
        for part, t in zip(partitions, thresholds)
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _flip_masks(bits: Sequence[int], max_flips: int) -> np.ndarray:
    return np.array(
        [
            _mask(subset)
            for k in range(max_flips + 1)
            for subset in combinations(bits, k)
        ],
        np.int64,
    )


def _mask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _field_values(codes: np.ndarray, field: Sequence[int]) -> np.ndarray:
    return sum((codes >> bit & 1) << i for i, bit in enumerate(field))
