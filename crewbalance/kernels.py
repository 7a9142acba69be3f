"""Iterative algorithms that cannot be written as column expressions. Each runs in a task, on a bounded group.

The module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

from __future__ import annotations

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def clip_cohort(value_counts: pa.Table, sigmas: float) -> pa.Table:
    """Sigma-clip one cohort's value counts and return the range retained by each pass and the final statistics."""
    values = value_counts["hundredths"].to_numpy()
    counts = value_counts["ties"].to_numpy()
    ranges = []
    while True:
        exact_values = values.astype(object)
        size, total, sum_squares = (
            int(counts.sum()),
            (exact_values * counts).sum(),
            (exact_values * exact_values * counts).sum(),
        )
        variance = (
            (size * sum_squares - total * total) / (size * (size - 1))
            if size > 1
            else 0.0
        )
        mean, stddev = (
            round(x * 100) / 100
            for x in (total / (100 * max(size, 1)), math.sqrt(variance) / 100)
        )
        is_inlier = np.abs(values / 100 - mean) <= sigmas * stddev
        if is_inlier.all():
            break
        values = values[is_inlier]
        counts = counts[is_inlier]
        ranges.append([values.min(), values.max()] if len(values) else [1, 0])
    result = {
        "cohort": value_counts["cohort"][:1],
        "ranges": pa.array([ranges], pa.list_(pa.list_(pa.int64()))),
    }
    return pa.table(
        {**result, "final_heads": [size], "final_average": [mean], "final_sd": [stddev]}
    )


def find_local_roots(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to its connected component's lowest-priority node, per chunk of about `max_edges` edges."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= max_edges:
            yield _find_roots(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _find_roots(pa.Table.from_batches(buffer))


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    priorities = np.concatenate(
        [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
    )
    nodes, first_index, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    order = np.argsort(priorities[first_index], kind="stable")
    nodes = nodes[order]
    priorities = priorities[first_index][order]
    a, b = np.split(np.argsort(order)[inverse], 2)

    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pa.record_batch(
        {"node": nodes, "leader": nodes[parent], "priority": priorities[parent]}
    )


def balance_pool(rows: pa.Table, limit: int, min_rest: int) -> pa.Table:
    """Greedily reassign duties within a peer pool until no move brings anyone closer to the tolerance band.

    The input has one row per person, with their `gap`, and one per duty, with its `worth` in the same
    unit. The band is [-limit, limit], and the people closest to it are processed first.
    Reassigned duties include `ends`, `worth`, `legs` and `month` to avoid a downstream lookup.
    """
    pool = _Pool(rows, min_rest)
    improved = True
    while improved:
        improved = False
        for person in np.argsort(np.abs(pool.gap), kind="stable"):
            while abs(pool.gap[person]) > limit and (
                move := pool.best_move(person, limit)
            ):
                pool.move(*move)
                improved = True
    return pool.moves()


class _Pool:
    """Duty assignments for one pool. A duty is reassigned at most once, subject to the recipient's minimum rest."""

    def __init__(self, rows: pa.Table, min_rest: int) -> None:
        rows = rows.sort_by(
            [("is_duty", "ascending"), ("holder", "ascending"), ("starts", "ascending")]
        )
        num_people = rows.num_rows - int(rows["is_duty"].to_numpy().sum())
        people = rows[:num_people]
        duties = rows[num_people:]
        self.min_rest = min_rest
        self.ids, self.gap = (
            people[name].to_numpy().copy() for name in ("holder", "gap")
        )
        self.starts, self.ends, self.worth, self.movable = (
            duties[name].to_numpy().copy()
            for name in ("starts", "ends", "worth", "movable")
        )
        self.details = duties.select(["starts", "ends", "worth", "legs", "month"])
        self.giver = np.searchsorted(self.ids, duties["holder"].to_numpy())
        self.owner = self.giver.copy()
        # Duty-by-person matrix: how many of the person's assigned duties conflict with the duty.
        self.blockers = np.stack(
            [self._clashes(self.owner == person) for person in range(num_people)],
            axis=1,
        )

    def best_move(self, person: int, limit: int) -> tuple[int, int] | None:
        """Return the (duty, recipient) pair that most reduces the sum of squared gaps, or None.

        A move qualifies only if it brings someone closer to the band and leaves no one further from it.
        """
        duties, recipients = self._possible_moves(person)
        gaps_before = np.stack(
            [self.gap[self.owner[duties]], self.gap[recipients]]
        ).astype(float)
        gaps_after = gaps_before + np.stack([-self.worth[duties], self.worth[duties]])
        gains = np.maximum(np.abs(gaps_before), limit) - np.maximum(
            np.abs(gaps_after), limit
        )
        candidates = np.flatnonzero((gains >= 0).all(axis=0) & gains.any(axis=0))
        if not len(candidates):
            return None
        best = candidates[
            np.argmax((gaps_before**2 - gaps_after**2).sum(axis=0)[candidates])
        ]
        return duties[best], recipients[best]

    def move(self, duty: int, recipient: int) -> None:
        parties = [self.owner[duty], recipient]
        self.gap[parties] += [-self.worth[duty], self.worth[duty]]
        self.blockers[:, parties] += np.outer(self._clashes(np.array([duty])), [-1, 1])
        self.owner[duty], self.movable[duty] = recipient, False

    def moves(self) -> pa.Table:
        is_moved = self.owner != self.giver
        ids = pa.array(self.ids, pa.string())
        donor_ids, recipient_ids = (
            ids.take(owners[is_moved]) for owners in (self.giver, self.owner)
        )
        return (
            self.details.filter(pa.array(is_moved))
            .append_column("giver", donor_ids)
            .append_column("holder", recipient_ids)
        )

    def _possible_moves(self, person: int) -> tuple[np.ndarray, np.ndarray]:
        if self.gap[person] > 0:
            own_duties = np.flatnonzero(self.movable & (self.owner == person))
            indices, recipients = np.nonzero(self.blockers[own_duties] == 0)
            return own_duties[indices], recipients
        duties = np.flatnonzero(self.movable & (self.blockers[:, person] == 0))
        return duties, np.full(len(duties), person)

    def _clashes(self, duties: np.ndarray) -> np.ndarray:
        starts_too_soon = self.starts[:, None] < self.ends[duties] + self.min_rest
        ends_too_late = self.starts[duties] < self.ends[:, None] + self.min_rest
        return (starts_too_soon & ends_too_late).sum(axis=1)


def collect_offers(rows: pa.Table, limit: int, min_rest: int) -> pa.Table:
    """Greedily match each person flagged as `guest` to the unmatched peer with the best duty transfer offer.

    The input is one matching group: a row per person and month, with `peers` and `gap`, and a row per duty.
    """
    crew_months = defaultdict(dict)
    duties = defaultdict(list)
    guests = {}
    for row in rows.sort_by(
        [("crew_id", "ascending"), ("starts", "ascending")]
    ).to_pylist():
        if row["giver"] is not None:
            worth_by_period = sum(
                (Counter({share["period"]: share["worth"]}) for share in row["shares"]),
                Counter(),
            )
            duties[row["crew_id"]].append({**row, "worth": worth_by_period})
            continue
        crew_months[row["crew_id"]][row["month"]] = row
        if row["guest"]:
            guests[row["crew_id"]] = row["period"]

    offers, unmatched = [], list(crew_months)
    for guest, period in guests.items():
        if guest in unmatched:
            hosts = (host for host in unmatched if host != guest)
            candidates = (
                _plan_exchange(
                    guest, host, period, crew_months, duties, limit, min_rest
                )
                for host in hosts
            )
            best = max(
                candidates,
                key=lambda offer: (offer["relief"], -len(offer["moves"])),
                default=None,
            )
            if best and best["relief"]:
                offers.append(best)
                unmatched = [
                    person
                    for person in unmatched
                    if person not in (guest, best["host"])
                ]
    move_type = pa.struct(
        {"giver": pa.string(), "starts": pa.int64(), "holder": pa.string()}
    )
    columns = {
        "relief": pa.int64(),
        "guest": pa.string(),
        "host": pa.string(),
        "moves": pa.list_(move_type),
    }
    return pa.Table.from_pylist(offers, pa.schema(columns))


def _plan_exchange(
    guest: str,
    host: str,
    period: object,
    crew_months: dict,
    duties: dict,
    limit: int,
    min_rest: int,
) -> dict:
    """Plan one-way duty transfers between two people for a month, largest gain first, until no gain remains."""
    donor, recipient = (
        (guest, host) if crew_months[guest][period]["gap"] > 0 else (host, guest)
    )
    peer_months = {
        month
        for month, row in crew_months[donor].items()
        if row["peers"] == crew_months[recipient].get(month, {}).get("peers")
    }
    gaps = {
        (sign, month): crew_months[person][month]["gap"]
        for sign, person in ((-1, donor), (1, recipient))
        for month in peer_months
    }
    candidates = [
        duty
        for duty in duties[donor]
        if period in duty["worth"]
        and all(share["period"] in peer_months for share in duty["shares"])
        and all(
            max(duty["starts"] - other["ends"], other["starts"] - duty["ends"])
            >= min_rest
            for other in duties[recipient]
        )
    ]

    def compute_new_gaps(duty: dict) -> dict:
        return {
            (sign, month): gaps[sign, month] + sign * worth
            for month, worth in duty["worth"].items()
            for sign in (-1, 1)
        }

    def compute_gain(duty: dict) -> int:
        gains = [
            max(abs(gaps[key]), limit) - max(abs(gap), limit)
            for key, gap in compute_new_gaps(duty).items()
        ]
        return sum(gains) if min(gains) >= 0 else 0

    offer = {"relief": 0, "guest": guest, "host": host, "moves": []}
    while candidates and compute_gain(best := max(candidates, key=compute_gain)):
        offer["relief"] += compute_gain(best)
        offer["moves"].append(
            {"giver": best["giver"], "starts": best["starts"], "holder": recipient}
        )
        gaps |= compute_new_gaps(best)
        candidates.remove(best)
    return offer
