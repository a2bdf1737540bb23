"""Suffix array construction with GSACA, based on Baier, "Linear-time suffix sorting" (2016).

Phase 1 groups suffixes by their longest Lyndon prefix. Groups are processed in descending order,
and each one extends the prefixes of its members' previous smaller suffixes. Phase 2 sorts each
group using the ranks of lower groups. No recursion or alphabet renaming is needed.

Consecutive groups with no adjacent members in the text are independent, so they are processed
together in one vectorized batch, called a *wave*.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfwork.llm.arrays import find_runs

_MIN_TRIAL_LENGTH = 256


class _Wave(NamedTuple):
    """A batch of finalized groups starting at slot ``low``, with ``members`` in text order.

    Members form chains of one repeated Lyndon prefix. For each chain, ``repeats`` holds the
    repeat count and ``after`` holds the next smaller suffix.
    """

    low: int
    members: np.ndarray
    repeats: np.ndarray
    after: np.ndarray


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``text``, which must have under 2**31 8- or 16-bit symbols."""
    groups = _SuffixGroups(text)
    waves = list(groups.finish_descending())

    ranks = np.zeros(groups.size, np.int32)
    for low, members, repeats, next_smaller in reversed(waves):
        indices = np.arange(len(members))
        repeats_left = repeats.cumsum().repeat(repeats) - 1 - indices
        keys = (groups.group[members] + repeats_left) * groups.size + ranks[
            next_smaller
        ].repeat(repeats)
        sorted_members = members[keys.argsort()]
        groups.order[low : low + len(members)] = sorted_members
        ranks[sorted_members] = low + indices
    return groups.order[1:]


class _SuffixGroups:
    """Suffixes sorted by group in ``order``. A group's id is the index of its first slot.

    The empty suffix is group 0 and acts as a sentinel at both ends of the text. ``previous`` and
    ``following`` form a doubly linked list of the suffixes in unprocessed groups. From a member of
    the highest group, traversing ``previous`` past that group reaches its previous smaller suffix.
    """

    def __init__(self, text: np.ndarray):
        self.size = len(text) + 1
        self.order = np.append(len(text), np.argsort(text, kind="stable")).astype(
            np.int32
        )
        indices = np.arange(self.size, dtype=np.int32)
        self.slot = np.empty_like(indices)
        self.slot[self.order] = indices
        self.previous = np.roll(indices, 1)
        self.following = np.roll(indices, -1)

        counts = np.bincount(text, minlength=256)
        ends = 1 + counts.cumsum()
        self.group = np.append((ends - counts).astype(np.int32)[text], np.int32(0))
        self.group_end = np.ones_like(indices)
        self.group_end[(ends - counts)[counts > 0]] = ends[counts > 0]

    def finish_descending(self) -> Iterator[_Wave]:
        top, trial_length = self.size, _MIN_TRIAL_LENGTH
        while top > 1:
            low = self._wave_start(top, trial_length)
            members = np.sort(self.order[low:top])
            groups = self.group[members]
            predecessors = self.previous[members]
            heads = (self.group[predecessors] != groups).nonzero()[0]
            tails = np.append(heads[1:], len(members)) - 1
            repeats = tails - heads + 1
            parents = predecessors[heads]
            next_smaller = self.following[members[tails]]
            self.following[parents], self.previous[next_smaller] = next_smaller, parents
            # A chain's repeat count never exceeds its group size, so this key sorts by both.
            self._split_off(parents, groups[heads] + repeats - 1)
            yield _Wave(low, members, repeats.astype(np.int32), next_smaller)
            top = low
            trial_length = max(_MIN_TRIAL_LENGTH, 2 * len(members))

    def _wave_start(self, top: int, trial_length: int) -> int:
        """Return the first slot of the highest groups, no two of which have adjacent members."""
        low = int(
            self.group_end[self.group[self.order[max(top - trial_length - 1, 0)]]]
        )
        if low >= top:
            return int(self.group[self.order[top - 1]])
        members = self.order[low:top]
        groups = self.group[members]
        prev_groups = self.group[self.previous[members]]
        highest_blocked_group = np.minimum(groups, prev_groups)[
            groups != prev_groups
        ].max()
        return max(low, int(self.group_end[highest_blocked_group]))

    def _split_off(self, parents: np.ndarray, extensions: np.ndarray) -> None:
        """Move parents to new groups at the end of their old groups, sorted by ``extensions``."""
        keys = self.group[parents].astype(np.int64) * self.size + extensions
        sort_order = keys.argsort()
        sort_order = sort_order[keys[sort_order] >= self.size]
        parents = parents[sort_order]
        keys = keys[sort_order]
        old_groups = keys // self.size
        run_starts, counts = find_runs(old_groups)
        old_groups = old_groups[run_starts]
        self.group_end[old_groups] -= counts
        split_points = self.group_end[old_groups]
        shifts = (split_points - run_starts).repeat(counts)
        target_slots = np.arange(len(parents)) + shifts

        source_slots = self.slot[parents]
        in_target_range = source_slots >= split_points.repeat(counts)
        needs_swap = np.ones(len(parents), bool)
        needs_swap[(source_slots - shifts)[in_target_range]] = False
        displaced = self.order[target_slots[needs_swap]]
        free_slots = source_slots[~in_target_range]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[target_slots], self.slot[parents] = parents, target_slots

        run_starts, counts = find_runs(keys)
        new_groups = target_slots[run_starts]
        self.group[parents] = new_groups.repeat(counts)
        self.group_end[new_groups] = new_groups + counts
