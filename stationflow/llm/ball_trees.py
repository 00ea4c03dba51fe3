"""Metric trees over points, and the assignment of all their points to the nearest of a few entries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Balls of at most so many points are not divided further.
LEAF = 192


@dataclass
class BallTree:
    """Nested balls over ``points``, which stand in an order that keeps each ball's points together.

    ``order`` gives each point's place in the input. Ball ``i`` holds the
    points from ``first[i]`` up to ``last[i]``, their ``sums`` and a
    ``radius`` around their mean. ``above`` names the ball it lies in; balls
    stand before those within them, and the first one holds all points.
    ``is_leaf`` marks those without balls inside.
    """

    points: np.ndarray
    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    above: np.ndarray
    is_leaf: np.ndarray
    sums: np.ndarray
    radius: np.ndarray


def _anchors(points: np.ndarray, wanted: int) -> np.ndarray:
    """The anchor that owns each point: each new anchor is the point farthest from its own, and takes what lies nearer to it."""
    centres = [points[0]]
    owner = np.zeros(len(points), np.int64)
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(centres) < wanted:
        farthest = int(distance.argmax())
        if distance[farthest] == 0:
            break
        new = points[farthest]
        gaps = np.sqrt(((np.array(centres) - new) ** 2).sum(axis=1))
        # Only a point farther from its anchor than half the gap can be nearer to the new one.
        near = np.flatnonzero(2 * distance >= gaps[owner])
        found = np.sqrt(((points[near] - new) ** 2).sum(axis=1))
        nearer = found < distance[near]
        owner[near[nearer]] = len(centres)
        distance[near[nearer]] = found[nearer]
        centres.append(new)
    return owner


def _joined(points: np.ndarray, groups: list) -> list:
    """One tree over ``groups``, each a tree ``[rows, children]``: the two that fit into the smallest ball are joined until one is left."""
    centres = np.array([points[g[0]].mean(axis=0) for g in groups])
    radii = np.array([np.sqrt(((points[g[0]] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centres)])
    size = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2)) + radii[:, None] + radii[None]
    np.fill_diagonal(size, np.inf)
    for _ in range(len(groups) - 1):
        a, b = divmod(int(size.argmin()), len(groups))
        na, nb = len(groups[a][0]), len(groups[b][0])
        radii[a] = max(radii[a], radii[b], size[a, b] / 2)
        centres[a] = (centres[a] * na + centres[b] * nb) / (na + nb)
        groups[a] = [np.concatenate((groups[a][0], groups[b][0])), [groups[a], groups[b]]]
        size[b] = size[:, b] = np.inf
        open_ones = np.isfinite(size[a])
        size[a, open_ones] = size[open_ones, a] = np.sqrt(((centres[open_ones] - centres[a]) ** 2).sum(axis=1)) + radii[open_ones] + radii[a]
    return groups[a] if len(groups) > 1 else groups[0]


def _divided(points: np.ndarray, rows: np.ndarray) -> list:
    """A tree ``[rows, children]`` built from the middle out: anchors first, then the balls above them and those within."""
    if len(rows) <= LEAF:
        return [rows, []]
    owner = _anchors(points[rows], int(np.ceil(np.sqrt(len(rows)))))
    if not owner.any():
        return [rows, []]
    return _joined(points, [_divided(points, rows[owner == k]) for k in range(owner.max() + 1)])


def build(points: np.ndarray) -> BallTree:
    """The tree of ``points``, one a row, whole numbers held as doubles."""
    balls, open_balls, order = [], [(_divided(points, np.arange(len(points))), -1, 0)], []
    while open_balls:
        (rows, children), above, first = open_balls.pop()
        balls.append((first, first + len(rows), above, not children))
        if children:
            (left, _), (right, _) = children
            open_balls += [(children[1], len(balls) - 1, first + len(left)), (children[0], len(balls) - 1, first)]
        else:
            order.append(rows)
    order = np.concatenate(order)
    first, last, above, is_leaf = (np.array(c) for c in zip(*balls))
    lined = points[order]
    running = np.concatenate((np.zeros((1, points.shape[1])), np.cumsum(lined, axis=0)))
    sums = running[last] - running[first]
    centres = sums / (last - first)[:, None]
    radius = np.array([np.sqrt(((lined[a:b] - c) ** 2).sum(axis=1).max()) for a, b, c in zip(first, last, centres)])
    return BallTree(lined, order, first, last, above, is_leaf.astype(bool), sums, radius)


def nearest(tree: BallTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each point's nearest row of ``entries``, in the tree's order, and the balls wholly owned by one entry.

    Every ball inherits the candidates of the ball it lies in and strikes off
    those that are farther than its best candidate from each of its points. A
    ball with one candidate left is owned by it, points unseen; in the others,
    the innermost balls' points are compared with the candidates left. Of
    equally near entries the first one counts. Coordinates are whole numbers
    small enough for exact squares in doubles.
    """
    _, distinct = np.unique(entries, axis=0, return_index=True)
    distinct.sort()
    own = entries[distinct]
    between = np.sqrt(((own[:, None] - own[None]) ** 2).sum(axis=2))
    centres = tree.sums / (tree.last - tree.first)[:, None]
    squares = (own ** 2).sum(axis=1)
    gaps = squares - 2 * centres @ own.T
    balls = np.arange(len(centres))
    candidates = np.ones(gaps.shape, bool)
    best_of = np.zeros(len(balls), np.int64)
    level = balls[:1]
    depth = np.zeros(len(balls), np.int64)
    for i in balls[1:]:
        depth[i] = depth[tree.above[i]] + 1
    for d in range(int(depth.max()) + 1):
        level = balls[depth == d]
        left = candidates[tree.above[level]] if d else candidates[level]
        best = np.where(left, gaps[level], np.inf).argmin(axis=1)
        best_of[level] = best
        farther = gaps[level] - gaps[level, best][:, None]
        # At any point of the ball the difference changes by at most this much; the margin covers rounding.
        slack = 2 * tree.radius[level][:, None] * between[best]
        candidates[level] = left & (farther <= slack * (1 + 1e-9) + 1e-6 * (1 + np.abs(gaps[level])))
    owned = candidates.sum(axis=1) == 1
    found = np.zeros(len(tree.points), np.int64)
    covered = np.zeros(len(balls), bool)
    top = []
    for i in balls:
        covered[i] = i > 0 and (covered[tree.above[i]] or owned[tree.above[i]])
        if covered[i]:
            continue
        if owned[i]:
            found[tree.first[i]:tree.last[i]] = best_of[i]
            top.append(i)
        elif tree.is_leaf[i]:
            some = np.flatnonzero(candidates[i])
            points = tree.points[tree.first[i]:tree.last[i]]
            found[tree.first[i]:tree.last[i]] = some[(squares[some] - 2 * points @ own[some].T).argmin(axis=1)]
    return distinct[found], np.array(top, np.int64)


def totals(tree: BallTree, entries: np.ndarray) -> np.ndarray:
    """For each of ``entries``, its number of points and their sum by coordinate; owned balls give theirs as a whole."""
    found, owned = nearest(tree, entries)
    result = np.zeros((len(entries), 1 + tree.points.shape[1]))
    single = np.ones(len(found), bool)
    for ball in owned:
        a, b = tree.first[ball], tree.last[ball]
        result[found[a]] += [b - a, *tree.sums[ball]]
        single[a:b] = False
    rows = np.column_stack((np.ones(int(single.sum())), tree.points[single]))
    for c in range(result.shape[1]):
        result[:, c] += np.bincount(found[single], weights=rows[:, c], minlength=len(entries))
    return result.astype(np.int64)
