"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Every operation works on whole arrays: a batch of nodes or queries moves through the graph in step.
"""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 16
BUILD_BEAM = 48
BATCH = 256


def _diverse(vectors: np.ndarray, own: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """For each node, up to ``keep`` of its candidates ``near`` (-1: none), nearest first.

    A candidate nearer to one already taken than to the node itself comes only after all others, so that
    links also lead out of tight clusters.
    """
    likeness = np.where(near >= 0, np.einsum("qd,qcd->qc", vectors[own], vectors[near]), -np.inf)
    order = np.argsort(-likeness, axis=1)
    near, likeness = np.take_along_axis(near, order, 1), np.take_along_axis(likeness, order, 1)
    near[:, 1:][(near[:, 1:] == near[:, :-1])] = -1
    near[near == own[:, None]] = -1
    between = np.einsum("qcd,qed->qce", vectors[near], vectors[near])
    taken = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        covered = ((between[:, c] > likeness[:, c, None]) & taken).any(1)
        taken[:, c] = (near[:, c] >= 0) & ~covered & (taken.sum(1) < keep)
    rest = np.where(near < 0, 2, np.where(taken, 0, 1))
    order = np.argsort(rest, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(near, order, 1)


class SmallWorld:
    def __init__(self, vectors: np.ndarray, seed: int = 0):
        n = len(vectors)
        height = np.floor(-np.log(np.random.default_rng(seed).random(n)) / np.log(NEIGHBOURS)).astype(int)
        self.order = np.argsort(-height, kind="stable")  # each layer is a leading run of the nodes
        self.vectors = np.ascontiguousarray(vectors[self.order], np.float32)
        self.sizes = [int((height >= h).sum()) for h in range(int(height.max(initial=0)), -1, -1)]
        self.layers: list[np.ndarray] = []
        for size in self.sizes:
            self._build(size)

    def _build(self, size: int) -> None:
        links = np.full((size, 2 * NEIGHBOURS), -1, np.int32)
        above = list(self.layers)
        self.layers.append(links)
        for at in range(0, size, BATCH):
            own = np.arange(at, min(at + BATCH, size))
            inner = self.vectors[own] @ self.vectors[own].T
            k = min(NEIGHBOURS + 1, len(own))
            near = own[np.argpartition(-inner, k - 1, axis=1)[:, :k]]
            if at:
                found, _ = self._search(self.vectors[own], BUILD_BEAM, len(above), at)
                near = np.concatenate([near, found], 1)
            chosen = _diverse(self.vectors, own, near, NEIGHBOURS)
            links[own, :chosen.shape[1]] = chosen
            back, to = np.repeat(own, chosen.shape[1])[chosen.ravel() >= 0], chosen.ravel()[chosen.ravel() >= 0]
            self._link_back(links, to, back)

    def _link_back(self, links: np.ndarray, of: np.ndarray, new: np.ndarray) -> None:
        order = np.argsort(of, kind="stable")
        of, new = of[order], new[order]
        node, first, count = np.unique(of, return_index=True, return_counts=True)
        place = np.arange(len(of)) - np.repeat(first, count)
        ok = place < 2 * NEIGHBOURS
        added = np.full((len(node), 2 * NEIGHBOURS), -1, np.int64)
        added[np.repeat(np.arange(len(node)), count)[ok], place[ok]] = new[ok]
        for at in range(0, len(node), BATCH):
            part = slice(at, at + BATCH)
            links[node[part]] = _diverse(self.vectors, node[part], np.concatenate([links[node[part]], added[part]], 1), 2 * NEIGHBOURS)

    def _search(self, queries: np.ndarray, beam: int, bottom: int, built: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros((len(queries), 1), np.int64)
        for layer in range(bottom):
            entry, _ = self._walk(queries, entry, self.layers[layer], min(4, beam), self.sizes[layer])
        return self._walk(queries, entry, self.layers[bottom], beam, built)

    def _walk(self, queries, entry, links, beam, built) -> tuple[np.ndarray, np.ndarray]:
        """Beam search in one layer: (nodes, likeness), best first, -1 where fewer were reached."""
        q = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), built + 1), bool)  # the last column stands for "none"
        seen[:, built] = True
        entry = np.where((entry >= 0) & (entry < built), entry, 0)
        entry = np.where(np.arange(entry.shape[1]) == 0, entry, np.where(entry == entry[:, :1], built, entry))
        seen[q, entry] = True
        likeness = np.where(entry < built, np.einsum("qd,qcd->qc", queries, self.vectors[np.minimum(entry, built - 1)]), -np.inf)
        nodes, done = entry, ~np.isfinite(likeness)
        while not done.all():
            step = min(4, nodes.shape[1])
            pick = np.argsort(np.where(done, np.inf, -likeness), axis=1, kind="stable")[:, :step]
            use = ~np.take_along_axis(done, pick, 1)
            np.put_along_axis(done, pick, True, 1)
            near = links[np.where(use, np.take_along_axis(nodes, pick, 1), 0)].astype(np.int64)
            near = np.where(use[:, :, None] & (near >= 0) & (near < built), near, built).reshape(len(queries), -1)
            near.sort(1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = built
            near[seen[q, near]] = built
            seen[q, near] = True
            width = max(1, int((near < built).sum(1).max()))
            near = np.sort(near, 1)[:, :width]
            value = np.where(near < built, np.einsum("qd,qcd->qc", queries, self.vectors[np.minimum(near, built - 1)]), -np.inf)
            nodes, likeness = np.concatenate([nodes, near], 1), np.concatenate([likeness, value], 1)
            done = np.concatenate([done, ~np.isfinite(value)], 1)
            order = np.argsort(-likeness, axis=1, kind="stable")[:, :beam]
            nodes, likeness, done = (np.take_along_axis(x, order, 1) for x in (nodes, likeness, done))
        return np.where(np.isfinite(likeness), nodes, -1), likeness

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(places in the original vectors, likeness) of each query's nearest, best first; -1 where none."""
        nodes, likeness = self._search(queries, beam, len(self.layers) - 1, self.sizes[-1])
        return np.where(nodes >= 0, self.order[nodes], -1), likeness
