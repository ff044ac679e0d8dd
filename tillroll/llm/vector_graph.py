"""A hierarchical navigable small-world graph over unit vectors, searched in batches.

Vectors enter in batches. Each is looked up in the graph so far and linked to near
neighbours in different directions; a random few also enter sparser upper layers,
which lead a search to the right region. A vector very close to one in the graph does
not enter it but is kept with that leader, so thousands of near copies take one node
and cannot cut themselves off from the rest.

All steps handle many queries at once with numpy; one Spark task holds one graph.
"""

from __future__ import annotations

import numpy as np

LINKS = 24
BEAM = 48
#: Cosine from which a vector stays with its leader.
CLOSE = 0.95
QUERIES_TOGETHER = 512
EXPANDED_TOGETHER = 4


class VectorGraph:
    def __init__(self, vectors: np.ndarray, threshold: float, seed: int = 3):
        """``vectors``: one unit vector a row, in double precision."""
        self.vectors, self.threshold = vectors, threshold
        self.nodes = np.zeros(0, np.int64)  # the vector of each node
        self.points = np.zeros((0, vectors.shape[1]), np.float32)
        self.leader = np.full(len(vectors), -1, np.int64)  # the node of each vector
        self.random = np.random.default_rng(seed)
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []  # neighbours and their cosines, -1 and -2 where none
        self.entries: list[int] = []  # a node of each layer
        at, size = 0, 64
        while at < len(vectors):
            self._insert(np.arange(at, min(len(vectors), at + size)))
            at, size = at + size, min(1024, max(64, len(self.nodes)))
        order = np.argsort(self.leader, kind="stable")
        self.members = np.split(order, np.cumsum(np.bincount(self.leader, minlength=len(self.nodes)))[:-1]) if len(vectors) else []
        self.beam = self._audited()

    def _search_layer(self, points: np.ndarray, starts: np.ndarray, layer: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes (and cosines) that a beam search from ``starts`` ends with, best first."""
        links = self.layers[layer][0]
        count, rows = len(points), np.arange(len(points))[:, None]
        seen = np.zeros((count, len(self.points) + 1), bool)  # the last column stands for "no node"
        seen[:, -1] = True
        ids, cosines = np.full((count, beam), -1), np.full((count, beam), -2.0, np.float32)
        open_ = np.zeros((count, beam), bool)
        new = starts
        while True:
            new = np.sort(new, 1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            fresh = ~seen[rows, new]
            seen[rows, new] = True
            found = np.where(fresh, np.einsum("qkd,qd->qk", self.points[new], points, optimize=False), np.float32(-2))
            ids, cosines = np.hstack([ids, new]), np.hstack([cosines, found])
            open_ = np.hstack([open_, fresh])
            best = np.argsort(-cosines, 1)[:, :beam]
            ids, cosines, open_ = ids[rows, best], cosines[rows, best], open_[rows, best]
            if not open_.any():
                return np.where(cosines > -2, ids, -1), cosines
            turn = open_ & (np.cumsum(open_, 1) <= EXPANDED_TOGETHER)
            open_ &= ~turn
            picked = np.full((count, EXPANDED_TOGETHER), -1)
            picked[np.nonzero(turn)[0], (np.cumsum(turn, 1) - 1)[turn]] = ids[turn]
            new = np.where(picked[:, :, None] >= 0, links[picked], -1).reshape(count, -1)

    def _nearest(self, points: np.ndarray, beam: int, down_to: int = 0) -> tuple[np.ndarray, np.ndarray]:
        starts = np.full((len(points), 1), self.entries[-1])
        for layer in range(len(self.layers) - 1, down_to, -1):
            starts = self._search_layer(points, starts, layer, 4)[0]
        return self._search_layer(points, starts, down_to, beam)

    def _insert(self, batch: np.ndarray) -> None:
        points = self.vectors[batch].astype(np.float32)
        if len(self.nodes):
            found = [self._nearest(points[i:i + QUERIES_TOGETHER], 8) for i in range(0, len(batch), QUERIES_TOGETHER)]
            nearest, cosine = (np.concatenate([x[k][:, 0] for x in found]) for k in (0, 1))
            close = cosine >= CLOSE + 1e-6
            self.leader[batch[close]] = nearest[close]
            batch, points = batch[~close], points[~close]
        # those that are close to each other: the first one leads
        among = points @ points.T
        leads = np.ones(len(batch), bool)
        for i in np.flatnonzero(np.tril(among >= CLOSE + 1e-6, -1).any(1)):
            first = np.flatnonzero((among[i, :i] >= CLOSE + 1e-6) & leads[:i])
            if len(first):
                leads[i] = False
                self.leader[batch[i]] = len(self.nodes) + np.count_nonzero(leads[:first[0]])
        batch, points, among = batch[leads], points[leads], among[leads][:, leads]
        if not len(batch):
            return
        old = len(self.nodes)
        numbers = np.arange(old, old + len(batch))
        self.leader[batch] = numbers
        heights = np.minimum(self.random.geometric(1 - 1 / 16, len(batch)) - 1, 4)
        if not old:
            heights[0] = 0
        np.fill_diagonal(among, -2)
        near = {layer: self._layer_neighbours(points[heights >= layer], layer)
                for layer in range(len(self.layers)) if (heights >= layer).any()}
        self.nodes = np.concatenate([self.nodes, batch])
        self.points = np.vstack([self.points, points])
        self.layers = [tuple(np.vstack([x, np.full((len(batch), LINKS), empty, x.dtype)]) for x, empty in zip(layer, (-1, -2)))
                       for layer in self.layers]
        for layer in range(heights.max() + 1):
            here = np.flatnonzero(heights >= layer)
            if layer == len(self.layers):
                self.layers.append((np.full((len(self.nodes), LINKS), -1, np.int32), np.full((len(self.nodes), LINKS), -2, np.float32)))
                self.entries.append(int(numbers[here[0]]))
            ids = np.tile(numbers[here], (len(here), 1))
            cosines = among[here][:, here]
            if layer in near:
                ids, cosines = np.hstack([near[layer][0], ids]), np.hstack([near[layer][1], cosines])
            self._link(layer, numbers[here], ids, cosines)

    def _layer_neighbours(self, points: np.ndarray, layer: int) -> tuple[np.ndarray, np.ndarray]:
        found = [self._nearest(points[i:i + QUERIES_TOGETHER], BEAM, layer) for i in range(0, len(points), QUERIES_TOGETHER)]
        return tuple(np.concatenate([x[k] for x in found]) for k in (0, 1))

    def _link(self, layer: int, numbers: np.ndarray, ids: np.ndarray, cosines: np.ndarray) -> None:
        """Link new nodes to candidates that are nearer to them than to each other, both ways."""
        rows = np.arange(len(numbers))[:, None]
        best = np.argsort(-cosines, 1)[:, :BEAM]
        ids, cosines = ids[rows, best], cosines[rows, best]
        kept = np.zeros(ids.shape, bool)
        for part in range(0, len(numbers), 128):
            at = slice(part, part + 128)
            points = self.points[ids[at]]
            between = np.einsum("qkd,qjd->qkj", points, points, optimize=True)
            for k in range(ids.shape[1]):
                apart = (np.where(kept[at], between[:, k], -2) < cosines[at, k:k + 1]).all(1)
                kept[at, k] = apart & (cosines[at, k] > -2) & (kept[at].sum(1) < LINKS // 2)
        source, column = np.nonzero(kept)
        one, other, cosine = numbers[source], ids[source, column], cosines[source, column]
        links, weights = self.layers[layer]
        touched = np.unique(np.concatenate([one, other]))
        nodes = np.concatenate([np.repeat(touched, LINKS), one, other])
        ends = np.concatenate([links[touched].ravel(), other, one])
        values = np.concatenate([weights[touched].ravel(), cosine, cosine])
        order = np.lexsort((ends, -values, nodes))
        nodes, ends, values = nodes[order], ends[order], values[order]
        new = np.concatenate([[True], (nodes[1:] != nodes[:-1]) | (ends[1:] != ends[:-1])]) & (ends >= 0)
        nodes, ends, values = nodes[new], ends[new], values[new]
        place = np.arange(len(nodes)) - np.searchsorted(nodes, nodes)
        fits = place < LINKS
        links[touched], weights[touched] = -1, -2
        links[nodes[fits], place[fits]] = ends[fits]
        weights[nodes[fits], place[fits]] = values[fits]

    def _audited(self, wanted: float = 0.98, sample: int = 256) -> int:
        """The beam that finds nodes from points just within the threshold, doubled until it does."""
        if not len(self.nodes):
            return 1
        chosen = self.random.permutation(len(self.nodes))[:sample]
        noise = self.random.normal(size=(len(chosen), self.points.shape[1]))
        targets = self.vectors[self.nodes[chosen]]
        noise -= (noise * targets).sum(1, keepdims=True) * targets
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        near = (self.threshold * targets + np.sqrt(1 - self.threshold ** 2) * noise).astype(np.float32)
        beam = 16
        while beam < len(self.nodes) and (self._nearest(near, beam)[0] == chosen[:, None]).any(1).mean() < wanted:
            beam *= 2
        return min(beam, len(self.nodes))

    def within(self, queries: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Vectors at the threshold or nearer: ``(node, query numbers, marks)`` for each node with any.

        ``marks`` has a row for each of these queries and a column for each of the
        node's ``members``. Cosines are taken in double precision.
        """
        reach = np.cos(np.arccos(self.threshold) + np.arccos(CLOSE))
        pairs = []
        for at in range(0, len(queries), QUERIES_TOGETHER):
            left, beam = np.arange(at, min(len(queries), at + QUERIES_TOGETHER)), self.beam
            while len(left) and len(self.nodes):
                ids, cosines = self._nearest(queries[left].astype(np.float32), beam)
                more = (cosines[:, -1] >= reach) & (beam < len(self.nodes))  # the beam may have cut some off
                row, column = np.nonzero((cosines >= reach - 1e-6) & ~more[:, None])
                pairs.append((ids[row, column], left[row]))
                left, beam = left[more], min(2 * beam, len(self.nodes))
        if not pairs:
            return []
        nodes, asked = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
        order = np.argsort(nodes, kind="stable")
        found, first = np.unique(nodes[order], return_index=True)
        out = []
        for node, who in zip(found, np.split(asked[order], first[1:])):
            marks = queries[who] @ self.vectors[self.members[node]].T >= self.threshold
            hit = marks.any(1)
            if hit.any():
                out.append((int(node), who[hit], marks[hit]))
        return out
