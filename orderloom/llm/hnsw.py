"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the highest level down, so every layer is a prefix of the nodes and node 0
is the entry point. Each layer is an adjacency array with a fixed number of neighbours per node,
where -1 marks an empty slot. Searches run in batches so that NumPy can vectorise them.

Each candidate is packed into one integer: the float32 bits of its squared distance (which sort in
distance order), then its node id, then an unexpanded flag. A plain integer sort of each row
therefore keeps a beam ordered by distance.
"""

import numpy as np

from orderloom.llm.tasks import run_starts

_SEARCH_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_VALUES_PER_BATCH = 1 << 15
# Scaled components are clipped to this magnitude so that squared distances cannot overflow.
_MAX_VECTOR_COMPONENT = 2.0**50
_UNEXPANDED_FLAG = 1
_NO_CANDIDATE = 0x7FFFFFFF << 32


class Graph:
    """HNSW graph with one row of ``vectors`` per node; ``layers[0]`` contains every node.

    Traversal uses the precision of the input vectors. They are scaled by a power of two, which adds
    no rounding error, so that squaring very large or small components cannot overflow or underflow.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers
        self._exponent = int(np.median(np.frexp(np.abs(vectors).max(axis=1))[1]))
        self._points = self._scaled(vectors)

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> "Graph":
        """Build from distinct, shuffled vectors, promoting one node in ``links`` at each layer."""
        layers = [np.full((len(vectors), 2 * links), -1, np.int32)]
        while size := len(layers[-1]) // links:
            layers.append(np.full((size, 2 * links), -1, np.int32))
        graph = cls(vectors, layers)
        for start in range(0, len(vectors), _SEARCH_BATCH_SIZE):
            batch = np.arange(start, min(start + _SEARCH_BATCH_SIZE, len(vectors)))
            graph._insert(batch, links, beam)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found per query, nearest first and padded with -1."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = self._scaled(queries[start : start + _SEARCH_BATCH_SIZE])
            nearest = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                nearest = self._search_layer(layer, batch, nearest, 1)
            results.append(self._search_layer(self.layers[0], batch, nearest, beam))
        return np.concatenate(results)

    def _scaled(self, vectors: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            scaled = np.ldexp(vectors, -self._exponent)
        return scaled.clip(-_MAX_VECTOR_COMPONENT, _MAX_VECTOR_COMPONENT).astype(
            self.vectors.dtype
        )

    def _insert(self, batch: np.ndarray, links: int, beam: int) -> None:
        """Link a batch of new nodes to their nearest existing nodes and to each other."""
        points = self._points[batch]
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            nearest = self._search_layer(
                layer, points, nearest, beam if len(new_nodes) else 1
            )
            if len(new_nodes):
                existing = np.where(
                    nearest[: len(new_nodes)] < batch[0], nearest[: len(new_nodes)], -1
                )
                peers = np.where(new_nodes[:, None] != new_nodes, new_nodes, -1)
                layer[new_nodes, :links] = self._select(
                    new_nodes, np.hstack((existing, peers)), links, beam
                )
                self._link_back(layer, new_nodes, beam)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray, beam: int) -> None:
        """Add reverse edges for new nodes, pruning neighbour lists that exceed the max degree."""
        max_degree = layer.shape[1]
        sources = np.repeat(new_nodes, max_degree)
        targets = layer[new_nodes].ravel()
        missing = (targets >= 0) & (layer[targets] != sources[:, None]).all(axis=1)
        if not missing.any():
            return
        order = np.flatnonzero(missing)[np.argsort(targets[missing], kind="stable")]
        starts = run_starts(targets[order])
        nodes = targets[order][starts]
        counts = np.diff(starts, append=len(order))
        added = np.full((len(nodes), counts.max()), -1)
        added[np.arange(counts.max()) < counts[:, None]] = sources[order]
        merged = -np.sort(-np.hstack((layer[nodes], added)))
        layer[nodes] = merged[:, :max_degree]
        to_prune = merged[:, max_degree] >= 0
        layer[nodes[to_prune]] = self._select(
            nodes[to_prune], merged[to_prune], max_degree, beam
        )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, k: int, beam: int
    ) -> np.ndarray:
        """Select ``k`` neighbours per node using the HNSW heuristic.

        Prefers candidates closer to the node than to any already selected neighbour, then fills
        the remaining slots with pruned candidates.
        """
        width = max(min(beam, candidates.shape[1]), k)
        nearest = _unpack_node_ids(
            _top_k_candidates(width, self._candidates(self._points[nodes], candidates))
        )
        dominates = self._shadows(nodes, nearest)
        pruned = np.ascontiguousarray(nearest.T < 0)
        for i in range(width - 1):
            pruned[i + 1 :] |= dominates[i, i + 1 :] & ~pruned[i]
        return np.take_along_axis(
            nearest, np.argsort(pruned.T, kind="stable")[:, :k], axis=1
        )

    def _shadows(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the dominance mask used for pruning.

        ``[i, j, n]`` is true if candidate ``j`` of node ``n`` is closer to candidate ``i`` than to
        the node itself.
        """
        dominates = np.empty(
            (len(nodes), candidates.shape[1], candidates.shape[1]), bool
        )
        batch_size = (
            _VALUES_PER_BATCH // (candidates.shape[1] * self._points.shape[1]) + 1
        )
        for start in range(0, len(nodes), batch_size):
            rows = slice(start, start + batch_size)
            diffs = self._points.take(candidates[rows], axis=0)
            diffs -= self._points[nodes[rows], None]
            products = diffs @ diffs.transpose(0, 2, 1).copy()
            dominates[rows] = (
                products > products.diagonal(axis1=1, axis2=2)[:, :, None] / 2
            )
        return dominates.transpose(1, 2, 0)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run beam search on a layer, expanding the nearest unexpanded nodes until none remain."""
        beams = _top_k_candidates(beam, self._candidates(queries, entry_points))
        # One row of visited flags per query; the first flag is for the -1 padding node.
        visited = np.zeros(len(queries) * (len(layer) + 1), bool)
        query_offsets = np.arange(len(queries))[:, None] * (len(layer) + 1) + 1
        visited[query_offsets + entry_points] = True
        while len(active := np.flatnonzero((beams & _UNEXPANDED_FLAG).any(axis=1))):
            rows = active[:, None]
            offsets = query_offsets[active]
            order = np.argsort((beams[active] & _UNEXPANDED_FLAG) == 0, kind="stable")
            to_expand = beams[rows, order[:, :_EXPANSIONS_PER_STEP]]
            beams[rows, order[:, :_EXPANSIONS_PER_STEP]] = to_expand & ~_UNEXPANDED_FLAG
            frontier = layer.take(_unpack_node_ids(to_expand).T, axis=0)
            frontier[(to_expand.T & _UNEXPANDED_FLAG) == 0] = -1
            for neighbours in frontier:
                indices = offsets + neighbours
                neighbours |= -visited.take(indices).view(np.int8)
                visited[indices] = True
            new_candidates = self._candidates(queries[active], np.hstack(frontier))
            beams[active] = _top_k_candidates(
                beam, np.hstack((beams[active], new_candidates))
            )
        return _unpack_node_ids(beams)

    def _candidates(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack each point's nodes as unexpanded candidates; -1 becomes a sentinel sorting last."""
        indices = np.flatnonzero(nodes >= 0)
        rows = indices // nodes.shape[1]
        targets = nodes.take(indices).astype(np.int64)
        squared_distances = np.empty(len(indices), np.float32)
        batch_size = _VALUES_PER_BATCH // points.shape[1] + 1
        for start in range(0, len(indices), batch_size):
            batch = slice(start, start + batch_size)
            diffs = self._points.take(targets[batch], axis=0)
            diffs -= points.take(rows[batch], axis=0)
            squared_distances[batch] = np.einsum("ij,ij->i", diffs, diffs)
        candidates = np.full(nodes.size, _NO_CANDIDATE)
        distance_bits = squared_distances.view(np.int32).astype(np.int64)
        candidates[indices] = (
            distance_bits << 32 | (targets + 1) << 1 | _UNEXPANDED_FLAG
        )
        return candidates.reshape(nodes.shape)


def _top_k_candidates(k: int, candidates: np.ndarray) -> np.ndarray:
    """Return the ``k`` nearest candidates in each row, sorted and padded to length ``k``."""
    if (padding := k - candidates.shape[1]) > 0:
        candidates = np.pad(
            candidates, ((0, 0), (0, padding)), constant_values=_NO_CANDIDATE
        )
    return np.sort(candidates)[:, :k]


def _unpack_node_ids(candidates: np.ndarray) -> np.ndarray:
    return (candidates.astype(np.int32) >> 1) - 1
