"""A forest of random-projection spill trees (Dasgupta and Sinha, 2013) for unit vectors.

Each tree recursively splits the vectors by random hyperplanes through their center, and a vector close to a
hyperplane *spills* to both sides. All nodes at one level share a hyperplane (Hyvönen et al., 2016), so each
vector can be routed independently, and the first leaf two vectors share can be derived from their routes.
"""

import math
from dataclasses import dataclass

import numpy as np

MAX_TREES = 64

# Number of low bits in a leaf id that encode the path; the higher bits hold the tree index.
_PATH_BITS = 48

_MIN_CORE_SAMPLES = 4
_RECALL_PROBES = 2048


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building a random-projection forest.

    Tree depth targets about ``leaf_rows`` vectors per leaf. A vector spills when it is within ``spill_margin``
    standard deviations of a hyperplane, limited to its ``max_spills`` closest hyperplanes per tree. The forest has
    at least ``min_trees`` trees, and enough to reach ``target_recall`` for pairs exactly at the threshold.
    The center, cores and tree count are fitted on at most ``sample_rows`` distinct vectors. A leaf with more
    than ``block_rows`` vectors is compared block by block across several tasks.
    """

    min_cosine: float = 0.95
    target_recall: float = 0.99
    min_trees: int = 8
    leaf_rows: int = 512
    spill_margin: float = 0.08
    max_spills: int = 2
    sample_rows: int = 2048
    block_rows: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Routes:
    """Bitmasks, per vector and tree, of the levels at which the vector branches left and right."""

    left: np.ndarray
    right: np.ndarray

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector index and leaf id of every leaf assignment, sorted by vector index."""
        indices, trees = (grid.ravel() for grid in np.indices(self.left.shape))
        leaves = (trees << _PATH_BITS) | (self.right & ~self.left).ravel()
        spills = (self.left & self.right).ravel()
        while spills.any():
            level_bit = spills & -spills
            has_spill = spills != 0
            spills = spills ^ level_bit
            indices = np.append(indices, indices[has_spill])
            spills = np.append(spills, spills[has_spill])
            leaves = np.append(leaves, (leaves | level_bit)[has_spill])
        order = indices.argsort(kind="stable")
        return indices[order], leaves[order]

    def meet(self, first: np.ndarray, second: np.ndarray, tree: int) -> np.ndarray:
        """Return whether each pair of vectors shares a leaf in ``tree``."""
        left = self.left[:, tree]
        right = self.right[:, tree]
        return (left[first] & left[second]) | (right[first] & right[second]) == left[
            first
        ] | right[first]

    def first_met_in(
        self, leaf: int, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the pairs in ``leaf`` that share no leaf in an earlier tree or further left in the same tree."""
        tree, path = divmod(leaf, 1 << _PATH_BITS)
        keep = self.left[first, tree] & self.left[second, tree] & path == 0
        for earlier_tree in range(tree):
            first, second = first[keep], second[keep]
            keep = ~self.meet(first, second, earlier_tree)
        return first[keep], second[keep]


@dataclass(frozen=True)
class Forest:
    """Random-projection trees for vectors of any dimension, with a fitted center and core pivots per dimension.

    A *core* is the set of vectors within half the threshold angle of a pivot. By the triangle inequality, any two
    of them are linked, so a dense cluster of near-duplicates can be counted without pairwise comparisons.
    """

    settings: ForestSettings
    trees: int
    depth: int
    centers: dict[int, np.ndarray]
    pivots: dict[int, np.ndarray]

    @classmethod
    def fit(
        cls, samples: list[np.ndarray], n_rows: int, settings: ForestSettings
    ) -> "Forest":
        """Fit a forest for ``n_rows`` vectors from ``samples``, which holds one matrix per vector dimension."""
        pivots = {
            sample.shape[1]: _find_pivots(sample, settings.min_cosine)
            for sample in samples
        }
        centers = {}
        for sample in samples:
            # Exclude core members: a center inside a core would scatter them across all leaves.
            non_core = sample[cls(settings, 0, 0, {}, pivots).cores(sample) < 0]
            centers[sample.shape[1]] = non_core.sum(axis=0) / (
                len(non_core) + _MIN_CORE_SAMPLES
            )

        depth = min(
            _PATH_BITS, math.ceil(math.log2(max(2, 2 * n_rows / settings.leaf_rows)))
        )
        while not (
            n_trees := cls(settings, MAX_TREES, depth, centers, pivots)._trees_needed(
                samples
            )
        ):
            depth -= 1
        return cls(settings, max(n_trees, settings.min_trees), depth, centers, pivots)

    def route(self, unit_vectors: np.ndarray) -> Routes:
        """Route unit vectors of the same dimension through all trees."""
        dim = unit_vectors.shape[1]
        settings = self.settings
        centered = unit_vectors - self.centers.get(dim, 0.0)
        margin = settings.spill_margin * np.linalg.norm(centered, axis=1, keepdims=True)
        level_bits = 1 << np.arange(self.depth)
        left, right = np.empty((2, len(unit_vectors), self.trees), np.int64)
        for tree in range(self.trees):
            normals = np.random.default_rng([settings.seed, tree]).standard_normal(
                (self.depth, dim)
            )
            projections = centered @ normals.T
            spills = np.abs(projections) < margin
            np.put_along_axis(
                spills,
                np.abs(projections).argsort(axis=1)[:, settings.max_spills :],
                False,
                axis=1,
            )
            left[:, tree] = (spills | (projections < 0)) @ level_bits
            right[:, tree] = (spills | (projections >= 0)) @ level_bits
        return Routes(left, right)

    def cores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's core id, unique across dimensions, or -1 if it belongs to no core."""
        dim = unit_vectors.shape[1]
        if not len(pivots := self.pivots.get(dim, ())):
            return np.full(len(unit_vectors), -1)
        in_core = (
            unit_vectors @ pivots.T
            > math.sqrt((1 + self.settings.min_cosine) / 2) + 1e-9
        )
        return np.where(
            in_core.any(axis=1),
            dim * self.settings.sample_rows + in_core.argmax(axis=1),
            -1,
        )

    def _trees_needed(self, samples: list[np.ndarray]) -> int | None:
        """Return the tree count that reaches the target recall on synthetic pairs at the threshold, or None."""
        if not samples:
            return 1
        probes = max(samples, key=len)
        probes = np.resize(probes, (_RECALL_PROBES, probes.shape[1]))
        orthogonal = np.random.default_rng(
            [self.settings.seed, MAX_TREES]
        ).standard_normal(probes.shape)
        orthogonal -= (orthogonal * probes).sum(axis=1, keepdims=True) * probes
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        cosine = self.settings.min_cosine
        routes = self.route(
            np.concatenate(
                [probes, cosine * probes + math.sqrt(1 - cosine**2) * orthogonal]
            )
        )
        probe_indices = np.arange(len(probes))
        found = np.zeros(len(probes), bool)
        for tree in range(self.trees):
            found |= routes.meet(probe_indices, probe_indices + len(probes), tree)
            if found.mean() >= self.settings.target_recall:
                return tree + 1
        return None


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit L2 norm in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_pivots(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the normalized centroids of the dense clusters in a sample, largest first."""
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    pivots = []
    unassigned = np.ones(len(unit_vectors), bool)
    for index in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        if (
            unassigned[index]
            and (cluster := adjacency[index] & unassigned).sum() >= _MIN_CORE_SAMPLES
        ):
            pivots.append(unit_vectors[cluster].sum(axis=0))
            unassigned &= ~cluster
    return l2_normalize(np.reshape(pivots, (-1, unit_vectors.shape[1])))
