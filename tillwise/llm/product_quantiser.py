"""An inverted-list index with product-quantised residuals (Jégou, Douze and Schmid, 2011) for unit vectors.

The model is small and is fitted with NumPy on a bounded sample. Tasks apply it to every vector.

A list's centre is the sum of a cell's centre and one of some offsets that all cells share. A sample that supports
a few thousand of each thus gives millions of lists, so lists need not grow with the table.
"""

from dataclasses import dataclass

import numpy as np

from tillwise.functions.vectors import squared_distances, squared_norms

_CODES_PER_SUBSPACE = 256
_LEAST_POINTS_PER_CENTRE = 4
_POINTS_PER_CENTRE = 32
_LLOYD_STEPS = 8
_BLOCK_ROWS = 1024

# One sampled vector in this many is held out, and stands in as many of the pairs that calibrate the probes.
_PAIRS_PER_HELD_OUT = 4


@dataclass(frozen=True)
class ProductQuantiser:
    """The ``centres`` and ``offsets`` of the inverted lists, and a codebook for each subspace.

    A cell, and then an offset within it, is probed if its border with the nearest one lies within the margin.
    """

    centres: np.ndarray
    offsets: np.ndarray
    codebooks: list[np.ndarray]
    cell_margin: float
    offset_margin: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        subspace_size: int,
        min_cosine: float,
        recall: float,
        min_lists: int = 1,
    ):
        """Fit to unit vectors in random order, so that pairs at ``min_cosine`` meet with probability ``recall``.

        There are ``n_lists`` cells, or as many as the sample supports, and enough offsets to give ``min_lists`` lists.
        Margins are set on held-out vectors: those that shaped a centre lie deeper in its cell than others do.
        """
        training, held_out = np.split(
            sample, [len(sample) - len(sample) // _PAIRS_PER_HELD_OUT]
        )
        most = max(len(training) // _LEAST_POINTS_PER_CENTRE, 1)
        centres = _fit_k_means(training, min(n_lists, most))
        residuals = training - centres[_assign_nearest_centres(training, centres)]
        offsets = _fit_k_means(
            residuals[::-1], min(-(-min_lists // len(centres)), most)
        )
        residuals -= offsets[_assign_nearest_centres(residuals, offsets)]
        subspaces = np.array_split(
            residuals, -(-sample.shape[1] // subspace_size), axis=1
        )
        codebooks = [
            _fit_k_means(subspace, _CODES_PER_SUBSPACE) for subspace in subspaces
        ]
        return cls(
            centres,
            offsets,
            codebooks,
            *_calibrate_probe_margins(held_out, centres, offsets, min_cosine, recall)
        )

    @property
    def n_lists(self) -> int:
        return len(self.centres) * len(self.offsets)

    def lists_of(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's own list, and all probes as the positions of their vectors, ascending, and their lists."""
        home, prober, cell = _find_probe_centres(
            vectors, self.centres, self.cell_margin
        )
        residuals = vectors[prober] - self.centres[cell]
        nearest, visit, offset = _find_probe_centres(
            residuals, self.offsets, self.offset_margin
        )
        first_list = cell * len(self.offsets)
        return (
            (first_list + nearest)[cell == home[prober]],
            prober[visit],
            first_list[visit] + offset,
        )

    def encode(
        self, vectors: np.ndarray, home: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """One byte per subspace for each vector's residual, and the distance between the vector and what they code."""
        codes, error = [], np.zeros(len(vectors))
        for part, codebook in zip(
            self._residual_parts(vectors, home), self.codebooks, strict=True
        ):
            codes.append(_assign_nearest_centres(part, codebook))
            error += squared_norms(part - codebook[codes[-1]])
        return np.column_stack(codes).astype(np.uint8), np.sqrt(error)

    def distance_tables(self, queries: np.ndarray, list_no: int) -> list[np.ndarray]:
        """For each subspace, the squared distance from every code (rows) to every query's residual (columns)."""
        parts = zip(self._residual_parts(queries, list_no), self.codebooks, strict=True)
        return [
            squared_distances(codebook, part).astype(np.float32)
            for part, codebook in parts
        ]

    def _residual_parts(
        self, vectors: np.ndarray, lists: np.ndarray | int
    ) -> list[np.ndarray]:
        cell, offset = np.divmod(lists, len(self.offsets))
        return np.array_split(
            vectors - self.centres[cell] - self.offsets[offset],
            len(self.codebooks),
            axis=1,
        )


def asymmetric_distances(tables: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Squared distances from coded vectors (rows) to the exact queries of ``tables`` (columns), by lookups alone."""
    return sum(table[code] for table, code in zip(tables, codes.T, strict=True))


def _assign_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    blocks = (
        points[start : start + _BLOCK_ROWS]
        for start in range(0, len(points), _BLOCK_ROWS)
    )
    return np.concatenate(
        [squared_distances(block, centres).argmin(axis=1) for block in blocks]
    )


def _find_probe_centres(
    points: np.ndarray, centres: np.ndarray, margin: float
) -> tuple[np.ndarray, ...]:
    """Each point's nearest centre, and the pairs of a point and a centre whose border with that is within reach."""
    found = []
    for start in range(0, len(points), _BLOCK_ROWS):
        distances = squared_distances(points[start : start + _BLOCK_ROWS], centres)
        nearest = distances.argmin(axis=1)
        distances -= distances.min(axis=1, keepdims=True)
        spacing = np.sqrt(squared_distances(centres[nearest], centres))
        point, centre = np.nonzero(distances <= 2 * margin * spacing + 1e-12)
        found.append((nearest, start + point, centre))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _fit_k_means(points: np.ndarray, k: int) -> np.ndarray:
    """At most ``k`` distinct centres."""
    points = points[: k * _POINTS_PER_CENTRE]
    centres = points[:k]
    for _ in range(_LLOYD_STEPS):
        _, member_of, sizes = np.unique(
            _assign_nearest_centres(points, centres),
            return_inverse=True,
            return_counts=True,
        )
        centres = (
            np.column_stack([np.bincount(member_of, column) for column in points.T])
            / sizes[:, None]
        )
    return centres


def _calibrate_probe_margins(
    held_out: np.ndarray,
    centres: np.ndarray,
    offsets: np.ndarray,
    min_cosine: float,
    recall: float,
) -> tuple[float, float]:
    """How far a vector must probe among cells, and among offsets, for a share ``recall`` of linked pairs to meet.

    One of two linked vectors lies within half their distance of the border between their cells. In the other's cell,
    it lies within their whole distance of the border between their offsets. A lower recall is calibrated on the
    hardest pairs, if there are enough of them, and the misses are shared between the two steps.
    """
    one, other = _make_threshold_pairs(held_out, min_cosine)
    radius = float(np.sqrt(2 - 2 * min_cosine))
    misses = (1 - recall) / min(len(offsets), 2)
    if len(one) * misses < 1:
        return radius / 2, radius
    from_one, from_other = _distances_to_boundary(one, other, centres)
    prober, member = np.where(
        (from_one <= from_other)[:, None], [one, other], [other, one]
    )
    cell = centres[_assign_nearest_centres(member, centres)]
    reaches = (
        np.minimum(from_one, from_other),
        _distances_to_boundary(prober - cell, member - cell, offsets)[0],
    )
    return tuple(np.quantile(reaches, 1 - misses, axis=1, method="higher").tolist())


def _make_threshold_pairs(
    vectors: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Each vector with its turns towards a few others, by exactly the widest angle that still links."""
    own = np.tile(vectors, (_PAIRS_PER_HELD_OUT, 1))
    others = np.vstack(
        [np.roll(vectors, step + 1, axis=0) for step in range(_PAIRS_PER_HELD_OUT)]
    )
    sideways = others - own * np.einsum("ij,ij->i", own, others)[:, None]
    usable = squared_norms(sideways) > 1e-12
    own = own[usable]
    sideways = sideways[usable] / np.sqrt(squared_norms(sideways[usable]))[:, None]
    return own, min_cosine * own + np.sqrt(1 - min_cosine**2) * sideways


def _distances_to_boundary(
    one: np.ndarray, other: np.ndarray, centres: np.ndarray
) -> list[np.ndarray]:
    """How far the two points of each pair lie from the border between their nearest centres; 0 if they share one."""
    home = centres[_assign_nearest_centres(one, centres)]
    away = centres[_assign_nearest_centres(other, centres)]
    normal = (home - away) / np.maximum(np.sqrt(squared_norms(home - away)), 1e-300)[
        :, None
    ]
    return [
        np.abs(np.einsum("ij,ij->i", point - (home + away) / 2, normal))
        for point in (one, other)
    ]
