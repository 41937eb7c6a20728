"""Connect 64-bit fingerprints within a small Hamming distance, using meet-in-the-middle ball hashing.

Two fingerprints are at most r bits apart if and only if some *variant* lies within the inner radius floor(r/2) of one
and the outer radius ceil(r/2) of the other. Each fingerprint therefore emits all variants in its outer ball, the
variants are shuffled, and fingerprints that collide on a variant are verified and linked.

For r = 3 a ball has 2,081 variants. They are partitioned by their bit prefix, or *cell*. All variants of a fingerprint
in one cell are shuffled as a single row and expanded by the receiving task. The prefix length grows logarithmically
with the input size to keep cells small. Cells that are still skewed are partitioned by the full variant instead, which
limits each key to one ball's worth of fingerprints. Both strategies produce the same collisions.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.arrays import slices_by_weight, run_offsets
from rooftree.llm.blocks import Blocks, Columns, map_blocks
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize_with_count
from rooftree.operators.sizes import shuffle_partitions

BITS = 64

# Approximate maximum number of fingerprints per prefix, assuming a uniform distribution. Sets the prefix length.
FINGERPRINTS_PER_CELL = 16

# Cells that would receive more rows than this are treated as skewed.
CELL_ROWS = 16_384

# Approximate number of variants a task expands at a time.
VARIANT_BATCH_SIZE = 2**18


def find_connecting_edges(
    fingerprints: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return a sparse edge set (`a`, `b`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` is a materialized table of `count` distinct BIGINT values in the column `fingerprint`.
    """
    suffix_bits = BITS - max(1, (count // FINGERPRINTS_PER_CELL).bit_length())
    outer_radius = (max_distance + 1) // 2
    prefix = F.col("fingerprint").bitwiseAND(-(2**suffix_bits))
    prefix_flip = F.explode(
        _array_literal(
            (hamming_ball_masks(BITS - suffix_bits, outer_radius) << suffix_bits)
            .view(np.int64)
            .tolist()
        )
    )

    def explode_cells(df: DataFrame, value_col: str) -> DataFrame:
        return df.withColumn("flip", prefix_flip).select(
            prefix.bitwiseXOR(F.col("flip")).alias("cell"), value_col
        )

    cell_sizes = (
        explode_cells(
            fingerprints.groupBy(prefix.alias("fingerprint")).count(), "count"
        )
        .groupBy("cell")
        .sum("count")
    )
    skewed_cells, num_skewed = materialize_with_count(
        cell_sizes.filter(F.col("sum(count)") > CELL_ROWS).select("cell"), "crowded"
    )
    # Repartition first: each row explodes into a hundred or more, too many for the few scan tasks to write.
    assignments = explode_cells(
        _repartition_by_key(fingerprints, "fingerprint"), "fingerprint"
    )
    if not num_skewed:
        return _collision_edges(assignments, suffix_bits, max_distance)

    suffix_masks = _array_literal(
        [
            hamming_ball_masks(suffix_bits, outer_radius - distance).tolist()
            for distance in range(outer_radius + 1)
        ],
        depth=2,
    )
    suffix_flip = F.explode(suffix_masks[F.bit_count(prefix.bitwiseXOR(F.col("cell")))])
    variant = (
        F.col("fingerprint")
        .bitwiseXOR(prefix)
        .bitwiseXOR(F.col("cell"))
        .bitwiseXOR(F.col("flip"))
    )
    expanded = lookup_join(assignments, skewed_cells, ["cell"], "left_semi").withColumn(
        "flip", suffix_flip
    )
    skewed_edges = _collision_edges(
        expanded.select(variant.alias("cell"), "fingerprint"), 0, max_distance
    )
    return skewed_edges.union(
        _collision_edges(
            lookup_join(assignments, skewed_cells, ["cell"], "left_anti"),
            suffix_bits,
            max_distance,
        )
    )


def hamming_ball_masks(num_bits: int, radius: int) -> np.ndarray:
    """Return all masks that flip at most `radius` of the lowest `num_bits` bits."""
    bit_masks = [1 << bit for bit in range(num_bits)]
    return np.array(
        [
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bit_masks, size)
        ],
        np.uint64,
    )


def _collision_edges(
    assignments: DataFrame, suffix_bits: int, max_distance: int
) -> DataFrame:
    """Expand each cell's variants and link the fingerprints that collide on a variant to its *hub*.

    The hub is the smallest fingerprint whose inner ball contains the variant. Every colliding fingerprint is within
    `max_distance` of it, so this star graph has the same connectivity as linking all pairs on the variant.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks_by_radius = [
        hamming_ball_masks(suffix_bits, radius) for radius in range(outer_radius + 1)
    ]
    suffix_mask = np.uint64(2**suffix_bits - 1)

    def expand_variants(
        cells: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        centers = cells | (fingerprints & suffix_mask)
        prefix_distances = np.bitwise_count(centers ^ fingerprints)
        for suffix_radius, masks in enumerate(masks_by_radius[: radius + 1]):
            rows = np.flatnonzero(prefix_distances == radius - suffix_radius)
            for chunk in slices_by_weight(
                np.full(len(rows), len(masks)), VARIANT_BATCH_SIZE
            ):
                yield (centers[rows[chunk], None] ^ masks).ravel(), np.repeat(
                    fingerprints[rows[chunk]], len(masks)
                )

    def find_collisions(blocks: Blocks) -> Iterator[Columns]:
        for cells, fingerprints in _rebatch_by_cell(blocks):
            if not (
                inner_batches := list(
                    expand_variants(cells, fingerprints, inner_radius)
                )
            ):
                continue
            inner_variants, hubs = map(np.concatenate, zip(*inner_batches))
            order = np.lexsort((hubs, inner_variants))
            inner_variants, hubs, edges = inner_variants[order], hubs[order], []
            for variants, candidates in expand_variants(
                cells, fingerprints, outer_radius
            ):
                positions = np.searchsorted(inner_variants[:-1], variants)
                matches = np.flatnonzero(inner_variants[positions] == variants)
                hub = hubs[positions[matches]]
                candidate = candidates[matches]
                verified = (hub != candidate) & (
                    np.bitwise_count(hub ^ candidate) <= max_distance
                )
                edges.append(_to_star_edges(hub[verified], candidate[verified]))
            yield [
                endpoints.view(np.int64)
                for endpoints in _to_star_edges(*map(np.concatenate, zip(*edges)))
            ]

    return map_blocks(
        _repartition_by_key(assignments, "cell").sortWithinPartitions("cell"),
        find_collisions,
        "a long, b long",
    )


def _rebatch_by_cell(blocks: Blocks) -> Iterator[np.ndarray]:
    """Yield (cells, fingerprints) batches without splitting a cell. The input must be sorted by cell."""
    pending = np.empty((2, 0), np.uint64)
    for block in blocks:
        incoming = np.array([block["cell"].to_numpy(), block["fingerprint"].to_numpy()])
        pending = np.hstack([pending, incoming.view(np.uint64)])
        complete, pending = np.hsplit(pending, [run_offsets(pending[0])[-2]])
        yield complete
    yield pending


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Remove duplicate and redundant edges by linking each node only to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[roots[is_leaf]], nodes[is_leaf]


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce these small but compute-heavy partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), key)


def _array_literal(values: list, depth: int = 1) -> Column:
    """Build a large array as a single constant instead of one expression per element."""
    return F.from_json(F.lit(str(values)), f"{'array<' * depth}bigint{'>' * depth}")
