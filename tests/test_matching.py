"""Tests that check the matching jobs against a brute-force all-pairs comparison on synthetic homes."""

import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from rooftree.matching.comparables import nearest_by_floor_area
from rooftree.matching.duckdb_sql import COMPARABLES
from rooftree.schemas import FACT_TABLE
from rooftree.sources.tables import read_facts
from tests.comparison import assert_matches_sql
from tests.odd_tables import write_tables


def generate_tagged_homes(rng: random.Random) -> list[dict]:
    """Generate clusters of homes whose tags differ slightly from a shared base set of 3 to 40 tags."""
    vocabulary, homes = ["", *map(str, range(60))], []
    for size in (3, 4, 5, 8, 11, 12, 15, 16, 17, 19, 20, 21, 24, 40):
        base_tags = set(rng.sample(vocabulary, size))
        for _ in range(24):
            removed_tags, added_tags = (
                rng.sample(tags, rng.randint(0, size // 5 + 1))
                for tags in (sorted(base_tags), vocabulary)
            )
            tags = sorted(base_tags.difference(removed_tags).union(added_tags))
            home = {"property_id": len(homes), "sk_location": rng.choice([1, 2, 4])}
            homes += [
                {**home, "feature": [*tags[:3], None]},
                {**home, "feature": tags[:1:-1]},
            ]
    return homes


def test_comparables_are_exact_across_blocks_in_large_peer_group(spark, tmp_path):
    rng = random.Random(4)
    peer_attributes = {
        "status": "for_sale",
        "sk_location": 1,
        "sk_type": 1,
        "beds": 2,
        "list_price": 100.0,
    }
    homes = [
        {
            **peer_attributes,
            "property_id": property_id,
            "building_sqft": rng.choice([50.0, float(rng.randint(1, 120))]),
        }
        for property_id in range(400)
    ]
    data_dir = write_tables(tmp_path, {FACT_TABLE: homes})
    assert_matches_sql(
        nearest_by_floor_area(read_facts(spark, data_dir), block_size=10),
        COMPARABLES,
        data_dir,
    )
