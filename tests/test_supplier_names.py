"""Test supplier name variants and entities against a brute-force reference on synthetic names."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

from outlay.operators import supplier_names
from outlay.operators.supplier_names import (
    edit_sides,
    supplier_entities,
    supplier_name_variants,
)
from tests.builders import collect_multiset, make_clean_ledger, rows


def stem(name: str) -> str:
    cleaned = "".join(c for c in name if c.isalpha() or c in "0123456789")
    return cleaned[:-7] + "LTD" if cleaned.endswith("LIMITED") else cleaned


def edit_distance(a: str, b: str) -> int:
    distances = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, distances = distances, [i]
        for j, y in enumerate(b):
            distances.append(
                min(prev_row[j] + (x != y), prev_row[j + 1] + 1, distances[j] + 1)
            )
    return distances[-1]


def brute_force_variants(names) -> list[tuple]:
    pairs = combinations(sorted(name for name in set(names) if stem(name)), 2)
    return [
        (a, b, edits)
        for a, b in pairs
        if (edits := edit_distance(stem(a), stem(b))) <= 1
    ]


def random_names() -> list[str]:
    rng = random.Random(4)
    parts = ["A", "A", "É", "𐐀", "7", "B", "C", "D", " ", ".", "LIMITED", "LTD"]
    names = ["".join(rng.choices(parts, k=rng.randint(4, 6))) for _ in range(350)]
    return names + rng.choices(names, k=200) + ["", "-", "--", "X", "Y"]


def make_supplier_ledger(spark, names):
    return make_clean_ledger(spark, "supplier", [(name,) for name in [*names, None]])


def test_variants_are_exactly_the_pairs_within_one_edit(spark, like_a_cluster):
    names = random_names()
    assert collect_multiset(
        supplier_name_variants(make_supplier_ledger(spark, names))
    ) == Counter(brute_force_variants(names))


def test_skewed_stems_yield_each_pair_once(spark, like_a_cluster):
    names = [
        f"{'.' * i}{letter}{'-' * j}"
        for letter in "AB"
        for i in range(18)
        for j in range(15)
    ]
    assert collect_multiset(
        supplier_name_variants(make_supplier_ledger(spark, names))
    ) == Counter(brute_force_variants(names))


def test_entities_are_connected_components_of_variants(spark, like_a_cluster):
    line_counts = Counter(random_names())
    entity_by_name = {name: frozenset([name]) for name in line_counts}
    for a, b, _ in brute_force_variants(line_counts):
        merged = entity_by_name[a] | entity_by_name[b]
        entity_by_name |= dict.fromkeys(merged, merged)
    assert collect_multiset(
        supplier_entities(make_supplier_ledger(spark, line_counts.elements()))
    ) == Counter(
        (
            name,
            min(entity, key=lambda member: (-line_counts[member], member)),
            len(entity),
        )
        for name, entity in entity_by_name.items()
    )


def test_detects_edit_at_end_of_long_name(spark):
    prefix = "".join(random.Random(5).choices("ABCDEFG", k=3000))
    variants_df = supplier_name_variants(
        make_supplier_ledger(spark, [prefix + suffix for suffix in ("XY", "XZ", "QQ")])
    )
    assert rows(variants_df) == [(prefix + "XY", prefix + "XZ", 1)]


def test_repeated_characters_do_not_skew_join_keys(spark):
    names = ["A" * 1999, "A" * 2000, "A" * 1000 + "B" + "A" * 999]
    with patch.object(supplier_names, "edit_sides", wraps=edit_sides) as edit_sides_spy:
        variants_df = supplier_name_variants(make_supplier_ledger(spark, names))
    assert sorted(rows(variants_df)) == [(a, b, 1) for a, b in combinations(names, 2)]
    for join_side_df in edit_sides(*edit_sides_spy.call_args.args):
        assert max(rows(join_side_df.groupBy("key", "cut").count(), "count")) <= (2,)
