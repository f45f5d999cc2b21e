"""Edge cases worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from dexforge.operators.graph import resolve_chains
from dexforge.plans import analytics
from dexforge.plans.loads import SPRITE_ROOT, load_sprites


def test_matchups_multiply_the_factors_of_both_slots(spark):
    slots = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (2, 1, 10), (3, 1, None)],
                                  "pokemon_id long, slot int, type_id long")
    cells = spark.createDataFrame([(5, 10, 200), (5, 11, 50), (6, 10, 0)],
                                  "damage_type_id long, target_type_id long, damage_factor int")
    rows = analytics.form_defensive_matchups(slots, cells).collect()
    assert sorted(map(tuple, rows)) == [(1, 5, 1.0), (1, 6, 0.0), (2, 5, 2.0), (2, 6, 0.0)]
    assert analytics.form_defensive_matchups(slots, cells.limit(0)).count() == 0


def test_long_chains_and_cycles_are_resolved(spark):
    nodes = spark.createDataFrame([(i, i - 1 if i else None) for i in range(300)] + [(901, 902), (902, 901)],
                                  "id long, parent long")
    found = {r.id: (r.status, r.root_id, r.depth) for r in resolve_chains(nodes).collect()}
    assert found[299] == ("root", 0, 299)
    assert found[901][0] == found[902][0] == "cycle"


def test_only_the_path_built_from_an_id_is_its_image(spark):
    files = spark.createDataFrame(
        [(f"{SPRITE_ROOT}{name}.png", b"x") for name in ("007", "8", "12345678901234567890")],
        "path string, content binary").selectExpr("path", "timestamp'2026-03-01' AS modification_time",
                                                  "length(content) AS length", "content")
    forms = spark.createDataFrame([(7,), (8,)], "id long")
    rows = load_sprites(files, forms).table.collect()
    assert {r.pokemon_id: r.front_default for r in rows} == {7: None, 8: bytearray(b"x")}


def test_words_are_split_before_folding(spark):
    texts = spark.createDataFrame([(1, 1, "İzmir Straße!")], "version_id long, species_id long, flavor_text string")
    assert {r.word for r in analytics.flavor_word_counts(texts).collect()} == {"İzmir".casefold(), "strasse"}


def test_changes_compare_consecutive_version_groups_only(spark):
    rows = [(1, 1, 10), (1, 1, 11), (1, 2, 11), (1, 2, 12), (1, 2, 12), (1, 4, 10), (2, 2, 10)]
    learnsets = spark.createDataFrame(rows, "pokemon_id long, version_group_id long, move_id long")
    found = analytics.learnset_changes_between_versions(learnsets).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 10, "lost"), (1, 2, 12, "gained")]


def test_coverage_counts_moves_and_distinct_targets(spark):
    learnsets = spark.createDataFrame([(1, 1, 10), (1, 1, 10), (1, 1, 11), (1, 1, 12), (2, 1, 13)],
                                      "pokemon_id long, version_group_id long, move_id long")
    moves = spark.createDataFrame(
        [(10, "physical", 40, 1), (11, "special", 50, 2), (12, "special", 60, 2), (13, "status", None, 1)],
        "id long, damage_class string, power int, type_id long")
    cells = spark.createDataFrame([(1, 5, 200), (2, 5, 200), (2, 6, 200), (2, 7, 100)],
                                  "damage_type_id long, target_type_id long, damage_factor int")
    found = analytics.damaging_coverage(learnsets, moves, cells).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 2), (2, 1, 0, 0)]
