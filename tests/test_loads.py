"""Loader rules on small hand-made feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dexforge.operators import sieve
from dexforge.operators.constraints import LoadError
from dexforge.plans import loads
from feeds import feed

SPECIES_DEFAULTS = (None, 1, 1, "1", 0, 45, 70, 0, 20, 0, 1, 0, 0, 0, 1, "")


def species_row(i, name, parent, generation=1):
    # id, identifier, generation_id, evolves_from_species_id, then the other columns.
    return (i, name, generation, parent) + SPECIES_DEFAULTS


def code_lists(spark):
    return feed(spark, "code_lists", [
        ("region", 1, "kanto", None, None),
        ("generation", 1, "gen-1", 1, None),
        ("generation", 2, "gen-2", 77, None),           # unknown region
        ("generation", 1, "repeat", 1, None),           # loses to the first row
        ("type", 1, "fire", 1, 3), ("type", 2, "water", 1, 9),
        ("move_method", 1, "level-up", None, None),
    ])


def test_generations_first_row_wins_and_unknown_region_is_null(spark):
    gens = loads.load_generations(code_lists(spark)).table
    assert sorted(map(tuple, gens.collect())) == [(1, "kanto", "gen-1"), (2, None, "gen-2")]


def test_types_decode_damage_class(spark):
    cl = code_lists(spark)
    types = loads.load_types(cl, loads.load_generations(cl).table).table
    assert sorted((r["id"], r["damage_class"]) for r in types.collect()) == \
        [(1, "special"), (2, None)]


def test_species_chain_rules(spark):
    cl = code_lists(spark)
    gens = loads.load_generations(cl).table
    rows = [
        species_row(2, "child-first", "1"),     # parent arrives later in the feed
        species_row(1, "root", ""),
        species_row(3, "orphan", "99"),         # parent never sent
        species_row(4, "orphan-child", "3"),    # its parent is removed in turn
        species_row(5, "loop-a", "6"), species_row(6, "loop-b", "5"),
        species_row(7, "bad-gen", "", generation=42),
        species_row(8, "child-of-bad-gen", "7"),
    ]
    sp = feed(spark, "pokemon_species", rows)
    names = feed(spark, "local_names", [("species", 1, 9, "Root", ""),
                                        ("species", 1, 9, "Root", "Seed genus")])
    got = loads.load_species(sp, cl, names, gens)
    table = {r["id"]: r for r in got.table.collect()}
    assert sorted(table) == [1, 2, 5, 6]
    assert table[1]["genus"] == "Seed genus" and table[2]["genus"] is None
    rules = sorted((r["rule"], r["outcome"]) for r in got.rejects.collect())
    assert ("foreign_key:generation_id", "set_aside") in rules
    assert rules.count(("foreign_key:evolves_from_species_id", "set_aside")) == 3


def test_species_bad_integer_text_fails(spark):
    cl = code_lists(spark)
    sp = feed(spark, "pokemon_species", [species_row(1, "x", "1.5")])
    with pytest.raises(Exception, match="not an integer"):
        loads.load_species(sp, cl, feed(spark, "local_names", []),
                           loads.load_generations(cl).table).table.collect()


def test_stats_set_aside_rules_and_strict_mode(spark):
    forms = spark.createDataFrame([(1,), (2,)], "id bigint")
    stats = feed(spark, "pokemon_stats", [
        (1, 1, 45, 0), (1, 2, 49, 0), (1, 2, 49, 0),    # repeated pair: both set aside
        (1, 7, 10, 0), (2, None, 1, 0), (2, 3, None, 1), (9, 1, 50, 0), (2, 6, 40, 1)])
    got = loads.load_stats(stats, forms)
    assert sorted(map(tuple, got.table.collect())) == [(1, 1, 45, 0), (2, 6, 40, 1)]
    rules = sorted(r["rule"] for r in got.rejects.collect())
    assert rules == ["foreign_key:pokemon_id", "not_null:base_stat", "not_null:stat_id",
                     "primary_key", "primary_key", "range:stat_id"]
    with pytest.raises(LoadError):
        loads.load_stats(stats, forms, strict=True)


def test_learnsets_keep_first_level_and_drop_unknowns(spark):
    cl = code_lists(spark)
    forms = spark.createDataFrame([(1,)], "id bigint")
    moves = spark.createDataFrame([(10,)], "id bigint")
    pm = feed(spark, "pokemon_moves", [
        (1, 5, 10, 1, 7, "", ""), (1, 5, 10, 1, 1, "", ""),   # same key at 7 then 1
        (1, 6, 10, 1, None, "", ""),                           # NULL level becomes 0
        (1, 5, 10, 12, 3, "", ""),                             # unknown method
        (2, 5, 10, 1, 3, "", ""), (1, 5, 11, 1, 3, "", "")])   # unknown form, move
    got = loads.load_learnsets(pm, cl, forms, moves).table
    assert sorted(map(tuple, got.collect())) == [(1, 5, 10, "level-up", 7),
                                                 (1, 6, 10, "level-up", 0)]


def test_flavor_text_flattens_and_sets_nulls_aside(spark):
    species = spark.createDataFrame([(1,)], "id bigint")
    texts = feed(spark, "flavor_texts", [
        (1, 1, 9, None), (1, 1, 9, "a\r\n\fb \nc\td\n"), (1, 1, 9, "later"),
        (1, 2, 5, "other language"), (2, 1, 9, "unknown species"), (1, 3, 9, "")])
    got = loads.load_flavor_text(texts, species)
    assert sorted(map(tuple, got.table.collect())) == [(1, 1, "a b  c\td "), (1, 3, "")]
    assert [r["rule"] for r in got.set_aside().collect()] == ["not_null:flavor_text"]


def test_evolution_truncates_and_quarantines(spark):
    cl = feed(spark, "code_lists", [("evolution_trigger", 1, "level-up", None, None),
                                    ("item", 5, "stone", None, None)])
    species = spark.createDataFrame([(1,), (2,)], "id bigint")
    moves = spark.createDataFrame([(3,)], "id bigint")
    base = ["1", "2", "1", "5", "16"] + [""] * 3 + ["night"] + [""] * 9 + ["0", "1"]
    records = spark.createDataFrame([
        (1, base + ["x", "y"]),                                 # 22 fields: cut
        (2, ["2", "1", "1"] + [""] * 15 + ["0", "0"]),          # 20 fields
        (3, ["3", "1"] + [""] * 17),                            # 19 fields: rejected
        (4, ["4", "1", "1", "", "12.0"] + [""] * 13 + ["0", "0"]),   # not an integer
        (5, ["2", "2", "1"] + [""] * 15 + ["0", "0"]),          # id 2 again: loses
        (6, ["6", "99", "1"] + [""] * 15 + ["0", "0"])],        # unknown species
        "line bigint, fields array<string>")
    records = records.withColumns({"_src_file": F.lit(""), "_src_row": F.col("line")})
    got = loads.load_evolution(records, cl, species, moves)
    table = {r["id"]: r for r in got.table.collect()}
    assert sorted(table) == [1, 2]
    assert table[1]["minimum_level"] == 16 and table[1]["trigger_item"] == "stone"
    assert table[1]["time_of_day"] == "night" and table[1]["turn_upside_down"] is True
    assert table[2]["evolved_species_id"] == 1
    rules = sorted(r["rule"] for r in got.set_aside().collect())
    assert rules == ["field_count", "foreign_key:evolved_species_id", "not_integer"]


def test_sprites_latest_file_counts_and_empty_is_null(spark):
    forms = spark.createDataFrame([(1,), (2,)], "id bigint")
    root = loads.SPRITE_ROOT
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1)
    t1 = dt.datetime(2026, 3, 8)
    files = spark.createDataFrame([
        (root + "1.png", t0, 3, bytearray(b"old")), (root + "1.png", t1, 3, bytearray(b"new")),
        (root + "shiny/1.png", t0, 0, bytearray(b"")),
        (root + "back/1.png", t1, 0, bytearray(b"")), (root + "back/1.png", t0, 1, bytearray(b"x")),
        (root + "other/official-artwork/1.png", t0, 1, bytearray(b"a")),
        (root + "notes.txt", t0, 1, bytearray(b"n"))],
        "path string, modification_time timestamp, length bigint, content binary")
    got = {r["pokemon_id"]: r for r in loads.load_sprites(files, forms).table.collect()}
    assert bytes(got[1]["front_default"]) == b"new"
    assert got[1]["front_shiny"] is None and got[1]["back_default"] is None
    assert got[2]["front_default"] is None
    assert got[2]["official_artwork_url"] == root + "other/official-artwork/2.png"


def test_form_abilities_stop_on_unknown_ability(spark):
    forms = spark.createDataFrame([(1,)], "id bigint")
    abilities = spark.createDataFrame([(1,)], "id bigint")
    rows = feed(spark, "pokemon_abilities", [(1, 1, 0, 1), (1, 2, 1, 2)])
    with pytest.raises(LoadError):
        loads.load_form_abilities(rows, forms, abilities)
    lenient = loads.load_form_abilities(rows, forms, abilities, strict=False)
    assert [tuple(r) for r in lenient.table.collect()] == [(1, 1, 1, False)]
    assert [r.rule for r in lenient.rejects.collect()] == ["foreign_key:ability_id"]


def test_species_egg_groups_drop_unknown_species_and_stop_on_unknown_group(spark):
    species = spark.createDataFrame([(1,)], "id bigint")
    groups = spark.createDataFrame([(1,)], "id bigint")
    ok = feed(spark, "pokemon_egg_groups", [(1, 1), (1, 1), (2, 1), (2, 5)])
    assert [tuple(r) for r in loads.load_species_egg_groups(ok, species, groups)
            .table.collect()] == [(1, 1)]
    bad = feed(spark, "pokemon_egg_groups", [(1, 5)])
    with pytest.raises(LoadError):
        loads.load_species_egg_groups(bad, species, groups)


def test_first_learnset_rows_of_a_large_feed_are_found_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(sieve, "TASK_ROWS", 10)
    cl = code_lists(spark)
    ids = spark.range(1, 101)
    rows = ids.selectExpr("id AS pokemon_id", "7L AS version_group_id", "1L AS move_id", "1L AS pokemon_move_method_id")
    # The later file has smaller row numbers; its levels lose.
    late = rows.selectExpr("*", "99 AS level", "'b' AS _src_file", "0L AS _src_row")
    early = rows.selectExpr("*", "CAST(IF(pokemon_id = 1, NULL, pokemon_id) AS int) AS level", "'a' AS _src_file", "pokemon_id AS _src_row")
    table = loads.load_learnsets(late.unionByName(early), cl, ids, spark.range(1, 2)).table
    assert sorted((r.pokemon_id, r.level) for r in table.collect()) == [(i, i if i > 1 else 0) for i in range(1, 101)]
    assert table.rdd.getNumPartitions() == 21  # 200 rows, 10 a task
