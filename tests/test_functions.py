"""Column expressions on small hand-made inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dexforge.functions import columns as C
from dexforge.functions.text import casefold, search_key, search_key_of


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_blank_to_int(spark):
    assert one(spark, C.blank_to_int, "") is None
    assert one(spark, C.blank_to_int, None) is None
    assert one(spark, C.blank_to_int, " 12 ") == 12
    assert one(spark, C.blank_to_int, "-7") == -7


@pytest.mark.parametrize("bad", ["1.5", "2147483648", "zz", "12.0"])
def test_blank_to_int_rejects_bad_text(spark, bad):
    with pytest.raises(Exception, match="not an integer"):
        one(spark, C.blank_to_int, bad)


def test_int_text_cast_is_identity(spark):
    assert [one(spark, C.int_text_cast, v, "int") for v in (7, -3, None)] == [7, -3, None]


def test_is_bad_integer(spark):
    assert one(spark, C.is_bad_integer, "12.0") is True
    assert one(spark, C.is_bad_integer, "") is False
    assert one(spark, C.is_bad_integer, "42") is False


def test_int_to_bool(spark):
    assert [one(spark, C.int_to_bool, v, "int") for v in (0, 1, -2, None)] == \
        [False, True, True, None]


def test_damage_class(spark):
    assert [one(spark, C.damage_class, v, "int") for v in (1, 2, 3, 4, None)] == \
        ["status", "physical", "special", None, None]


def test_flatten_breaks(spark):
    assert one(spark, C.flatten_breaks, "a\r\n\fb \nc\td\n") == "a b  c\td "


def test_base64_is_unwrapped_and_round_trips(spark):
    data = bytes(range(256)) * 3
    df = spark.createDataFrame([(bytearray(data),), (bytearray(b""),)], "b binary")
    rows = df.select(C.to_base64_line("b").alias("e")) \
             .select("e", C.from_base64("e").alias("d")).collect()
    assert "\n" not in rows[0]["e"] and "\r" not in rows[0]["e"]
    assert bytes(rows[0]["d"]) == data
    assert rows[1]["e"] == "" and bytes(rows[1]["d"]) == b""


def test_words_split_on_punctuation(spark):
    assert one(spark, C.words, "It's a Fire-type, café 2x!") == \
        ["It", "s", "a", "Fire", "type", "café", "2x"]


def test_casefold_is_full_folding(spark):
    assert one(spark, casefold, "Straße ΣΑΣ") == "strasse σασ"


def test_search_key_strips_accents_case_and_outer_space(spark):
    assert one(spark, search_key, "  Pokémon Ünïcode ") == "pokemon unicode"
    assert search_key_of("POKEMON UNICODE") == "pokemon unicode"
    assert search_key_of("") == ""
