"""Expression cases for the cleaning, JSON and trigram functions."""

import pytest
from pyspark.sql import functions as F

from rosterline.functions import jsontext, trigram


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_json_string_array(spark):
    assert one(spark, jsontext.string_array(F.lit('["a", 5551, null]'))) == ["a", "5551", None]
    for bad in ['{}', '"abc"', '[1,', None]:
        assert one(spark, jsontext.string_array(F.lit(bad).cast("string"))) == []


def test_field_text_last_duplicate_wins(spark):
    m = jsontext.parse(F.lit('{"name": "a", "name": "b", "n": 5550100003, "o": {"x": 1}}'))
    assert one(spark, jsontext.field_text(m, "name")) == "b"
    assert one(spark, jsontext.field_text(m, "n")) == "5550100003"
    assert one(spark, jsontext.field_text(m, "o")) == '{"x":1}'
    assert one(spark, jsontext.field_text(m, "missing")) is None


@pytest.mark.parametrize("a, b, shared, union, fuzzy", [
    ("Smith, John", "John Smith", 11, 11, True),
    ("Dana Whitley", "Dana Whitley Jr", 13, 16, True),
    ("Maria Garcia", "Maria Garcia Jr", 12, 15, True),
    ("Christopher Anderson", "Christopher Andersen", 18, 24, False),
    ("Jon Smith", "John Smith", 8, 13, False),
    ("word", "words", 4, 7, False),
    ("José Núñez", "Jose Nunez", 5, 17, False),
    ("---", "---", 0, 0, False),
])
def test_trigram_table(spark, a, b, shared, union, fuzzy):
    ta, tb = trigram.trigrams(F.lit(a)), trigram.trigrams(F.lit(b))
    row = spark.range(1).select(trigram.shared_count(ta, tb).alias("s"), trigram.union_count(ta, tb).alias("u")).first()
    assert (row["s"], row["u"]) == (shared, union)
    assert one(spark, trigram.passes(F.lit(shared), F.lit(union))) is fuzzy


def test_word_trigrams(spark):
    assert one(spark, trigram.trigrams(F.lit("word"))) == sorted(["  w", " wo", "wor", "ord", "rd "])
    assert one(spark, trigram.trigrams(F.lit(None).cast("string"))) is None
    assert one(spark, trigram.trigrams(F.lit("!!"))) == []


def test_prefix_length_is_exact_in_integers(spark):
    for n in range(1, 40):
        expected = n - (-(-4 * n // 5)) + 1
        assert one(spark, trigram.prefix_length(F.lit(n))) == expected


def test_sql_functions(spark):
    from rosterline.functions.sqlfuncs import register_functions
    register_functions(spark)
    row = spark.sql("""SELECT array_merge_unique(array('b', ' ', NULL, ' a', 'B'), array('b', 'a')) AS m,
        similarity('Maria Garcia', 'Maria Garcia Jr') AS s, similarity('---', '---') AS z,
        similarity(NULL, 'x') AS n, normalize_phones('(555) 010-0001 ext. 12') AS p""").first()
    assert row["m"] == [" a", "B", "a", "b"]
    assert abs(row["s"] - 0.8) < 1e-12 and row["z"] == 0.0 and row["n"] is None
    assert row["p"] == ["5550100001"]


def test_numbers_keep_their_text(spark):
    text = ('[{"phone": 12345678901234567890123456789012345678901234, "email": 1.50, "name": "a \\\\\\" 7, 8", "x": {"y": [5.5501e9, "2"]}},'
            ' 007, -0.0]')
    rows = spark.createDataFrame([(text.replace(" 007,", ""),), (text,), ('[1.]',), ('[-0.0, "x", true]',)], "t string")
    array = jsontext.variant_array(jsontext.parse(jsontext.keep_numbers("t")))
    good, zeros, dot, kinds = rows.select(array.alias("a")).select(
        F.transform("a", jsontext.kind).alias("kinds"),
        *(jsontext.field_text(F.get("a", F.lit(0)), key).alias(key) for key in ("phone", "email", "name", "x"))).collect()
    assert good["phone"] == "12345678901234567890123456789012345678901234" and good["email"] == "1.50"
    assert good["name"] == 'a \\" 7, 8' and good["x"] == '{"y":[5.5501e9,"2"]}'
    assert zeros["kinds"] is None and dot["kinds"] is None  # no valid numbers
    assert kinds["kinds"] == ["number", "string", "boolean"] and good["kinds"] == ["object", "number"]
