"""Column expressions of the review load on small hand-made rows."""

import pytest
from pyspark.sql import functions as F

from opinari.functions import text as tf
from opinari.operators import ingest


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("4", 4.0), (" 4 ", 4.0), ("4.5", 4.5), ("4,0", None), ("N/A", None), ("NaN", None),
    ("five", None), ("-1", -1.0), ("", None), ("$129.99", None), ("1,299.90", None), ("0", 0.0),
    (" 4 ", 4.0), (None, None), ("Infinity", None), ("1.5d", None),
])
def test_parse_decimal(spark, raw, expected):
    assert one(spark, tf.parse_decimal(F.col("v")), raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2024-02-29", "2024-02-29"), ("2024-02-30", None), ("2024-03-01 10:11:12", "2024-03-01"),
    ("03/04/2025", "2025-03-04"), ("2025-01-02T03:04:05Z", "2025-01-02"),
    ("2025-01-02T03:04:05.123Z", "2025-01-02"), ("yesterday", None), ("", None), ("00/00/0000", None),
])
def test_parse_review_date(spark, raw, expected):
    got = one(spark, tf.parse_review_date(F.col("v")), raw)
    assert (str(got) if got else None) == expected


def test_normalize_text_unicode_space(spark):
    assert one(spark, tf.normalize_text(F.col("v")), "  Weak \tSuction\n ") == "weak suction"


def test_tags_sentiment_and_general(spark):
    rows = [("r1", "Too loud", "The fan noise is terrible", "2"),
            ("r2", None, "It arrived on a Tuesday", "5"),
            ("r3", "Great", "Great battery life and fast charging", None),
            ("r4", "Bad", "bad bad problem but great", "4")]
    raw = spark.createDataFrame(rows, "review_id string, review_title string, review_text string, rating string")
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in
                           ["product_name", "brand", "category", "price", "review_date"]})
    out = {r.review_id: r for r in ingest.clean_reviews(raw).collect()}
    assert out["r1"].feature_tags == ["noise"] and out["r1"].sentiment_label == "negative"
    assert out["r2"].feature_tags == ["general"] and out["r2"].sentiment_label == "positive"
    assert out["r2"].combined_text == " It arrived on a Tuesday"
    assert out["r3"].feature_tags == ["battery"]
    assert out["r3"].sentiment_label == "mixed"  # null rating passes neither rating test
    assert out["r4"].sentiment_label == "negative"  # bad and problem (2) beat great (1)


def test_missing_required_columns_fail_before_reading(spark):
    raw = spark.createDataFrame([("x",)], "review_id string")
    with pytest.raises(ValueError, match="product_name"):
        ingest.clean_reviews(raw)


@pytest.mark.parametrize("raw,expected", [
    (None, ["general"]), ("['a', 'b']", ["a", "b"]), ('["a"]', ["a"]), ("[]", []),
    ("a | b ||", ["a", "b"]), ("|a| |", ["a"]), ("general", ["general"]),
    ("['General']", ["General"]), ("", [""]), ("a|b", ["a", "b"]),
])
def test_parse_tag_string(spark, raw, expected):
    assert one(spark, tf.parse_tag_string(F.col("v")), raw) == expected


def test_display_theme(spark):
    assert one(spark, tf.display_theme(F.col("v")), "price/value") == "Price / Value"
    assert one(spark, tf.display_theme(F.col("v")), "general") == "General"
    assert one(spark, tf.display_theme(F.col("v")), "ease_of_cleaning") == "Ease of Cleaning"


def test_tokens_and_bigrams(spark):
    got = one(spark, tf.uni_and_bigrams(tf.tokens(F.col("v"))), "The pet_hair is a BIG problem, é x")
    assert got == ["pet_hair", "big", "problem", "pet_hair big", "big problem"]


def test_parse_decimal_matches_python_on_random_text(spark):
    import random
    import re

    rng = random.Random(11)
    alphabet = "0123456789.,+-eE $ naNIfy\t"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(400)]
    pattern = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")

    def expected(v):
        t = v.strip()
        return float(t) if pattern.match(t) else None

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(tf.parse_decimal(F.col("v"))).collect()]
    assert got == [expected(v) for v in values]


def test_parse_tag_string_matches_python_literal_rules(spark):
    import ast
    import random

    rng = random.Random(5)
    words = ["battery", "noise", "price/value", "General", "a b", "", " "]

    def shape():
        picked = [rng.choice(words) for _ in range(rng.randint(0, 3))]
        kind = rng.randint(0, 4)
        if kind == 0:
            return "[" + ", ".join(repr(w) for w in picked) + "]"
        if kind == 1:
            return "[" + ",".join('"' + w + '"' for w in picked) + (", ]" if picked else "]")
        if kind == 2:
            return rng.choice(["", " ", "|"]).join(picked) + rng.choice(["", "|", " || "])
        if kind == 3:
            return rng.choice(words)
        return None

    def expected(s):
        if s is None:
            return ["general"]
        try:
            v = ast.literal_eval(s)
            if isinstance(v, list):
                return v
        except (ValueError, SyntaxError):
            pass
        if "|" in s:
            return [p.strip() for p in s.split("|") if p.strip()]
        return [s]

    values = [shape() for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(tf.parse_tag_string(F.col("v"))).collect()]
    assert got == [expected(v) for v in values]


def test_normalize_question_matches_python_rules(spark):
    import random
    import re

    rng = random.Random(3)
    alphabet = "abcXYZ019 /?!é\tÜ -_.,K&B"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]

    def expected(v):
        t = re.sub(r"[^a-z0-9\s/]", " ", v.lower())
        return re.sub(r"\s+", " ", t).strip()

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(tf.normalize_question(F.col("v"))).collect()]
    assert got == [expected(v) for v in values]
