"""Properties checked on generated text against plain-Python models of the rules.
Each property evaluates a whole generated batch in one Spark job."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterline.functions import trigram

ALPHABET = "aBc xX/;, \t\n é1-.()@Eet"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=1, max_size=40)
items = st.lists(st.one_of(st.none(), st.text(alphabet="ab B ", max_size=3)), max_size=6)


def model_split(s):
    return re.split(r"[ \t\n\r\f\v]*[,;/][ \t\n\r\f\v]*", s or "")


def model_emails(s):
    return sorted({p.strip(" ").lower() for p in model_split(s)} - {""})


def model_phones(s):
    out = set()
    for p in model_split(s):
        p = re.sub(r"(?is)(x|ext).*$", "", p.strip(" "))
        p = re.sub(r"[^0-9]", "", p)
        if p:
            out.add(p)
    return sorted(out)


def model_trigrams(s):
    if s is None:
        return None
    grams = set()
    for w in re.findall(r"[^\W_]+", s.lower()):
        padded = "  " + w + " "
        grams |= {padded[i:i + 3] for i in range(len(w) + 1)}
    return sorted(grams)


def utf8_sorted(xs):
    return sorted(xs, key=lambda x: x.encode("utf-8"))


@settings(max_examples=8, deadline=None)
@given(texts)
def test_trigrams_match_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.select("s", trigram.trigrams(F.col("s")).alias("t")).collect():
        want = model_trigrams(r["s"])
        assert r["t"] == (None if want is None else utf8_sorted(want))
