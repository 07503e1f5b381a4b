"""Text and number column functions against plain-Python references."""

import os
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from trustlens.functions.arrays import align_list, clean_list_text, count_true
from trustlens.functions.numbers import parse_decimal, round_half_even
from trustlens.functions.text import clean_text, remove_special_chars, strip_whitespace, title_case

RAW_BLOCKS = ("script", "style", "template")


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in RAW_BLOCKS:
            self.skip += 1

    def handle_endtag(self, tag):
        if tag in RAW_BLOCKS and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if not self.skip:
            self.out.append(data)


def reference_clean(text):
    if not isinstance(text, str):
        return ""
    p = _Text()
    p.feed(text)
    p.close()
    return "".join(p.out).lower().strip()


def _one(spark, values, fn, ddl="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {ddl}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


# Made-up review snippets with markup, entities, white space and accents.
SAMPLES = [
    None, "", "   ", "\t Great  ", "<b>Bold</b> &amp; <i>it&#39;s</i> fine",
    "a<br/>b", "<!-- hidden -->Shown", "<script>var x = '<b>';</script>Text<style>p{}</style>",
    "Café &eacute;té &#x1F600; \U0001F600", "UPPER &lt;tag&gt; lower", "x &copy 2020",
    " Em space　", "Line\nbreak\r\n", "<template><p>t</p></template>kept",
]


def test_clean_text_matches_reference(spark):
    assert _one(spark, SAMPLES, clean_text) == [reference_clean(s) for s in SAMPLES]


def test_clean_text_on_review_table(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "reviews.parquet")).select("text", clean_text("text"))
    bad = [(t, c) for t, c in df.collect() if c != reference_clean(t)]
    assert not bad, bad[:3]


def test_strip_matches_python(spark):
    vals = ["", " a ", " b ", "\x1cc\x1f", "in ner", "​zero width stays​"]
    assert _one(spark, vals, strip_whitespace) == [v.strip() for v in vals]


def test_title_case_matches_python(spark):
    vals = ["l'oreal", "GLOW2GO", "e.l.f. anti-age", "riñuta paris", "ÉLAN", "o'neil-smith", "", "x"]
    assert _one(spark, vals, title_case) == [v.title() for v in vals]


def test_remove_special_chars(spark):
    vals = [None, "Café, ok!", "Tab\tand nbsp", "emoji \U0001F600 gone"]
    import re

    exp = ["" if v is None else re.sub(r"[^A-Za-z0-9\s]", "", v) for v in vals]
    assert _one(spark, vals, remove_special_chars) == exp


@pytest.mark.parametrize("text,expected", [
    ("12.99", 12.99), ("12", 12.0), (" 7.5 ", 7.5), ("-3", -3.0), ("1e3", 1000.0), (".5", 0.5),
    ("$12.99", None), ("from 9.99", None), ("9.99 - 17.98", None), ("", None), ("None", None), (None, None),
])
def test_parse_decimal(spark, text, expected):
    assert _one(spark, [text], parse_decimal) == [expected]


def test_round_half_even(spark):
    vals = [0.0005, 0.0015, 0.0025, 1.2345, None]
    got = _one(spark, vals, lambda c: round_half_even(c, 3), "double")
    assert got == [0.0, 0.002, 0.002, 1.234, None]


def test_align_list_cases(spark):
    vals = [None, [], ["a"], ["a", "b", "c", "d"], ["a", "b", "c", "d", "e", "f"], ["a", None]]
    got = _one(spark, vals, lambda c: align_list(c, 4, ""), "array<string>")
    assert got == [["", "", "", ""], ["", "", "", ""], ["a", "", "", ""], ["a", "b", "c", "d"],
                   ["a", "b", "c", "d"], ["a", None, "", ""]]
    assert _one(spark, vals, lambda c: align_list(c, 0, ""), "array<string>") == [[]] * len(vals)


def test_clean_list_text(spark):
    vals = [None, [], ["<b>A</b> &amp; B ", None, "  C"]]
    assert _one(spark, vals, clean_list_text, "array<string>") == [[], [], ["a & b", "", "c"]]


def test_count_true(spark):
    vals = [None, [], [True, None, False, True]]
    assert _one(spark, vals, count_true, "array<boolean>") == [0, 0, 2]
