"""Column functions for review and catalogue text.

All of them build JVM-side expressions (regular expressions, case mapping,
higher-order functions) so they stay inside whole-stage code generation. The
one exception is character-reference decoding: HTML5 defines over two
thousand named references plus numeric ones, which Spark has no native
decoder for, so that single step runs as an Arrow-batched pandas UDF around
the standard library's ``html.unescape``.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python's str.isspace defines it, as one Java regex class:
# tab, newline, vertical tab, form feed, carriage return, U+001C..U+001F,
# space, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F,
# U+205F, U+3000.
WS_CHARS = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
WS = f"[{WS_CHARS}]"
# The same set as a plain string of characters, for btrim.
WS_SET = "".join(
    chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                     0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# Runs of cased letters versus everything else, for Python-style title case.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_TITLE_RUNS = f"[{_CASED}]+|[^{_CASED}]+"

# Markup removed before character references are decoded.
_COMMENT = r"(?s)<!--.*?-->"
_RAW_BLOCKS = r"(?is)<(script|style|template)\b[^>]*>.*?</\1\s*>"
# A quoted attribute value may hold '>'; a tag with an unpaired quote ends at the first '>'.
_TAG = r"""<[A-Za-z/!?](?:[^>"']++|"[^"]*+"|'[^']*+')*+>|<[A-Za-z/!?][^>]*>"""


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip``).

    ``btrim`` with an explicit character set avoids a regular expression.
    """
    return F.btrim(_col(c), F.lit(WS_SET))


def to_text(c) -> Column:
    """Cast to string the way Python's ``str()`` shows a missing value."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def title_case(c) -> Column:
    """Python ``str.title``: first letter of each letter run upper, rest lower.

    Spark's ``initcap`` only capitalises after spaces ("l'oreal" gives
    "L'oreal"); splitting into letter and non-letter runs gives "L'Oreal".
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_TITLE_RUNS), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(f"^[{_CASED}]"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def remove_markup(c) -> Column:
    """Drop comments, script/style/template blocks and tags, inserting nothing."""
    x = F.regexp_replace(_col(c), _COMMENT, "")
    x = F.regexp_replace(x, _RAW_BLOCKS, "")
    return F.regexp_replace(x, _TAG, "")


def _unescape_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


# Decode named and numeric HTML character references (Arrow-batched). Marked
# non-deterministic only so the optimizer never copies the call into a pushed
# filter, which would run the Python step twice.
unescape_html = F.pandas_udf(_unescape_series, T.StringType()).asNondeterministic()


def decode_references(c) -> Column:
    """Decode character references, sending only values that contain '&' to Python.

    Other values cross to the Python worker as NULLs (one bit each in the
    Arrow batch) and keep their JVM-side value.
    """
    x = _col(c)
    return F.coalesce(unescape_html(F.when(x.contains("&"), x)), x)


def clean_text(c) -> Column:
    """Plain lower-case text: markup removed, references decoded, stripped.

    A missing value gives the empty string.
    """
    decoded = decode_references(remove_markup(_col(c)))
    return F.coalesce(strip_whitespace(F.lower(decoded)), F.lit(""))


def remove_special_chars(c) -> Column:
    """Keep ASCII letters, digits and white space only; missing gives ''."""
    return F.coalesce(F.regexp_replace(_col(c), f"[^A-Za-z0-9{WS_CHARS}]", ""), F.lit(""))


def words(c) -> Column:
    """Maximal runs of non-white-space characters.

    White space is first mapped to plain spaces with ``translate`` (no
    regular expression), then split on the single space and emptied of the
    blanks between consecutive separators.
    """
    spaced = F.translate(_col(c), WS_SET, " " * len(WS_SET))
    return F.array_remove(F.split(spaced, " "), "")


def _unescape_lists(s: pd.Series) -> pd.Series:
    def one(values):
        if values is None:
            return None
        return [html.unescape(v) if isinstance(v, str) and "&" in v else v for v in values]

    return s.map(one)


# ``unescape_html`` applied to each element of a list column.
unescape_html_list = F.pandas_udf(_unescape_lists, T.ArrayType(T.StringType())).asNondeterministic()


def finish_text(c) -> Column:
    """Lower-case, strip and map a missing value to ''."""
    return F.coalesce(strip_whitespace(F.lower(_col(c))), F.lit(""))
