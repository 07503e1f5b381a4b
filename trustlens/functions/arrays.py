"""Column functions over list (array) columns, all higher-order SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trustlens.functions.text import finish_text, remove_markup, unescape_html_list


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def align_list(c, target_length: int, pad="") -> Column:
    """Keep the first ``target_length`` elements, or right-pad to that length.

    A missing list becomes ``target_length`` pads; null elements are kept.
    """
    k = int(target_length)
    if k <= 0:
        return F.slice(F.array(F.lit(pad)), 1, 0)
    pads = F.array_repeat(F.lit(pad), k)
    base = F.coalesce(_col(c), F.slice(pads, 1, 0))
    return F.slice(F.concat(base, pads), 1, k)


def count_true(c) -> Column:
    """Number of true elements of a boolean list; null elements and lists count 0."""
    return F.coalesce(
        F.aggregate(
            _col(c), F.lit(0).cast("long"), lambda acc, x: acc + F.when(x, 1).otherwise(0)
        ),
        F.lit(0).cast("long"),
    )


def sum_list(c) -> Column:
    """Sum of a numeric list as double; null elements and lists count 0."""
    return F.coalesce(
        F.aggregate(
            _col(c), F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0))
        ),
        F.lit(0.0),
    )


def clean_list_text(c) -> Column:
    """Plain-text cleaning of every element; a missing list gives [].

    Only lists in which some element has an '&' cross to Python.
    """
    plain = F.transform(_col(c), remove_markup)
    coded = F.exists(plain, lambda x: F.coalesce(x.contains("&"), F.lit(False)))
    decoded = F.coalesce(unescape_html_list(F.when(coded, plain)), plain)
    return F.coalesce(
        F.transform(decoded, finish_text),
        F.array().cast("array<string>"),
    )
