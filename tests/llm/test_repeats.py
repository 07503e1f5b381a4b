"""Suffix arrays and removal of repeated passages against brute force, on made-up texts."""

from collections import Counter

import numpy as np
import pytest

from trustlens.llm import repeats
from trustlens.llm.suffix_array import common_prefixes, suffix_array


def test_suffix_arrays_and_common_prefixes():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, symbols, n) for n in (0, 1, 2, 7, 30, 200) for symbols in (1, 2, 5, 300) for _ in range(4)]
    texts += [np.array([1, 0] * 90), np.array([0, 1, 2] * 40 + [5] * 60 + [0, 1, 2] * 30)]
    for text in texts:
        suffixes = [text[i:].tolist() for i in range(len(text))]
        sa = suffix_array(text)
        assert sa.tolist() == sorted(range(len(text)), key=suffixes.__getitem__)
        shared = common_prefixes(text, sa) if len(text) else []
        for a, b in zip(sa, sa[1:]):
            same = [x == y for x, y in zip(suffixes[a], suffixes[b])]
            assert shared[b] == (same.index(False) if False in same else len(same))


def repeated_bytes(texts: list[bytes], length: int) -> list[bytes]:
    """What is left of every text, window by window."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = {k for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for k in range(i, i + length)}
        out.append(bytes(b for k, b in enumerate(text) if k not in gone))
    return out


def made_up_texts() -> list[str | None]:
    """Random words around shared passages, runs of one letter, texts without spaces and odd ones."""
    rng = np.random.default_rng(4)

    def some(n: int) -> str:
        return " ".join("".join(rng.choice(list("abcdeé漢"), rng.integers(1, 6))) for _ in range(n))

    passage, other = some(40), some(25)
    texts = [f"{some(9)} {passage} {some(7)}" for _ in range(12)] + [some(30) + other, other + some(3), other[7:] + passage[:60]]
    edited = passage.replace("a", "b", 3)
    return texts + [edited, edited, passage + passage, "x" * 300, "ab" * 90, "", None, "short", some(60).replace(" ", "")]


@pytest.mark.parametrize("group_bytes", [1 << 20, 100])
def test_what_is_left_equals_brute_force(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    texts = made_up_texts()
    rows = [(k if k else None, t, "clash") for k, t in enumerate(texts)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept string"), length=64).collect()
    want = repeated_bytes([(t or "").encode() for t in texts], 64)
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == {(k if k else None): w for k, w in enumerate(want)}
    for r in found:
        raw, at = (r["text"] or "").encode(), 0
        for start, end in r["repeats"]:
            assert at <= start < end <= len(raw)
            at = end + 1


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"word{k}" for k in range(30))
    rows = spark.createDataFrame([(1, text), (1, text), (1, text[::-1]), (2, None)], "doc_id long, text string")
    assert sorted(bytes(r["kept"]) for r in repeats.remove_repeats(rows, length=64).collect()) == [b"", b"", b"", text[::-1].encode()]
    assert repeats.remove_repeats(rows.limit(0)).count() == 0
