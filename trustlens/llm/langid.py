"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over letter sequences. All
models share, per order, one sorted array of n-gram hashes with a row of
log-probabilities (one per language) and one of context hashes with back-off
weights, so scoring a character is a binary search. A text goes to the language
with the lowest cross-entropy per character. Texts that fit even that language
far worse than its own training texts do are marked as not accepted.

Fitting reads a bounded sample: about ``docs_per_language`` labelled texts of at
most ``max_chars`` characters for each language. Every text is scored whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustlens.llm.batches import in_parts

UNKNOWN = "und"
ORDER = 4
#: Letters scored at once; the scores of all languages for so many are in memory together.
WINDOW = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """For every code point, its lower-case letter's code, or a space for other characters."""
    fold = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            fold[code] = ord(c.lower()[0])
    return fold


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters of ``text`` as code points, other runs as one space, padded with spaces."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    keep = codes != 32
    keep[1:] |= keep[:-1]
    return np.concatenate([np.full(ORDER - 1, 32, np.uint32), codes[keep], [np.uint32(32)]])


def _hashes(codes: np.ndarray) -> list[np.ndarray]:
    """Entry k-1: the hash of the k codes that end at each position (fewer at the start)."""
    c, out = codes.astype(np.uint64) + np.uint64(1), []
    for _ in range(ORDER):
        last = np.concatenate([[np.uint64(0)], out[-1][:-1]]) if out else np.uint64(0)
        out.append(last * _BASE + c)
    return out


class Order(NamedTuple):
    """Sorted n-gram hashes with log-probabilities, and context hashes with log back-off weights."""

    grams: np.ndarray
    logp: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    orders: list[Order]
    floor: float
    usual: np.ndarray
    limit: float

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of each code after the first ``ORDER - 1``, under every language."""
        hashes = _hashes(codes)
        at = np.arange(ORDER - 1, len(codes))
        out = np.zeros((len(codes), len(self.languages)), dtype=np.float32)
        for k in range(ORDER, 0, -1):
            order, key = self.orders[k - 1], hashes[k - 1][at]
            place, hit = _find(order.grams, key)
            out[at[hit]] += order.logp[place[hit]]
            at = at[~hit]
            if k > 1:
                place, hit = _find(order.contexts, hashes[k - 2][at - 1])
                out[at[hit]] += order.backoff[place[hit]]
        out[at] += self.orders[0].backoff[0] + self.floor
        return out[ORDER - 1:]

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters scored and mean negative log-probability of each text per language."""
        size, total = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(self.languages)))
        group, held = [], 0
        for i, text in enumerate(texts):
            codes = letter_codes(text)
            size[i] = len(codes) - ORDER + 1
            for a in range(0, size[i], WINDOW):
                group.append((i, codes[a:a + WINDOW + ORDER - 1]))
                held += len(group[-1][1])
                if held >= WINDOW:
                    self._add(group, total)
                    group, held = [], 0
        if group:
            self._add(group, total)
        return size, total / -np.maximum(size, 1)[:, None]

    def _add(self, group: list[tuple[int, np.ndarray]], total: np.ndarray) -> None:
        """Score the windows in ``group`` in one go; the codes that only give context don't count."""
        starts = np.cumsum([0] + [len(c) for _, c in group[:-1]])
        scores = self.log_probabilities(np.concatenate([c for _, c in group]))
        scores = np.concatenate([np.zeros((ORDER - 1, scores.shape[1]), np.float32), scores])
        for k in range(ORDER - 1):
            scores[starts + k] = 0
        np.add.at(total, [i for i, _ in group], np.add.reduceat(scores, starts, axis=0, dtype=np.float64))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, probability and acceptance of each text."""
        size, entropy = self.cross_entropies(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        share = 1 / np.exp((lowest[:, None] - entropy) * np.minimum(size, 100)[:, None]).sum(axis=1)
        known = size > 1
        accepted = known & (_excess(lowest, self.usual[best], size) <= self.limit)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, share, 0.0), accepted


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def _excess(entropy: np.ndarray, usual: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How far a cross-entropy lies above the usual one, scaled by what a text of its length may stray."""
    return (entropy - usual) * np.sqrt(np.minimum(size, 400))


def kneser_ney(counts: list[dict[str, int]]) -> tuple[list[Order], float]:
    """Interpolated Kneser-Ney models of all languages from their counts of ``ORDER``-grams.

    Lower orders count in how many different contexts a sequence was seen.
    """
    by_order = [counts]
    for _ in range(ORDER - 1):
        by_order.insert(0, [Counter(g[1:] for g in c) for c in by_order[0]])
    floor = -np.log(len(set().union(*by_order[0])) + 1)
    orders, shorter, lower = [], np.array([""]), np.full((1, len(counts)), np.exp(floor))
    for k, per_language in enumerate(by_order, 1):
        grams = np.array(sorted(set().union(*per_language)))
        c = np.array([[lang.get(g, 0) for lang in per_language] for g in grams], dtype=np.float64)
        once, twice = (c == 1).sum(axis=0), (c == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, of = np.unique([g[:-1] for g in grams], return_inverse=True)
        total, types = (np.zeros((len(contexts), len(counts))) for _ in range(2))
        np.add.at(total, of, c)
        np.add.at(types, of, c > 0)
        backoff = np.where(total > 0, discount * types / np.maximum(total, 1), 1.0)
        suffix = np.searchsorted(shorter, [g[1:] for g in grams])
        p = np.maximum(c - discount, 0) / np.maximum(total[of], 1) + backoff[of] * lower[suffix]
        gram_keys, context_keys = _keys(grams, k), _keys(contexts, k - 1)
        a, b = np.argsort(gram_keys), np.argsort(context_keys)
        orders.append(Order(gram_keys[a], np.log(p[a]).astype(np.float32), context_keys[b],
                            np.log(backoff[b]).astype(np.float32)))
        shorter, lower = grams, p
    return orders, float(floor)


def _keys(grams: np.ndarray, k: int) -> np.ndarray:
    key = np.zeros(len(grams), np.uint64)
    for j in range(k):
        key = key * _BASE + np.array([ord(g[j]) + 1 for g in grams], dtype=np.uint64)
    return key


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            s = letter_codes(text).tobytes().decode("utf-32-le", "replace")
            counts.update((lang, s[i:i + ORDER]) for i in range(len(s) - ORDER + 1))
    yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()),
                                      pa.array([k[1] for k in counts], pa.string()),
                                      pa.array(counts.values(), pa.int64())], ["lang", "gram", "n"])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = 1000,
        max_chars: int = 20_000, slack: float = 2.0) -> Model | None:
    """Fit on a bounded sample of labelled texts; None if there are none.

    A fifth of the sample only calibrates: a text is accepted if its excess
    over its language's usual cross-entropy is at most ``slack`` times the
    largest one there. Rows without text or language don't count.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & (F.length("text") <= max_chars))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000.0
    sample = rows.where(draw < share[F.col("lang")])
    held = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0
    grams = (sample.where(~held).mapInArrow(_count_grams, "lang string, gram string, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if grams.empty:
        return None
    languages = sorted(grams["lang"].unique())
    orders, floor = kneser_ney([dict(zip(g["gram"], g["n"])) for _, g in grams.groupby("lang")])
    model = Model(languages, orders, floor, np.zeros(len(languages)), np.inf)
    kept = [r["text"] for r in sample.where(held).select("text").collect()] or [r["text"] for r in sample.collect()]
    size, entropy = model.cross_entropies(kept)
    best, lowest = entropy.argmin(axis=1), entropy.min(axis=1)
    usual = np.array([np.median(lowest[best == k]) if (best == k).any() else np.median(lowest)
                      for k in range(len(languages))])
    excess = _excess(lowest, usual[best], size)[size > 1]
    return model._replace(usual=usual, limit=slack * float(excess.max(initial=5.0)))


PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("accepted", T.BooleanType())])


def identify(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``; columns so named are replaced.

    A text that is null or has no letter, and any text without a model, is
    ``und`` with score 0 and not accepted. Ties go to the first language name.
    """
    def predictions(texts: pa.Array) -> pa.Array:
        texts = [t or "" for t in texts.to_pylist()]
        found = model.predict(texts) if model else ([UNKNOWN] * len(texts), np.zeros(len(texts)),
                                                   np.zeros(len(texts), bool))
        return pa.StructArray.from_arrays(
            [pa.array(found[0], pa.string()), pa.array(found[1], pa.float64()), pa.array(found[2], pa.bool_())],
            fields=[pa.field(f.name, t) for f, t in zip(PREDICTION, (pa.string(), pa.float64(), pa.bool_()))])

    predict = F.arrow_udf(in_parts(predictions), PREDICTION)
    rows = docs.drop(*PREDICTION.names)
    found = rows.withColumn("_language", predict.asNondeterministic()(F.col(text_col)))
    return found.select(*rows.columns, "_language.*")
