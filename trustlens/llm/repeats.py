"""Long passages that stand more than once in a corpus, found with suffix arrays.

A passage of ``length`` bytes that stands in two places holds the same *anchor*
in both: the shorter string (gram) inside it with the smallest hash. So only the
surroundings of anchors that occur more than once can hold repeats, and these
meet in one shard, whichever documents they come from. A shard sorts all its
suffixes; suffixes that share ``length`` bytes with a neighbour are repeats.

Equal surroundings count as one text with several places, so that exact copies
take no room. Where one anchor still has more different surroundings than a task
should hold, longer grams divide them. Grams of ``length - 1`` bytes leave only
one byte on either side open, which bounds every group.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustlens.llm.suffix_array import common_prefixes, suffix_array
from trustlens.session import materialize

#: Bytes of text in one suffix array, the most that one anchor may bring, and those scanned at once.
SHARD_BYTES, GROUP_BYTES, SCAN_BYTES = 1 << 20, 1 << 20, 1 << 17
_CODES = np.random.default_rng(7).integers(1, 1 << 64, 256, dtype=np.uint64)
#: Bytes after which a token ends: all below the digits, and every eighth that continues a character.
_ENDING = (np.arange(256) < 48) | ((np.arange(256) >> 6 == 2) & (np.arange(256) % 8 == 0))
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def grams(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes at every place, joined from those of halves."""
    part, width, out, done = _CODES[raw], 1, None, 0
    while True:
        if size & width:
            if out is None:
                out = part
            else:
                n = len(part) - done
                out = out[:n] * _STEP + part[done:]
                out ^= out >> np.uint64(29)
            done += width
        if done == size:
            return (out * _MIX) ^ (out >> np.uint64(32))
        part = part[:-width] * _STEP + part[width:]
        part ^= part >> np.uint64(31)
        part *= _MIX
        width *= 2


def _extreme(values: np.ndarray, count: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``count`` neighbours."""
    width = 1
    while 2 * width <= count:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (count - width)], values[count - width:])


def surroundings(raw: np.ndarray, edges: np.ndarray, length: int, size: int) -> tuple[np.ndarray, ...]:
    """``gram``, ``text``, ``start``, ``end`` and ``many`` of the surroundings of all anchors.

    ``raw`` holds texts back to back, ``edges`` where they begin and the last ends.
    An anchor is a gram that is smallest in some passage; its surroundings are all
    passages around it. Those of one gram that overlap are one, marked ``many``.
    """
    if len(raw) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes, count = grams(raw, size), length - size + 1
    least = _extreme(hashes, count, np.minimum)
    for edge in edges[1:-1].tolist():
        least[max(0, edge - length + 1):edge] = 0
    pad = np.zeros(count - 1, np.uint64)
    highest = _extreme(np.concatenate([pad, least, pad]), count, np.maximum)
    places = np.flatnonzero((hashes == highest) & (highest > 0))
    hashes = hashes[places]
    order = np.argsort(hashes, kind="stable")
    places, hashes = places[order], hashes[order]
    texts = np.searchsorted(edges, places, side="right") - 1
    starts, ends = np.maximum(places - (length - size), edges[texts]), np.minimum(places + length, edges[texts + 1])
    fresh = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1]) | (starts[1:] >= ends[:-1])
    first = np.flatnonzero(np.append(hashes[:1] == hashes[:1], fresh))
    last = np.append(first[1:], len(places))[:len(first)] - 1
    return hashes[first].view(np.int64), texts[first], starts[first], ends[last], last > first


def _tokens(raw: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the tokens of ``raw``, their first bytes as numbers, and which follow an ending byte.

    A token ends with an ending byte or after eight bytes, so none is the
    beginning of another and sorting tokens sorts the bytes. Where ending bytes
    are more than ``longest`` apart, every byte is one.
    """
    ending = _ENDING[raw]
    after = np.append(0, np.flatnonzero(ending) + 1)
    if np.diff(after, append=len(raw)).max() > longest:
        ending = np.ones(len(raw), bool)
        after = np.arange(len(raw) + 1)
    sizes = np.diff(after, append=len(raw))
    parts = -(-sizes // 8)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(after, parts) + 8 * within
    widths = np.minimum(8, np.repeat(after + sizes, parts) - starts)
    padded = np.append(raw, np.zeros(8, np.uint8))
    value = np.zeros(len(starts), np.uint64)
    for k in range(8):
        value = value << np.uint64(8) | np.where(k < widths, padded[starts + k], 0).astype(np.uint64)
    return starts, value, (within == 0) & (starts > 0)


def repeats(texts: list[bytes], groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages of ``length`` bytes found twice or more in texts of one group: text, start, end.

    The array sorts tokens, not bytes. A passage that begins inside a token is
    known by what it holds of that token and by the suffix after it.
    """
    raw = np.frombuffer(b"".join(texts), np.uint8)
    edges = np.append(0, np.cumsum([len(t) for t in texts]))
    starts, value, reference = _tokens(raw, min(64, length))
    symbols = np.unique(value, return_inverse=True)[1]
    sa = suffix_array(symbols)
    shared = common_prefixes(symbols, sa)[sa]
    previous = np.append(sa[:1], sa[:-1])
    place, value = np.append(starts, len(raw)), np.append(value, np.uint64(0))
    differing = value[sa + shared] ^ value[np.minimum(previous + shared, len(starts))]
    alike = place[sa + shared] - starts[sa] + sum((differing >> np.uint64(8 * k) == 0).astype(np.int64) for k in range(1, 8))
    alike[0] = 0

    at = starts[sa]
    text = np.searchsorted(edges, at - 1, side="right") - 1
    text = np.clip(text, 0, len(texts) - 1)
    gap = np.zeros(len(starts), np.int64)
    gap[reference] = np.diff(starts[reference], prepend=0)
    gap = np.minimum(gap[sa], at - edges[text])
    left, found = np.zeros(len(sa), np.uint64), []
    for taken in range(1, int(gap.max(initial=0)) + 1):
        left = left * _STEP + _CODES[raw[np.maximum(at - taken, 0)]]
        close = alike >= length - taken
        near = close | np.append(close[1:], False)
        fits = np.flatnonzero(near & (gap >= taken) & (at + length - taken <= edges[text + 1]))
        if len(fits):
            kind = np.cumsum(~close)[fits].astype(np.uint64)
            key = ((left[fits] ^ kind) * _MIX ^ groups[text[fits]].view(np.uint64)) * _STEP
            _, which, counts = np.unique(key, return_inverse=True, return_counts=True)
            found.append(at[fits[counts[which] > 1]] - taken)
    first = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    of = np.searchsorted(edges, first, side="right") - 1
    fresh = np.flatnonzero(np.append(first[:1] == first[:1], (first[1:] > first[:-1] + length) | (of[1:] != of[:-1])))
    last = np.append(fresh[1:], len(first))[:len(fresh)] - 1
    return of[fresh], first[fresh] - edges[of[fresh]], first[last] + length - edges[of[fresh]]


ITEM = T.StructType([T.StructField("gram", T.LongType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                     T.StructField("content", T.LongType()), T.StructField("many", T.BooleanType())])
SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
CUT = T.StructType([T.StructField("repeats", T.ArrayType(SPAN)), T.StructField("kept", T.BinaryType())])


def _listed(counts: np.ndarray, **columns: np.ndarray) -> pa.Array:
    """Lists of structs, as long as ``counts`` says, from flat columns."""
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), rows)


def _scan(length: int, size: int):
    """UDF: the surroundings of all anchors of a text, with a digest of their bytes."""
    def of(texts: list[bytes]) -> pa.Array:
        raw, edges = b"".join(texts), np.append(0, np.cumsum([len(t) for t in texts]))
        gram, text, start, end, many = surroundings(np.frombuffer(raw, np.uint8), edges, length, size)
        digests = b"".join(blake2b(raw[a:b], digest_size=8).digest() for a, b in zip(start.tolist(), end.tolist()))
        order = np.argsort(text, kind="stable")
        columns = {"gram": gram, "start": start - edges[text], "end": end - edges[text],
                   "content": np.frombuffer(digests, np.int64), "many": many.astype(bool)}
        return _listed(np.bincount(text, minlength=len(texts)), **{k: c[order] for k, c in columns.items()})

    @F.arrow_udf(T.ArrayType(ITEM))
    def scan(texts: pa.Array) -> pa.Array:
        out, part, room = [], [], SCAN_BYTES
        for t in texts:
            part.append(t.as_py() or b"")
            room -= len(part[-1])
            if room <= 0:
                out.append(of(part))
                part, room = [], SCAN_BYTES
        return pa.concat_arrays(out + [of(part)] if part else out)

    return scan.asNondeterministic()


def _shard_repeats(length: int):
    def of(pieces: pa.Table) -> pa.Table:
        text, start, end = repeats(pieces["raw"].to_pylist(), pieces["gram"].to_numpy(), length)
        found = pieces.select(["row", "at"]).take(pa.array(text))
        at = found["at"].to_numpy()
        return pa.table({"row": found["row"], "start": pa.array(start + at), "end": pa.array(end + at)})

    return of


@F.arrow_udf(CUT)
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merged spans and the bytes outside them."""
    out = []
    for text, found in zip(texts, spans):
        raw, merged, kept, at = text.as_py() or b"", [], [], 0
        for s in sorted(found.as_py() or [], key=lambda s: s["start"]):
            if merged and s["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], s["end"])
            else:
                merged.append(s)
        for s in merged:
            kept.append(raw[at:s["start"]])
            at = s["end"]
        out.append({"repeats": merged, "kept": b"".join([*kept, raw[at:]])})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(out, pa.struct([("repeats", pa.list_(span)), ("kept", pa.binary())]))


def _repeated_spans(texts: DataFrame, length: int, sizes: list[int]) -> DataFrame:
    """``row``, ``start`` and ``end`` of the repeated passages of ``texts(row, at, gram, copies, raw)``.

    ``at`` is where a text begins in its row, ``copies`` in how many places it
    stands; only texts of equal ``gram`` are compared.
    """
    source = ["row", "at", "gram"]
    found = texts.select(*source, "copies", F.explode(_scan(length, sizes[0])("raw")).alias("i")).select(
        F.struct(*source).alias("source"), F.xxhash64("gram", "i.gram").alias("gram"), "copies", "i.start", "i.end", "i.content", "i.many")
    found = materialize(found)
    busy = found.groupBy("gram").agg(F.sum("copies").alias("n"), F.max("many").alias("any")).where("n > 1 or any").select("gram")
    found = materialize(found.join(busy, "gram"))
    contents = materialize(found.groupBy("gram", "content").agg(
        F.sum("copies").alias("copies"), F.max("many").alias("many"), F.min(F.struct("source", "start", "end")).alias("first")))
    copied = found.join(contents.where("copies > 1").select("gram", "content"), ["gram", "content"]).select(
        "source.row", (F.col("source.at") + F.col("start")).alias("start"), (F.col("source.at") + F.col("end")).alias("end"))

    size = F.col("first.end") - F.col("first.start")
    groups = contents.groupBy("gram").agg(F.count("*").alias("n"), F.max("many").alias("any"), F.sum(size).alias("bytes")).where("n > 1 or any")
    groups = materialize(groups.select("gram", "bytes"))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    wanted = contents.join(groups, "gram").select("first.source", F.struct(
        "gram", "copies", "bytes", F.col("first.start").alias("start"), size.alias("size")).alias("i"))
    lists = wanted.groupBy("source").agg(F.collect_list("i").alias("wanted"))
    pieces = texts.withColumn("source", F.struct(*source)).join(lists, "source").select(
        "row", "at", F.explode(F.transform("wanted", lambda i: F.struct(
            i["gram"].alias("gram"), i["copies"].alias("copies"), i["bytes"].alias("bytes"), i["start"].alias("start"),
            F.substring(F.col("raw"), i["start"].cast("int") + 1, i["size"].cast("int")).alias("raw")))).alias("i")).select(
        "row", (F.col("at") + F.col("i.start")).alias("at"), "i.gram", "i.copies", "i.bytes", "i.raw")
    pieces = materialize(pieces)
    large = F.col("bytes") > (GROUP_BYTES if len(sizes) > 1 else 1 << 62)
    shards = pieces.where(~large).withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(total // SHARD_BYTES + 1)))
    row = pieces.schema["row"].dataType.simpleString()
    spans = copied.union(shards.groupBy("shard").applyInArrow(_shard_repeats(length), f"row {row}, start long, end long"))
    if len(sizes) > 1 and not groups.where(large).isEmpty():
        spans = spans.union(_repeated_spans(pieces.where(large).drop("bytes"), length, sizes[1:]))
    return spans


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Every document with what is left of it without passages that stand anywhere else.

    A byte goes if a passage of ``length`` bytes that covers it also begins in
    another place, of the same document or any other. Adds ``repeats`` (merged
    spans in bytes, end exclusive) and ``kept`` (the remaining bytes). A null
    text is empty. Rows that repeat an id, or id and text, are texts of their own.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    raw = F.col(text_col).cast("binary")
    texts = docs.where(F.octet_length(text_col) >= length).select(
        row.alias("row"), F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("gram"), F.lit(1).cast("long").alias("copies"), raw.alias("raw"))
    spans = _repeated_spans(texts, length, [length // 2, length - length // 8, length - 1])
    by_row = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kept = [c for c in docs.columns if c not in ("repeats", "kept")]
    whole = docs.select(F.struct(*kept).alias("doc"), row.alias("row"), raw.alias("raw"))
    cut = whole.join(by_row, "row", "left").select("doc", _cut("raw", "spans").alias("cut"))
    return cut.select("doc.*", "cut.*")
