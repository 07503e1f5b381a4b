"""Secret scanning with an incremental ledger of scanned contents.

Every version of every file is identified by the SHA-256 of its content (its
blob). A ledger keeps, for each blob and rule version, the spans found. A run
scans only blobs that the ledger lacks under the current rule version, adds
them to it, and joins the findings back to every path and version that holds
the blob, so content that was copied, moved or restored is never scanned twice.

Texts leave the scan stage only if a cheap screen (a literal or pattern that
any match must contain) passes, so clean content is hashed but never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustlens.session import materialize, new_output_dir


class Rule(NamedTuple):
    """``pattern`` finds ``kind``; a match counts if its group ``group`` has ``least``
    characters. ``screen`` lists lower-case literals of which any match holds one;
    without them, ``pattern`` itself screens."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    screen: tuple[str, ...] = ()


#: Credentials assigned to a name, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         6, 2, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 20, 0, ("akia",)),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
#: What may stand between the lines of a key: white space, also escaped, and marks of quotes and comments.
_BREAK = r"""(?:[\s>#*"',]|\\[nrt]?)"""
#: A key up to the END line of its kind. Without one, only header lines and lines that look like key data belong to it:
#: long runs of base64, or shorter ones that fill the rest of a line and are no plain word.
PRIVATE_KEY = (
    r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END \1-----"
    rf"|(?:(?:{_BREAK}++[A-Za-z][A-Za-z0-9-]*+:[^\r\n\\]*+)*+"
    rf"(?:{_BREAK}++(?:[A-Za-z0-9+/]{{32,}}+=*+"
    r"""|(?=[A-Za-z]*+[0-9+/=]|[A-Za-z]{16})[A-Za-z0-9+/=]{4,}+(?=["',\x20\t]*+(?:[\r\n\\]|\Z))))++)?)""")
#: Formats with a fixed mark: key files, signed web tokens, code-hosting and chat tokens.
FORMAT_RULES = (
    Rule("private_key", PRIVATE_KEY, screen=("private key-----", "private key block-----")),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", screen=("eyj",)),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", screen=("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", screen=("xox",)),
)
RULES = BASE_RULES + FORMAT_RULES
RULE_VERSION = "3"
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _screen(text: Column, rules: tuple[Rule, ...]) -> Column:
    literals = sorted({s for r in rules for s in r.screen})
    low = F.lower(text)
    tests = [low.contains(s) for s in literals] + [text.rlike(r.pattern) for r in rules if not r.screen]
    return reduce(or_, tests)


def find_spans(text: str, compiled: list[tuple[Rule, re.Pattern]]) -> list[dict]:
    """Leftmost, non-overlapping matches of each rule, by start and then rule order.

    Offsets count code points; the end is exclusive.
    """
    found = [(m.start(), k, m.end()) for k, (rule, pattern) in enumerate(compiled)
             for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [{"kind": compiled[k][0].kind, "start": a, "end": b} for a, k, b in sorted(found)]


def spans_udf(rules: tuple[Rule, ...]):
    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compiled = [(r, re.compile(r.pattern, re.ASCII)) for r in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([find_spans(t.as_py(), compiled) for t in texts], kind)

    return spans.asNondeterministic()


def read_ledger(spark, path: str | None) -> DataFrame | None:
    """The ledger at ``path``; None if there is none yet."""
    if path is None:
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_secrets(versions: DataFrame, text_col: str = "text", ledger_path: str | None = None,
                 rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION) -> DataFrame:
    """Every row of ``versions`` with ``blob`` (SHA-256 of its text) and ``spans`` found in it.

    ``ledger_path`` names the ledger to read and extend; without one, a new
    ledger is written to the shared work folder. A null text counts as empty;
    rows without findings have an empty list. Columns of the input named
    ``blob`` or ``spans`` are replaced; all others stay.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    hashed = materialize(versions.select(blob.alias("blob"), F.when(_screen(text, rules), text).alias("suspect"))
                         .groupBy("blob").agg(F.max("suspect").alias("suspect")))
    ledger = read_ledger(spark, ledger_path)
    if ledger is not None:
        hashed = hashed.join(ledger.where(F.col("rule_version") == rule_version), "blob", "left_anti")
    empty = F.array().cast(SPANS)
    found = hashed.where(F.col("suspect").isNotNull()).repartition("blob").select(
        "blob", spans_udf(rules)("suspect").alias("spans"))
    clean = hashed.where(F.col("suspect").isNull()).select("blob", empty.alias("spans"))
    target = ledger_path or new_output_dir(spark, "secret-ledger")
    found.unionByName(clean).withColumn("rule_version", F.lit(rule_version)).write.mode("append").parquet(target)
    findings = (spark.read.parquet(target)
                .where((F.col("rule_version") == rule_version) & (F.size("spans") > 0))
                .groupBy("blob").agg(F.first("spans").alias("spans")))
    rows = versions.drop("blob", "spans").withColumn("blob", blob)
    return rows.join(findings, "blob", "left").select(
        *[c for c in rows.columns if c != "blob"], F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("spans", empty).alias("spans"))


@F.arrow_udf(T.StringType())
def _redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        parts, at = [], 0
        for s in found:
            if s["end"] > at:
                if s["start"] >= at:
                    parts += [text[at:s["start"]], f"[{s['kind']}]"]
                at = s["end"]
        out.append("".join([*parts, text[at:]]))
    return pa.array(out, pa.string())


def redact_secrets(versions: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, **scan) -> DataFrame:
    """``versions`` with every secret span replaced by its kind in brackets.

    Only texts that pass the screen are scanned and moved; all others stay where
    they are read.
    """
    own = {c: f"_own_{c}" for c in ("blob", "spans") if c in versions.columns}
    suspect = _screen(F.coalesce(F.col(text_col), F.lit("")), rules)
    found = scan_secrets(materialize(versions.where(suspect).withColumnsRenamed(own)), text_col, rules=rules, **scan)
    redacted = found.withColumn(text_col, _redacted(F.col(text_col), F.col("spans"))).drop("blob", "spans")
    return versions.where(~suspect).unionByName(redacted.withColumnsRenamed({v: k for k, v in own.items()}))
