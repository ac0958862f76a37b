"""Secrets in texts, found through an inverted index of trigrams.

Each rule is a regular expression. From its syntax follow trigrams that any match
must contain, as alternatives of sets. The index lists, for each such trigram,
the texts that contain it; intersecting the lists gives each rule's candidate
texts, and only those are searched with the expression. A rule that no trigram is
mandatory for is searched in every text. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import itertools
import re
import re._constants as kinds
import re._parser as syntax
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roaskit.llm.columns import bound


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: Strings followed at once while reading an expression; beyond it, what is known so far is kept.
MOST_STRINGS = 64

SPANS = "array<struct<start:int,end:int,kind:string>>"

Alternatives = frozenset[frozenset[str]]
ANY: Alternatives = frozenset([frozenset()])


def _trigrams(strings: set[str]) -> Alternatives:
    """One alternative per string: trigrams that cover it end to end, lower-cased.

    A string that contains another one of the set adds nothing and is left out.
    """
    strings = {s for s in strings if not any(t != s and t in s for t in strings)}
    return frozenset(frozenset(s[i:i + 3].lower() for i in {*range(0, len(s) - 2, 3), len(s) - 3} if i >= 0) for s in strings)


def _both(a: Alternatives, b: Alternatives) -> Alternatives:
    """What holds if both hold; the stronger of the two if their combination grows too large."""
    if len(a) * len(b) > MOST_STRINGS:
        return max(a, b, key=lambda x: min(map(len, x)))
    return frozenset(x | y for x in a for y in b)


def _read(items) -> tuple[set[str] | None, Alternatives]:
    """The strings a piece of syntax matches, if they are few, and the trigrams any match contains."""
    known, run = ANY, {""}
    whole = True
    for kind, value in items:
        strings, inside = None, ANY
        if kind is kinds.LITERAL:
            strings = {chr(value)}
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            strings = {chr(c) for _, c in value}
        elif kind is kinds.SUBPATTERN:
            strings, inside = _read(value[3])
        elif kind is kinds.BRANCH:
            read = [_read(branch) for branch in value[1]]
            strings = set().union(*(s for s, _ in read)) if all(s is not None for s, _ in read) else None
            inside = frozenset().union(*(a for _, a in read))
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT):
            low, high, part = value
            strings, inside = _read(part)
            strings = strings | {""} if strings is not None and (low, high) == (0, 1) else strings if (low, high) == (1, 1) else None
            inside = inside if low else ANY
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a in run for b in strings}
        else:
            known = _both(_both(known, _trigrams(run)), inside)
            run, whole = {""}, False
    return (run if whole else None), _both(known, _trigrams(run))


def trigram_query(pattern: str) -> list[list[str]]:
    """The trigrams (lower-cased) that a match of ``pattern`` contains: all of one alternative.

    Empty if some match need not contain any.
    """
    alternatives = _read(syntax.parse(pattern))[1]
    if frozenset() in alternatives:
        return []
    least = {a for a in alternatives if not any(b < a for b in alternatives)}
    return sorted(sorted(a) for a in least)


def trigram_postings(texts: DataFrame, key: list[str], trigrams: list[str]) -> DataFrame:
    """(key, trigram): the texts that contain each of ``trigrams``, in any letter case."""
    present = bound(F.lower("text"), lambda low: F.array_compact(F.array(*(
        F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams))))
    return texts.select(*key, F.explode(present).alias("trigram")).distinct()


def candidates(texts: DataFrame, key: list[str], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(key, kinds): the rules, by name, whose trigram query each text meets. Texts meeting none are left out."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    wanted = sorted({t for query in queries.values() for each in query for t in each})
    posted = trigram_postings(texts, key, wanted).groupBy(*key).agg(F.collect_set("trigram").alias("found"))
    met = [
        F.when(reduce(Column.__or__, (
            F.size(F.array_intersect("found", F.array(*map(F.lit, each)))) == len(each) for each in query)), F.lit(kind))
        for kind, query in queries.items() if query
    ]
    return posted.select(*key, F.array_compact(F.array(*met)).alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule) -> Column:
    """Array of (start, end, kind) of a rule's matches, leftmost first and not overlapping.

    Positions count characters from 0; the end is exclusive. The pieces between
    the matches and the matches themselves add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    # a run of one set of characters is matched whole or not at all, so its least length can be part of the pattern
    run = re.fullmatch(r"(\w*)(\[[^]]+\])\+", rule.pattern)
    if run:
        pattern = F.lit(f"{run[1]}{run[2]}{{{max(1, rule.shortest - len(run[1]))},}}")
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matched = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    counted = matched if rule.group == 0 else F.transform(
        F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, each: Column) -> Column:
        begin = state["at"] + each["gap"]
        span = F.struct(begin.alias("start"), (begin + each["length"]).alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(each["counted"] >= rule.shortest, F.array(span)).otherwise(
            F.array().cast(SPANS))
        return F.struct((begin + each["length"]).alias("at"), F.concat(state["found"], kept).alias("found"))

    each = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(matched)).alias("gap"), matched.alias("length"), counted.alias("counted"))
    return F.aggregate(each, start, step, lambda state: state["found"])


def _scanned(documents: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, Column]:
    """``documents`` (as d) joined to the rules each text is a candidate for, and the column of its spans."""
    key = ["id", "hash"]
    texts = documents.select("text", F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    joined = documents.alias("d").join(
        candidates(texts, key, rules).alias("f"),
        F.col("d.doc_id").eqNullSafe(F.col("f.id")) & (F.xxhash64("d.text") == F.col("f.hash")), "left")
    text = F.coalesce(F.col("d.text"), F.lit(""))
    spans = F.concat(*(
        rule_spans(text, r) if not trigram_query(r.pattern)
        else F.when(F.array_contains("f.kinds", r.kind), rule_spans(text, r)).otherwise(F.array().cast(SPANS))
        for r in rules))
    order = F.create_map(*itertools.chain(*((F.lit(r.kind), F.lit(k)) for k, r in enumerate(rules))))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return joined, F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with a column ``spans``: array of (start, end, kind) by start, then in the rules' order.

    Null and empty texts have no spans. Other columns stay as they are; one that
    is already named spans is replaced.
    """
    joined, spans = _scanned(documents, rules)
    return joined.select(*(F.col(f"d.`{c}`") for c in documents.columns if c != "spans"), spans.alias("spans"))


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by a mark; all other columns stay as they are."""
    joined, spans = _scanned(documents, rules)
    text = bound(spans, lambda s: redacted(F.col("d.text"), s))
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns))


def spans_text(spans: Column) -> Column:
    """Spans written as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with the characters of all spans replaced by one mark per run of overlapping spans."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"], F.struct(
            span["end"].alias("at"), F.concat(done["out"], gap, F.lit("[secret]")).alias("out"))
        ).otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out")))

    whole = F.aggregate(spans, state, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
