"""Find secrets in texts with regular expressions behind a trigram index.

From each rule's pattern follow strings that every match must contain, and from
these a Boolean query over trigrams (``token`` needs ``tok`` and ``oke`` and
``ken``). The index lists, for each trigram of any query, the documents that hold
it. Intersecting the lists leaves a few candidates per rule, and only these are
searched with the pattern. A rule without a mandatory trigram, such as a long run
of hexadecimal digits, searches every text.

All steps are built-in column functions. Positions count characters (code
points); ends are exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import stored
from .columns import id_and_text

MAX_STRINGS = 64
MASK = "[secret]"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched from left to right without overlaps; a match counts if group ``group``
    (0: the whole match) has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]+", 0, 24),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)


def required_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; every match contains a member of each set."""
    found: list[set[str]] = []

    def join(heads: set[str], tails: set[str] | None) -> set[str]:
        """Extend open strings; an unknown part or too many choices closes them."""
        if tails is not None and len(heads) * len(tails) <= MAX_STRINGS:
            return {h + t for h in heads for t in tails}
        found.append(heads)
        return tails if tails is not None else {""}

    def walk(items, outer: bool) -> set[str] | None:
        """The strings a sequence stands for, or None if they are not a short list.

        Only the outer sequence may note a required string: what stands inside
        a branch or an optional part need not be in every match.
        """
        strings = {""}
        for op, value in items:
            name = str(op)
            part = None
            if name == "LITERAL":
                part = {chr(value).lower()}
            elif name == "SUBPATTERN":
                part = walk(value[3], False)
                if part is None and outer:
                    strings = join(strings, None)
                    strings = join(walk(value[3], True) or {""}, None)
                    continue
            elif name == "BRANCH":
                parts = [walk(x, False) for x in value[1]]
                part = None if any(p is None for p in parts) else set().union(*parts)
            elif name == "MAX_REPEAT" and value[0] <= 1 == value[1]:
                part = walk(value[2], False)
                part = part and (part | {""} if value[0] == 0 else part)
            if outer:
                strings = join(strings, part)
            elif part is None or len(strings) * len(part) > MAX_STRINGS:
                return None
            else:
                strings = {s + p for s in strings for p in part}
        return strings

    last = walk(re._parser.parse(pattern), True)
    return [s for s in [*found, last or {""}] if min(map(len, s)) >= 3]


def trigrams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def trigram_index(docs: DataFrame, wanted: set[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the wanted trigrams; letter case is folded."""
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    held = F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in sorted(wanted)])
    return folded.select("doc_id", F.explode(F.array_compact(held)).alias("trigram"))


def _query(strings: list[set[str]], held: str) -> Column:
    """All sets, in each set any string, of the string all trigrams."""
    holds = lambda s: reduce(Column.__and__, [F.array_contains(held, t) for t in sorted(trigrams(s))])
    return reduce(Column.__and__, [reduce(Column.__or__, [holds(s) for s in sorted(some)]) for some in strings])


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, kinds: documents whose trigrams allow a match of an indexed rule."""
    queries = {r.kind: required_strings(r.pattern) for r in rules}
    queries = {k: q for k, q in queries.items() if q}
    wanted = {t for q in queries.values() for some in q for s in some for t in trigrams(s)}
    held = trigram_index(docs, wanted).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[F.when(_query(q, "held"), F.lit(k)) for k, q in queries.items()]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule, place: int) -> Column:
    """Array of (start, place, kind, end) of a rule's matches in the column ``text``.

    The text is cut into pairs of the gap before a match and the match itself;
    adding up their lengths gives the positions.
    """
    pairs = f"([\\s\\S]*?)({rule.pattern}|\\z)"
    part = lambda k: F.regexp_extract_all("text", F.lit(pairs), F.lit(k))
    lengths = F.arrays_zip(F.transform(part(1), F.length).alias("gap"), F.transform(part(2), F.length).alias("size"),
                           F.transform(part(rule.group + 2), F.length).alias("value"))
    kind = "array<struct<start:int,place:int,kind:string,end:int>>"
    state = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"),
                        (start + x["size"]).alias("end"))
        counts = (x["size"] > 0) & (x["value"] >= rule.least)
        return F.struct((start + x["size"]).alias("at"),
                        F.when(counts, F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"))

    return F.aggregate(lengths, state, step, lambda s: s["spans"])


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """``docs`` (columns doc_id and text among others) with an array column ``name``, in place of one so called.

    Each entry has start, place (number of the rule), kind and end, ordered by
    start and rule. Null and empty texts have none. Rows without an id are not
    in the index and are searched with every rule.
    """
    found = stored(candidates(id_and_text(docs), rules), "candidates").toDF("__candidate", "__kinds")
    joined = docs.join(found, docs["doc_id"] == found["__candidate"], "left")
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    arrays = []
    for place, rule in enumerate(rules):
        if required_strings(rule.pattern):
            search = F.col("doc_id").isNull() | F.coalesce(F.array_contains("__kinds", rule.kind), F.lit(False))
        else:
            search = F.col("text").rlike(f"(?:{rule.pattern[:-1]}{{{rule.least},}})" if rule.pattern.endswith("]+")
                                         else rule.pattern)
        arrays.append(F.when(search & F.col("text").isNotNull(), _spans(rule, place)).otherwise(none))
    return joined.withColumn(name, F.array_sort(F.concat(*arrays))).drop("__candidate", "__kinds")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask, and ``n_chars`` brought up to date."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, x: Column) -> Column:
        gap = F.substring("text", s["at"] + 1, x["start"] - s["at"])
        return F.when(x["start"] >= s["at"], F.struct(x["end"].alias("at"), F.concat(s["out"], gap, F.lit(MASK)).alias("out"))
                      ).otherwise(F.struct(F.greatest(s["at"], x["end"]).alias("at"), s["out"].alias("out")))

    clean = F.aggregate("__secrets", start, step, lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text"))))
    found = with_secrets(docs, name="__secrets").withColumn("text", F.when(F.size("__secrets") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(F.size("__secrets") > 0, size).otherwise(F.col("n_chars")))
    return found.select(*docs.columns)
