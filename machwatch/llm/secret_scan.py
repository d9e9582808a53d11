"""Secret scans over an inverted index of trigrams.

Each rule is a regular expression. Strings that every match must contain are read
off the expression and turned into a Boolean trigram query; the postings of its
trigrams are intersected, and only the candidate documents are searched with the
expression. Rules without mandatory trigrams search every document.

Everything is built-in Spark SQL. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and without overlap, whose group
    ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What follows a private key's first line: all up to its last line, or, where that is
#: missing, headers and base64 lines, of which the last may be cut short. Line breaks
#: may be escaped, and lines quoted or indented. Nothing here backtracks over the key.
KEY_GAP = r"""(?:\\+[nrt]|[\s"'>#*|+,])*+"""
KEY_BODY = (r"(?:(?:(?!-----(?:BEGIN|END) )[\s\S])*+-----END [A-Z ]*+-{0,5}+"
            rf"|(?:{KEY_GAP}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{KEY_GAP}[A-Za-z0-9+/]{{24,}}+={{0,2}}+)*+"
            r"""(?:(?:\r?\n|(?:\\+[nr])++|\x20)[\x20\t>#*|"']*+[A-Za-z0-9+/]++={0,2}+(?=[\r\n\\"']|\.\.|-----|\s*+\Z))?+)""")

#: Kinds in the order in which spans of equal start are listed.
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
]
#: Strings of a choice followed at once, at most; a larger choice ends the string.
MAX_CHOICE = 64


def required_strings(pattern: str) -> set[str]:
    """Lower-case strings of which every match holds one; empty if none of three
    or more characters is certain."""
    best: set[str] = set()

    def better(found: set[str]) -> None:
        nonlocal best
        if min(map(len, found)) >= 3 and (not best or min(map(len, found)) > min(map(len, best))):
            best = found

    def choices(item) -> set[str] | None:
        """All strings that one element can match, or None if they are many."""
        op, value = item
        if op is ops.LITERAL:
            return {chr(value).lower()}
        if op is ops.IN and all(o is ops.LITERAL for o, _ in value):
            return {chr(v).lower() for _, v in value}
        if op is ops.SUBPATTERN:
            return sequence(value[3])
        if op is ops.BRANCH:
            parts = [sequence(branch) for branch in value[1]]
            return set().union(*parts) if all(parts) else None
        if op is ops.MAX_REPEAT and value[:2] == (0, 1) and (inner := sequence(value[2])):
            return inner | {""}
        return None

    def sequence(items) -> set[str] | None:
        found = {""}
        for item in items:
            if not (own := choices(item)) or len(found) * len(own) > MAX_CHOICE:
                return None
            found = {a + b for a in found for b in own}
        return found

    run = {""}
    for item in parser.parse(pattern):
        own = choices(item)
        if own and len(run) * len(own) <= MAX_CHOICE:
            run = {a + b for a in run for b in own}
        else:
            better(run)
            run = own or {""}
    better(run)
    return best


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """A Boolean query: a match's document holds all trigrams of one of these
    sets, upper case counted as lower. An empty list: nothing is mandatory."""
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in required_strings(pattern)}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def postings(documents: DataFrame, trigrams: list[str], key: str, text_col: str) -> DataFrame:
    """The inverted index, for the given trigrams: ``trigram`` and document key."""
    low = documents.select(key, F.lower(text_col).alias("_low"))
    present = F.array_compact(F.array(*[F.when(F.contains("_low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select(key, F.explode(present).alias("trigram"))


def candidates(documents: DataFrame, rules: list[Rule], key: str, text_col: str) -> DataFrame:
    """``key`` and ``rules``: the kinds whose trigram query the document meets."""
    terms = [(f"{rule.kind}/{n}", rule.kind, t, len(term))
             for rule in rules for n, term in enumerate(trigram_query(rule.pattern)) for t in term]
    table = documents.sparkSession.createDataFrame(terms, "term string, kind string, trigram string, needed int")
    found = postings(documents, sorted({t[2] for t in terms}), key, text_col)
    return (found.join(F.broadcast(table), "trigram")  # as small as the rules
            .groupBy(key, "term", "kind", "needed").agg(F.count_distinct("trigram").alias("held"))
            .where("held = needed").groupBy(key).agg(F.collect_set("kind").alias("_kinds")))


def find_spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of one rule as an array of (start, order, end, kind)."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), lambda s: F.char_length(s))
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda s: F.char_length(s))
    value = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda s: F.char_length(s))
    matches = F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), whole.alias("size"), value.alias("value"))
    span = "struct<start:int,order:int,end:int,kind:string>"

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        own = F.struct(start.alias("start"), F.lit(order).alias("order"), (start + m["size"]).alias("end"),
                       F.lit(rule.kind).alias("kind")).cast(span)
        return F.struct((start + m["size"]).alias("at"),
                        F.when(m["value"] >= rule.least, F.concat(state["spans"], F.array(own)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{span}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.rlike(text, pattern), F.aggregate(matches, start, step, lambda s: s["spans"])).otherwise(none)


def scan(documents: DataFrame, rules: list[Rule] = RULES, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``spans``: an array of (start, order, end, kind), by start and then by
    the order of ``rules``; empty for null and clean texts.

    Every row is returned. Rows may share a key or have none: the index then
    holds what any of them contains, and each is verified by itself.
    """
    text = F.coalesce(text_col, F.lit(""))
    indexed = [r for r in rules if trigram_query(r.pattern)]
    found = candidates(documents, indexed, key, text_col).withColumnRenamed(key, "_key") if indexed else None
    joined = (documents.join(found, documents[key].eqNullSafe(found["_key"]), "left").drop("_key") if indexed
              else documents.withColumn("_kinds", F.array().cast("array<string>")))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = [F.when(F.array_contains("_kinds", r.kind), find_spans(text, r, i)).otherwise(none) if r in indexed
             else find_spans(text, r, i) for i, r in enumerate(rules)]
    return joined.withColumn("spans", F.sort_array(F.concat(*[F.coalesce(s, none) for s in spans]))).drop("_kinds")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span by ``[kind]``. Of overlapping spans, the first names
    the stretch that they cover together. Null stays null."""
    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.lit("["), s["kind"], F.lit("]")))
                        .otherwise(state["out"]).alias("out"))

    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest))
