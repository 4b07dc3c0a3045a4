"""Secret scanning with a trigram inverted index, in DataFrame operations only.

Every rule is a regular expression. From it follows which trigrams a matching
text must hold; the documents that hold them are found by intersecting the
trigrams' posting lists, and only those are searched with the expression.
Rules without such trigrams search every document.
"""

from __future__ import annotations

import re._parser as regex_parser
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmap.llm.common import fresh, stored

#: Documents whose ids share a posting list, about; longer lists would not fit a task.
LIST_ROWS = 20_000
#: The type of a text's spans.
SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"
#: What a redacted secret becomes.
REDACTED = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The first three are the base kinds; the others are the published forms of access keys and key files.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def required_trigrams(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case trigrams that a match's lower-cased text must hold.

    A list of conditions that all hold; each is a list of alternatives, of
    which one holds; an alternative is a set of trigrams, all present. An empty
    list means that the pattern requires none.
    """
    conditions: list[list[frozenset[str]]] = []

    def require(strings: set[str]) -> None:
        sets = {frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            conditions.append([s for s in sorted(sets, key=sorted) if not any(t < s for t in sets)])

    def strings_of(items) -> set[str] | None:
        """All strings of a part of the pattern, if they are few."""
        found = {""}
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                part = {chr(value).lower()}
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                part = {chr(v).lower() for _, v in value}
            elif name == "SUBPATTERN":
                part = strings_of(value[3])
            elif name == "BRANCH":
                parts = [strings_of(b) for b in value[1]]
                part = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and value[1] <= 1:
                part = strings_of(value[2])
                part = None if part is None else part | ({""} if value[0] == 0 else set())
            else:
                part = None
            if part is None or len(found) * len(part) > 64:
                return None
            found = {a + b for a, b in product(found, part)}
        return found

    run = {""}
    for item in regex_parser.parse(pattern):
        part = strings_of([item])
        if part is None or len(run) * len(part) > 64:
            require(run)
            run = part or {""}
        else:
            run = {a + b for a, b in product(run, part)}
    require(run)
    return conditions


def build_index(docs: DataFrame, key: str, trigrams: list[str]) -> DataFrame:
    """Posting lists (part, trigram, ids): the ``key`` of the documents whose lower-cased text holds a trigram.

    Documents are dealt over parts by their key, so that no list grows with the input.
    """
    parts = docs.count() // LIST_ROWS + 1
    lower = docs.select(key, F.lower("text").alias("text"))
    held = F.filter(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]), lambda t: t.isNotNull())
    return (lower.select(key, F.explode(held).alias("trigram"))
            .groupBy(F.pmod(F.hash(key), F.lit(parts)).alias("part"), "trigram").agg(F.collect_set(key).alias("ids")))


def _candidates(index: DataFrame, conditions: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """Per key the rules whose conditions its document meets: posting lists are intersected and united part by part."""
    lists = index.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "ids"))).alias("lists"))
    none = F.array().cast("array<long>")

    def matching(rule: list[list[frozenset[str]]]) -> Column:
        either = [reduce(F.array_union, [reduce(F.array_intersect, [F.coalesce(F.col("lists")[t], none) for t in sorted(every)])
                                         for every in condition]) for condition in rule]
        return reduce(F.array_intersect, either)

    found = reduce(DataFrame.union, [
        lists.select(F.explode(matching(rule)).alias("key"), F.lit(kind).alias("kind")) for kind, rule in conditions.items()])
    return found.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule, order: int) -> Column:
    """Array of (start, place of the kind, end, kind) of a rule's matches, in characters from 0, end exclusive.

    What stands between matches comes from splitting, so their places are running sums of lengths.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
    none = F.array().cast(SPANS)

    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["gap"])
        end = begin + F.coalesce(F.length(match["all"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        keep = F.coalesce(F.length(match["part"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def in_parts(matches: Column) -> Column:
        # Adding to an array copies it, so n matches are gathered in parts of about the root of n.
        width = F.ceil(F.sqrt(F.size(matches))).cast("int")

        def add_part(state: Column, first: Column) -> Column:
            return F.aggregate(F.slice(matches, first, width), F.struct(state["at"].alias("at"), none.alias("spans")), add,
                               lambda s: F.struct(s["at"].alias("at"), F.concat(state["parts"], F.array(s["spans"])).alias("parts")))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
        return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(matches), width), start, add_part)["parts"])

    # As an element of an array the matches have a name, and are found once.
    return F.transform(F.array(found), in_parts)[0]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with one more column, an array of spans (start, place, end, kind) ordered by start and rule.

    The column is named ``spans``, with underscores before it if ``docs`` has
    one of that name. Positions count characters; matches of one rule don't
    overlap. A null or empty text has no spans. Repeated rows and null ids are
    searched like others.
    """
    conditions = {r.kind: c for r in rules if (c := required_trigrams(r.pattern))}
    spans, key, kinds = fresh(docs, "spans"), fresh(docs, "_key"), fresh(docs, "_kinds")
    # The key stands for the text, so equal ids or none at all do no harm.
    keyed = docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("string"), F.col("text")))
    text = F.coalesce(F.col("text"), F.lit(""))
    if conditions:
        trigrams = sorted({t for rule in conditions.values() for condition in rule for every in condition for t in every})
        index = build_index(keyed.select(F.col(key).alias("key"), text.alias("text")), "key", trigrams)
        found = stored(_candidates(index, conditions), "secret-candidates")
        keyed = keyed.join(found.select(F.col("key").alias(key), F.col("kinds").alias(kinds)), key, "left")
    else:
        keyed = keyed.withColumn(kinds, F.lit(None).cast("array<string>"))
    none = F.array().cast(SPANS)
    found = []
    for order, rule in enumerate(rules):
        searched = F.array_contains(kinds, rule.kind) if rule.kind in conditions else F.lit(True)
        found.append(F.when(searched & F.col("text").rlike(rule.pattern), _spans(rule, order)).otherwise(none))
    return keyed.withColumn(spans, F.array_sort(F.concat(*found))).select(*docs.columns, spans)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``REDACTED``, and n_chars, if there, counted anew.

    Overlapping secrets become one. Rows without secrets stay as they are.
    """
    spans = fresh(docs, "spans")
    found = find_secrets(docs, rules)
    text = F.col("text")
    none = F.array().cast("array<string>")
    # A long text is cut part by part, about the root of its number of secrets in each, so that no step walks through all of it.
    width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(spans))).cast("int"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(state["part"], state["at"] - state["base"] + 1, span["start"] - state["at"])
        pieces = F.when(span["start"] >= state["at"], F.concat(state["pieces"], F.array(gap, F.lit(REDACTED)))).otherwise(state["pieces"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["base"].alias("base"), state["part"].alias("part"),
                        pieces.alias("pieces"))

    def cut_part(state: Column, first: Column) -> Column:
        some, base = F.slice(spans, first, width), state["at"]
        part = F.substring(text, base + 1, F.array_max(F.transform(some, lambda s: s["end"])) - base)
        begin = F.struct(base.alias("at"), base.alias("base"), part.alias("part"), none.alias("pieces"))
        return F.aggregate(some, begin, cut, lambda s: F.struct(
            s["at"].alias("at"), F.concat(state["done"], F.array(F.array_join(s["pieces"], ""))).alias("done")))

    clean = F.aggregate(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(spans)), width), F.struct(F.lit(0).alias("at"), none.alias("done")),
                        cut_part, lambda s: F.concat(F.array_join(s["done"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    changed = F.size(spans) > 0
    columns = {"text": F.when(changed, clean).otherwise(text)}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(changed, F.length(clean).cast(kind)).otherwise(F.col("n_chars"))
    return found.withColumns(columns).select(docs.columns)
