"""Find and redact personal data: fixed formats, and look-alikes that boosted trees accept.

Everything here is DataFrame and SQL functions; texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlane.llm.tables import saved

KINDS = ("email", "ip", "card", "phone", "lookalike")

#: A match may start after any other character, or right where the last match ended. Possessive
#: repeats then read every character once, whatever the length of a run.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Runs of fewer than 14 digits cannot be cards and are left out by the pattern.
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators of look-alikes take anything shaped like a number to dial, a card or a written-out address.
PROPOSALS = {
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9][0-9().\x20-]{7,24}[0-9](?![A-Za-z0-9])",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{2,40}\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z]{2,10}(?![A-Za-z0-9])",
}
#: What a text must hold for a pattern to match at all; found much faster than the pattern fails.
_NEEDED = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9]", "phone": "[+][0-9]", "number": "[0-9]", "address": "@|at[)\\]]"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_HINTS = r"(?i)(?:tel|phone|call|fax|mobile|card|iban|mail|contact|reach|address)[^A-Za-z]{0,4}$"
CONTEXT = 16


def occurrences(text: Column, pattern: str, needed: str = "") -> Column:
    """``start, end, found`` of each match, in characters with the end excluded.

    Texts in which nothing matches ``needed`` are taken to have no match.
    """
    matches = F.regexp_extract_all(F.when(text.rlike(needed), text).otherwise(""), F.lit(pattern), F.lit(0))
    # The text between the matches gives their places; most texts have no match and are not split.
    between = F.when(F.size(matches) > 0, F.split(text, pattern, -1)).otherwise(F.array(F.lit("")))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))
    pairs = F.arrays_zip(between.alias("between"), matches.alias("found"))
    complete = F.filter(pairs, lambda pair: pair["found"].isNotNull())
    return F.aggregate(complete, first, add, lambda state: state["spans"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers: every second digit from the right counts double."""
    back = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(back, place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    count = F.length(_digits(found))
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(count.between(14, 19), passes_luhn(_digits(found))).otherwise(F.lit(False))
    return count.between(10, 15) if kind == "phone" else F.lit(True)


def fixed_formats(text: Column) -> Column:
    """``start, place, end`` of e-mail and IP addresses, cards and phone numbers; place is the kind's."""
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        kept = F.filter(occurrences(text, pattern, _NEEDED[kind]), _keeps(kind))
        found.append(F.transform(kept, _placed(place)))
    return F.array_sort(F.concat(*found))


def _keeps(kind: str):
    return lambda span: _holds(kind, span["found"])


def _placed(place: int):
    return lambda span: F.struct(span["start"].alias("start"), F.lit(place).alias("place"), span["end"].alias("end"))


def _proposed(text: Column) -> Column:
    """Candidate spans with the characters around them."""

    def around(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT, F.lit(0))
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            span["found"].alias("found"),
            F.substring(text, first + 1, span["start"] - first).alias("before"),
            F.substring(text, span["end"] + 1, F.lit(4)).alias("after"),
        )

    return F.transform(F.concat(*[occurrences(text, pattern, _NEEDED[name]) for name, pattern in PROPOSALS.items()]), around)


def _features(candidates: DataFrame) -> DataFrame:
    """Format and context as numbers. The signs that the fixed formats test for are left out."""
    count = lambda pattern: F.size(F.regexp_extract_all("found", F.lit(pattern), F.lit(0))).cast("double")
    return candidates.withColumns(
        {
            "f_length": F.length("found").cast("double"),
            "f_digits": count("[0-9]"),
            "f_letters": count("[A-Za-z]"),
            "f_groups": count("[0-9]+"),
            "f_brackets": count("[()]"),
            "f_dots": count("[.]"),
            "f_dashes": count("-"),
            "f_spaces": count("\\x20"),
            "f_at": count("@"),
            "f_longest": F.array_max(F.transform(F.regexp_extract_all("found", F.lit("[0-9]+"), F.lit(0)), F.length)).cast("double"),
            "f_hint": F.col("before").rlike(_HINTS).cast("double"),
            "f_after_number": F.col("before").rlike(r"[0-9][^A-Za-z]{0,3}$").cast("double"),
            "f_before_number": F.col("after").rlike(r"^[^A-Za-z]{0,3}[0-9]").cast("double"),
        }
    ).na.fill(0.0)


@dataclass(frozen=True)
class Acceptance:
    """Trees that grade candidates, and the least probability to accept one."""

    trees: PipelineModel
    threshold: float


def _graded(trees: PipelineModel, features: DataFrame) -> DataFrame:
    return trees.transform(features).withColumn("chance", vector_to_array("probability")[1])


def learn_acceptance(candidates: DataFrame, precision: float = 0.99) -> Acceptance | None:
    """Train boosted trees on all different candidates.

    A candidate that overlaps a span of a fixed format is an example of personal data, any other is
    not. The threshold is calibrated on a third of them, by a hash of their content, that the trees did not see: the lowest
    that keeps ``precision`` there. Without examples of both sorts, or without such a threshold,
    there is nothing to accept by.
    """
    distinct = candidates.dropDuplicates(["found", "before", "after"])
    order = F.xxhash64("found", "before", "after")
    chosen = saved(_features(distinct.withColumn("order", order)), "pii-candidates")
    seen = F.pmod("order", F.lit(3)) > 0
    labels = {row.label: row["count"] for row in chosen.where(seen).groupBy("label").count().collect()}
    if len(labels) < 2 or min(labels.values()) < 20:
        return None
    names = [name for name in chosen.columns if name.startswith("f_")]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    trees = GBTClassifier(labelCol="label", maxIter=8, maxDepth=4, seed=7)
    fitted = trees.fit(assembler.transform(chosen.where(seen)))
    model = PipelineModel([assembler, fitted])
    grade = F.floor(F.col("chance") * 100).cast("int").alias("grade")
    rows = _graded(model, chosen.where(~seen)).groupBy(grade).agg(F.sum("label").alias("true"), F.count("*").alias("all")).collect()
    threshold, true, total = None, 0.0, 0
    for row in sorted(rows, key=lambda row: -row.grade):
        true, total = true + row.true, total + row.all
        if true >= precision * total:
            threshold = row.grade / 100
    return None if threshold is None or threshold < 0.5 else Acceptance(model, threshold)


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every whole text: ``kind, start, end``, by start and then by kind.

    Null and empty texts have no spans. Fixed formats always count. A look-alike that the trees
    accept is added when it does not touch one of them.
    """
    text = F.coalesce("text", F.lit(""))
    found = saved(docs.select("doc_id", fixed_formats(text).alias("fixed"), _proposed(text).alias("proposed")), "pii-spans")
    touches = F.exists("fixed", lambda s: (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start")))
    candidates = found.select("doc_id", "fixed", F.explode("proposed").alias("c")).select(
        "doc_id", "c.*", touches.cast("double").alias("label")
    )
    acceptance = learn_acceptance(candidates)
    fixed = found.select("doc_id", "fixed")
    if acceptance is None:
        return fixed.select("doc_id", _named("fixed").alias("spans"))
    accepted = _graded(acceptance.trees, _features(candidates.where("label = 0"))).where(
        F.col("chance") >= acceptance.threshold
    )
    place = F.lit(KINDS.index("lookalike"))
    added = accepted.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", place.alias("place"), "end")).alias("added")
    )
    both = F.array_sort(F.concat("fixed", F.coalesce("added", F.array().cast("array<struct<start:int,place:int,end:int>>"))))
    return fixed.join(added, "doc_id", "left").select("doc_id", _named(both).alias("spans"))


def _named(spans: str | Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.transform(
        spans, lambda s: F.struct(F.element_at(names, s["place"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""

    def add(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        piece = F.concat(between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], F.array(piece))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced; all other columns and texts stay as they are."""
    spans = personal_spans(docs).where(F.size("spans") > 0).withColumnRenamed("spans", "found_spans")
    joined = docs.join(spans, "doc_id", "left")
    text = F.when(F.col("found_spans").isNotNull(), redacted(F.col("text"), F.col("found_spans"))).otherwise(F.col("text"))
    return joined.withColumn("text", text).select(*docs.columns)
