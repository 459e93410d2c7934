"""Find personal data in texts, and blank it out.

Addresses and numbers with a fixed, checkable form are always found. Other text
that resembles them is proposed generously, with overlaps, and boosted trees
decide from its form and its surroundings. They learn from the corpus itself. The
examples for yes are found addresses and phone numbers, rewritten in their places as
people write them without the checkable sign: "name [at] mail.com", "(555) 123-4567".
The examples for no are the same rewritten as dates, decimals and the like, and
proposals of any form that no example for yes has.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changemart.llm.boosted_trees import BoostedTrees, boost_table, threshold_of_table
from changemart.llm.steps import written

KINDS = ("email", "ip", "card", "phone")
#: Kinds that only the model finds.
LEARNED = ("address", "number")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Generous proposals: anything around an at sign, spelled out or not, and any longer group of digits.
PROPOSALS = (
    ("address", re.compile(r"[^\s@]{1,64}(?:@| ?[\[(]at[\])] ?)[^\s@]{1,255}")),
    ("number", re.compile(r"\+?\(?[0-9](?:[ ().\-/]{0,2}[0-9]){7,24}")),
)
AT = re.compile(r"@|[\[(]at[\])]")
CUES = ("tel", "phone", "call", "fax", "mobile", "card", "visa", "account", "mail", "contact", "ip", "id", "order", "no", "token", "key")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right: what stands before an at sign, and a domain with a dot behind it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def ips(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers up to 255 with dots between; a longer row of numbers is taken four by four."""
    for run in DOTTED.finditer(text):
        parts = list(re.finditer("[0-9]+", run[0]))
        for i in range(0, len(parts) - 3, 4):
            if all(len(p[0].lstrip("0")) <= 3 and int(p[0].lstrip("0") or 0) <= 255 for p in parts[i : i + 4]):
                yield run.start() + parts[i].start(), run.start() + parts[i + 3].end()


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def checked_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of everything whose form can be checked, sorted."""
    spans = [(a, 0, b) for a, b in emails(text)] + [(a, 1, b) for a, b in ips(text)]
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((found.start(), 2, found.end()))
    for found in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, found[0])) <= 15:
            spans.append((found.start(), 3, found.end()))
    return sorted(spans)


def features(text: str, start: int, end: int) -> list[int]:
    """Form of a span and what surrounds it, as numbers from 0 to 63."""
    span, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 1]
    groups, domain = re.findall("[0-9]+", span), AT.split(span)[-1]
    cue = re.findall(r"[^\W\d_]+", before.lower())[-1:]
    values = (
        len(span), sum(map(len, groups)), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        sum(map(str.isalpha, span)), domain.count("."), span.count("-"), span.count(" "), span.count("@"), span.count("("),
        span.startswith("+"), int(groups[0][0]) if groups else 10, len(span) - span.rfind("."),
        CUES.index(cue[0]) + 1 if cue and cue[0] in CUES else 0,
        " \n=:\"'#(/+".find(before[-1:]) + 1 if before else 0, " \n.,;)\"'/".find(after) + 1 if after else 0,
    )
    return [min(63, int(v)) for v in values]


def take(taken: bytearray, start: int, end: int) -> bool:
    """Mark a span of a text as taken, unless part of it is."""
    if 1 in taken[start:end]:
        return False
    taken[start:end] = b"\1" * (end - start)
    return True


def proposals(text: str, checked: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of everything that resembles personal data and touches no checked span."""
    taken = bytearray(len(text))
    for a, _, b in checked:
        taken[a:b] = b"\1" * (b - a)
    for kind, pattern in enumerate(PROPOSALS, len(KINDS)):
        if kind == len(KINDS) and "@" not in text and "at]" not in text and "at)" not in text:
            continue
        for found in pattern[1].finditer(text):
            if 1 not in taken[found.start() : found.end()]:
                yield kind, found.start(), found.end()


def rewritten(span: str, kind: int) -> Iterator[tuple[str, bool]]:
    """An e-mail address or phone number in forms that no check knows, and in forms that only look like it."""
    if KINDS[kind] == "email":
        local, _, domain = span.partition("@")
        name, labels = re.split("[._%+-]", local)[0] or local, domain.split(".")
        for at in (" [at] ", "[at]", " (at) ", "(at)"):  # long and short ones of each, so that length does not decide
            yield local + at + domain, True
            yield name + at + ".".join(labels[-2:]), True
            yield local + at + "".join(labels), False
            yield name + at + labels[0], False
    elif KINDS[kind] == "phone":
        country, *groups = re.findall("[0-9]+", span)
        digits = country + "".join(groups)
        if len(groups) > 1:
            yield span[1:], True
            yield f"({groups[0]}) {'-'.join(groups[1:])}", True
            yield from ((mark.join(groups), True) for mark in "-. ")
        yield digits, False
        yield f"{digits[0]}.{digits[1:]}", False
        yield f"{digits[:2]}.{digits[2:4]}.{digits[4:8]}", False
        yield f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}", False
        yield f"{digits[:4]}-{digits[4:6]}-{digits[6:8]} {digits[-2:]}", False


def shape(span: str) -> str:
    """A number with its digits made equal; of an address, how its at sign is written and whether a dot follows."""
    at = AT.search(span)
    return at[0] + "." * ("." in span[at.end() :]) if at else re.sub("[0-9]", "9", span)


def examples(text: str, checked: list[tuple[int, int, int]], proposed: list[tuple[int, int, int]]) -> Iterator[tuple]:
    """(features, answer, shape, number to keep it out of training by); the answer for what the text itself proposes is NULL."""
    for kind, a, b in proposed:
        yield features(text, a, b), None, shape(text[a:b]), crc32(text[max(0, a - 24) : b + 24].encode("utf-8", "replace"))
    for a, kind, b in checked:
        before, after = text[max(0, a - 24) : a], text[b : b + 1]
        for form, answer in rewritten(text[a:b], kind):
            if any(pattern.fullmatch(form) for _, pattern in PROPOSALS):
                place = len(before), len(before) + len(form)
                yield features(before + form + after, *place), answer, shape(form), crc32((before + form).encode("utf-8", "replace"))


SPANS = "array<struct<kind:int,start:int,end:int>>"
PROPOSED = "array<struct<kind:int,start:int,end:int,features:array<int>>>"
EXAMPLES = "array<struct<features:array<int>,answer:boolean,shape:string,mark:bigint>>"


def fitted(found: DataFrame, precision: float) -> tuple[BoostedTrees | None, float]:
    """Trees and the lowest score to accept, from all examples; a quarter, by hash, is kept out of training for the score."""
    rows = found.select(F.explode("examples").alias("x")).select("x.*").distinct()  # a repeated text teaches once
    # Proposals in a form that personal data is written in may be just that: they teach nothing.
    written_so = rows.filter("answer").select("shape").distinct()
    taught = rows.filter("answer is not null").unionByName(rows.filter("answer is null").join(written_so, "shape", "left_anti"))
    held = F.pmod(F.xxhash64("mark"), F.lit(4)) == 0
    alike = taught.groupBy("features", F.coalesce("answer", F.lit(False)).cast("int").alias("answer"), held.alias("held"))
    examples = written(alike.agg(F.count("*").alias("weight")), "personal_data_examples")
    used = examples.filter(~F.col("held"))
    if used.select("answer").distinct().count() < 2:
        return None, 2.0
    trees = boost_table(used)
    return trees, threshold_of_table(trees, examples.filter("held"), precision)


def with_columns(rows: DataFrame, keep: list[str], ddl: str) -> T.StructType:
    """The schema of the columns ``keep`` of a table and of those that ``ddl`` names."""
    return T.StructType(rows.select(*keep).schema.fields + T.StructType.fromDDL(ddl).fields)


def examined(
    docs: DataFrame, precision: float, text_col: str, keep: list[str]
) -> tuple[DataFrame, Callable[[list[dict], list[dict]], list[dict]]]:
    """Every row's ``checked`` and ``proposed`` spans beside the columns ``keep``, and what selects a text's spans from both."""
    read = docs.select(*keep, F.col(text_col).alias("_text"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checked, proposed, taught = [], [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                text = text or ""
                own = checked_spans(text)
                like = list(proposals(text, own))
                checked.append([dict(kind=kind, start=a, end=b) for a, kind, b in own])
                proposed.append([dict(kind=kind, start=a, end=b, features=features(text, a, b)) for kind, a, b in like])
                taught.append([dict(zip(("features", "answer", "shape", "mark"), x)) for x in examples(text, own, like)])
            i, struct = pa.int32(), pa.struct
            spans = [("kind", i), ("start", i), ("end", i)]
            example = [("features", pa.list_(i)), ("answer", pa.bool_()), ("shape", pa.string()), ("mark", pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array(checked, pa.list_(struct(spans))),
                    pa.array(proposed, pa.list_(struct([*spans, ("features", pa.list_(i))]))),
                    pa.array(taught, pa.list_(struct(example))),
                ],
                [*keep, "checked", "proposed", "examples"],
            )

    looked = read.mapInArrow(look, with_columns(read, keep, f"checked {SPANS}, proposed {PROPOSED}, examples {EXAMPLES}"))
    found = written(looked, "personal_data")
    trees, least = fitted(found, precision)

    def select(checked: list[dict], proposed: list[dict]) -> list[dict]:
        chosen = [(s["start"], s["kind"], s["end"]) for s in checked]
        scores = trees.probability(np.array([p["features"] for p in proposed])) if trees and proposed else []
        taken = bytearray(max((p["end"] for p in proposed), default=0))
        for score, p in sorted(zip(scores, proposed), key=lambda x: (-x[0], x[1]["start"])):
            if score >= least and take(taken, p["start"], p["end"]):
                chosen.append((p["start"], p["kind"], p["end"]))
        return [{"kind": kind, "start": a, "end": b} for a, kind, b in sorted(chosen)]

    return found.drop("examples"), select


def personal_data(
    docs: DataFrame,
    precision: float = 0.98,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``checked`` and ``spans`` to every row: arrays of (kind, start, end), in code points, end exclusive.

    ``checked`` holds what passes the checks. ``spans`` adds what the trees select
    beside it: proposals above the score from which on at least ``precision`` of the
    examples kept out of training were right. All other examples of the corpus train the
    trees. Columns named in ``keep`` (default: the id) stay.

    A NULL or empty text has no spans; repeated rows each get theirs. Where no text
    has a checked address or phone number, nothing is added.
    """
    keep = [id_col] if keep is None else keep
    found, select = examined(docs, precision, text_col, keep)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = list(map(select, *(c.to_pylist() for c in batch.columns[-2:])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(spans, batch.schema.field("checked").type)], [*keep, "checked", "spans"]
            )

    return found.mapInArrow(add, with_columns(found, keep, f"checked {SPANS}, spans {SPANS}"))


def span_list(spans: str) -> F.Column:
    """Spans as text, ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS + LEARNED))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def without_personal_data(
    docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars", precision: float = 0.98
) -> DataFrame:
    """All rows, with every span in the text replaced by its kind in angle brackets.

    Overlapping spans are replaced together, by the kind of the first. ``length_col``, if
    the table has it, is set to the new length.
    """
    columns = docs.columns
    rows = docs.select(F.struct(*(F.col(c) for c in columns)).alias("row"), F.col(text_col).alias("text"))
    found, select = examined(rows, precision, "text", ["row", "text"])

    def blank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, checked, proposed in zip(*(c.to_pylist() for c in batch.columns[1:])):
                parts, end = [], 0
                for s in select(checked, proposed):
                    if s["start"] >= end:
                        parts += [text[end : s["start"]], f"<{(KINDS + LEARNED)[s['kind']].upper()}>"]
                    end = max(end, s["end"])
                texts.append(text and "".join(parts) + text[end:])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    clean = found.mapInArrow(blank, found.select("row", "text").schema)
    changed = {text_col: F.col("text")}
    if length_col in columns:
        changed[length_col] = F.length("text").cast(docs.schema[length_col].dataType)
    return clean.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in columns))
