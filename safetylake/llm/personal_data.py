"""Personal data in texts: fixed patterns, and identifiers found by the company they keep."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetylake.llm.frames import cut

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Digit runs are taken whole and from their first digit, so no digit is looked at twice.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Groups of digits joined by marks or single blanks, or else a word with a digit or an @.
CANDIDATE = re.compile(r"(?<![^\x20\x09-\x0D(\"'])[+(]?[0-9][0-9().-]*+(?:\x20[0-9(][0-9().-]*+)*(?![^\x20\x09-\x0D,;:!?\"'])"
                       r"|[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
MOST_DIGITS = 15  # of a phone number; longer runs are lists, and their words are taken one by one
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    values = [int(c) for c in reversed(number)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, which finds what a search from the left finds, in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the fixed patterns match, by kind and start."""
    spans = [(0, a, b) for a, b in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(number := digits(m[0])) <= 19 and passes_luhn(number):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(digits(m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def form_of(value: str) -> str:
    """What a value must share with known identifiers: an @, four parts, or as many digits as a phone or a card."""
    if "@" in value:
        return "@"
    return "address" if ADDRESS.fullmatch(value) else "phone" if len(digits(value)) <= 12 else "card"


def _neighbour(word: str) -> str:
    return re.sub("[0-9]+", "9", word.lower())


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Places of words and digit groups that may be identifiers, from left to right, without marks around them."""
    for run in CANDIDATE.finditer(text):
        alone = " " not in run[0] or len(digits(run[0])) <= MOST_DIGITS
        for m in [run] if alone else WORD.finditer(text, *run.span()):
            a = m.start() + len(m[0]) - len(m[0].lstrip("(\"'"))
            if text[a - 1:a] == "(" and ")" in text[a:m.end() - 1]:
                a -= 1  # the bracket belongs to an area code
            b = m.start() + len(m[0].rstrip(".,;:!?)\"'"))
            if "@" in text[a:b] or len(digits(text[a:b])) >= 7:
                yield a, b


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Known identifiers and look-alikes, each with the patterns that its surroundings give.

    A look-alike is a word with an @, or a word or groups of digits with at least seven digits, that no span touches. Its
    patterns are the word before it, and the word after it, each with the value's form.
    """
    places = list(spans)
    taken = sorted((a, b) for _, a, b in spans)
    at = reach = 0
    for a, b in candidates(text):
        while at < len(taken) and taken[at][0] < b:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= a:
            places.append((-1, a, b))
    found = []
    for kind, a, b in places:
        before = WORD.findall(text, max(0, a - 80), a)[-1:] or ["^"]
        after = WORD.search(text, b, b + 80)
        after_word = after[0] if after else "$"
        form = form_of(text[a:b])
        found.append({"kind": kind, "start": a, "end": b, "value": text[a:b].lower(),
                      "patterns": [f"{_neighbour(before[0])} < {form}", f"{form} > {_neighbour(after_word)}"]})
    return found


MENTION = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()),
                     ("patterns", pa.list_(pa.string()))])


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            spans = fixed_spans(text)
            found.append(mentions(text, spans) if spans or CANDIDATE.search(text) else [])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(MENTION))],
                                         ["doc_id", "found"])


def _discover(seen: DataFrame, rounds: int, support: int, confidence: float) -> DataFrame:
    """(value, kind) of unknown values that trusted patterns point to.

    ``seen`` has (value, kind, pattern), kind -1 where unknown. A pattern speaks for a kind with
    the share of its distinct values that are known to be of that kind, and is trusted from
    ``support`` values and a share of ``confidence`` on. Unknown values are accepted when the
    doubts left by all their trusted patterns multiply to 1 - ``confidence`` or less, and
    count as known in the next round.
    """
    edges = cut(seen.groupBy("value", "pattern").agg(F.max("kind").alias("kind")))
    for _ in range(rounds):
        sizes = edges.groupBy("pattern").agg(F.count("*").alias("n"))
        trusted = (edges.where("kind >= 0").groupBy("pattern", "kind").agg(F.count("*").alias("known"))
                   .join(sizes, "pattern").withColumn("share", F.col("known") / (F.col("n") + 1))
                   .where((F.col("known") >= support) & (F.col("share") >= confidence)))
        doubt = F.exp(F.sum(F.log(1 - F.col("share"))))
        accepted = (edges.where("kind < 0").drop("kind").join(trusted, "pattern").groupBy("value", "kind")
                    .agg(doubt.alias("doubt")).where(F.col("doubt") <= 1 - confidence)
                    .groupBy("value").agg(F.min_by("kind", F.struct("doubt", "kind")).alias("new")))
        edges = cut(edges.join(accepted, "value", "left")
                    .select("value", "pattern", F.greatest("kind", F.coalesce("new", F.lit(-1))).alias("kind")))
    return edges.where("kind >= 0").select("value", "kind").distinct()


def find_personal_data(docs: DataFrame, *, rounds: int = 3, support: int = 5, confidence: float = 0.8,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every document: counts by kind, a digest of fixed spans, and all spans.

    Fixed patterns find emails, ip addresses, payment cards and phone numbers. They seed a graph
    of values and the words around them; over some rounds, patterns that nearly always stand by
    one kind of identifier lead to values that no fixed pattern knows, and those to further
    patterns. Only such surroundings, never the values' texts, pass between documents.

    Returns doc_id, n_email, n_ip, n_card, n_phone (fixed spans), base_sha256 and spans:
    ``kind:start:end`` by kind and start, joined by commas, in code points with the end
    exclusive. Null and empty texts hold nothing. Repeated rows and null ids each keep a row.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = rows.mapInArrow(_mentions, "doc_id long, found array<struct<kind int, start int, end int, "
                                       "value string, patterns array<string>>>")
    found = cut(found.withColumn("row", F.monotonically_increasing_id()))
    each = found.select("row", F.explode("found").alias("m")).select("row", "m.*")
    seen = each.select("value", "kind", F.explode("patterns").alias("pattern"))
    discovered = _discover(seen, rounds, support, confidence).withColumnRenamed("kind", "new")
    added = (each.where("kind < 0").join(discovered, "value").groupBy("row")
             .agg(F.collect_list(F.struct(F.col("new").alias("kind"), "start", "end")).alias("added")))
    base = F.transform(F.filter("found", lambda m: m["kind"] >= 0),
                       lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return (found.join(added, "row", "left").withColumn("base", base)
            .select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                    listed(F.when(F.col("added").isNull(), F.col("base"))
                           .otherwise(F.concat("base", "added"))).alias("spans")))
