"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the regular forms. A semi-Markov conditional random field
adds other spellings, such as phone numbers without a country code: features
of whole spans score every candidate segment, and dynamic programming over
segments of bounded length chooses boundaries and kinds together.
"""

from __future__ import annotations

import hashlib
import json
import math
import random
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm.textio import blocks, map_blocks, read_table, texts_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # number of the kind, start, end (exclusive), in characters

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: A segment has at most so many units; a region reaches so many characters around a digit or at-sign.
MOST_UNITS = 5
REACH = 48
_UNIT = re.compile(r"[^\s,;:!?*$%&#\"'|<>=]+")
_SIGN = re.compile(r"[0-9]|@|[\[(]at[\])]")
_AT = re.compile(r"@|[\[(]at[\])]")


def luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def regular_spans(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost first and without overlaps within a kind, by kind and start."""
    found: list[Span] = []
    at, low = text.find("@"), 0
    while at >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        low = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((0, start, domain.end()))
            low = domain.end()
        at = text.find("@", low)
    if not _DIGIT.search(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255
                                                                for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def span_features(text: str, start: int, end: int) -> list[str]:
    """What a span looks like as a whole, and the word before it."""
    span = text[start:end]
    digits = "".join(_DIGIT.findall(span))
    groups = "-".join(str(min(len(x), 9)) for x in re.findall("[0-9]+", span))
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
    before = text[max(0, start - 12):start].lower().split()
    return ["bias", f"shape {shape[:24]}", f"groups {groups[:16]}", f"digits {min(len(digits), 20)}",
            f"at {bool(_AT.search(span))} dot {'.' in span} letters {'a' in shape}",
            f"groups {groups[:16]} shape {shape[:24]}", f"luhn {len(digits) >= 16 and luhn(digits)}",
            f"before {re.sub(r'[^a-z]+', '9', before[-1]) if before else ''}"]


class SpanField:
    """Weights of (feature, kind); a unit outside any span scores zero, so kinds compete with nothing being there."""

    def __init__(self, weights: dict[str, float] | None = None):
        self.weights: dict[str, float] = weights or {}

    def lattice(self, text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, list[str], float]]]:
        """Units, and candidate segments ``(first, last + 1, kind, features, score)`` with a digit or at-sign."""
        units = [m.span() for m in _UNIT.finditer(text)]
        segments = []
        for i in range(len(units)):
            for j in range(i + 1, min(i + MOST_UNITS, len(units)) + 1):
                start, end = units[i][0], units[j - 1][1]
                if end - start > REACH or not _SIGN.search(text, start, end):
                    continue
                names = span_features(text, start, end)
                kinds = [kind for kind in range(len(KINDS)) if kind != 2 or "luhn True" in names]
                segments += [(i, j, kind, keys := [f"{kind} {name}" for name in names],
                              sum(self.weights.get(key, 0.0) for key in keys)) for kind in kinds]
        return units, segments

    def best(self, text: str) -> list[Span]:
        """The segmentation with the highest score."""
        units, segments = self.lattice(text)
        ending = defaultdict(list)
        for segment in segments:
            if segment[4] > 0:
                ending[segment[1]].append(segment)
        score, came = [0.0] * (len(units) + 1), [None] * (len(units) + 1)
        for j in range(1, len(units) + 1):
            score[j] = score[j - 1]
            for segment in ending[j]:
                if score[segment[0]] + segment[4] > score[j]:
                    score[j], came[j] = score[segment[0]] + segment[4], segment
        found, j = [], len(units)
        while j:
            if came[j]:
                i, _, kind = came[j][:3]
                found.append((kind, units[i][0], units[j - 1][1]))
                j = i
            else:
                j -= 1
        return found[::-1]

    def learn(self, text: str, spans: list[Span], sums: dict[str, float], rate: float = 0.5) -> None:
        """One gradient step on the likelihood of the true segmentation, against all others."""
        units, segments = self.lattice(text)
        n = len(units)
        starting, ending = defaultdict(list), defaultdict(list)
        for segment in segments:
            starting[segment[0]].append(segment)
            ending[segment[1]].append(segment)

        def total(values: list[float]) -> float:
            most = max(values)
            return most + math.log(sum(math.exp(v - most) for v in values))

        ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            ahead[j] = total([ahead[j - 1], *(ahead[s[0]] + s[4] for s in ending[j])])
        for i in range(n - 1, -1, -1):
            behind[i] = total([behind[i + 1], *(behind[s[1]] + s[4] for s in starting[i])])
        gradient: dict[str, float] = defaultdict(float)
        for i, j, kind, keys, score in segments:
            true = (kind, units[i][0], units[j - 1][1]) in spans
            step = true - math.exp(ahead[i] + score + behind[j] - ahead[n])
            if abs(step) > 1e-4:
                for key in keys:
                    gradient[key] += step
        for key, step in gradient.items():
            sums[key] += step * step
            self.weights[key] = self.weights.get(key, 0.0) * 0.9999 + rate * step / math.sqrt(sums[key] + 1e-3)


def written_examples(words: list[str], count: int, seed: int = 7) -> Iterator[tuple[str, list[Span]]]:
    """Made-up lines: ordinary words around one span in one of many spellings, or around a harmless number."""
    pick = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(pick.choice("0123456789") for _ in range(n))

    def name() -> str:
        return "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(pick.randint(2, 9)))

    def card() -> str:
        body = "4" + digits(14)
        whole = next(body + d for d in "0123456789" if luhn(body + d))
        return pick.choice(["", " ", "-"]).join(whole[k:k + 4] for k in range(0, 16, 4))

    phones = ["({0}) {1}-{2}", "{0}-{1}-{2}", "{0}.{1}.{2}", "+1 ({0}) {1}-{2}", "+1 {0} {1} {2}", "1-{0}-{1}-{2}"]
    harmless = [lambda: digits(pick.randint(1, 7)), lambda: f"{digits(2)}.{digits(2)}", lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}",
                lambda: f"1{digits(1)}.0{digits(1)}.20{digits(2)}", lambda: f"{digits(1)}.{digits(1)}.{digits(2)}", lambda: digits(pick.randint(8, 20)),
                lambda: f"{digits(1)},{digits(3)}.{digits(2)}", lambda: f"{digits(3)}-{digits(4)}", lambda: f"{name()}{digits(3)}",
                lambda: f"{digits(4)}-{digits(4)}", lambda: f"{name()}={digits(3)}{name()}{digits(4)}", lambda: f"{digits(2)} {digits(3)} {digits(1)}",
                lambda: f"{digits(3)} {digits(3)} {digits(4)}", lambda: f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}"]
    for _ in range(count):
        kind = pick.choice([0, 1, 2, 3, 3, None, None, None])
        if kind == 0:
            span = f"{name()}{pick.choice(['', '.' + digits(2)])}{pick.choice(['@', '@', ' (at) ', ' [at] ', '[at]', '(at)'])}{name()}.{pick.choice(['com', 'org', 'example.com', 'net'])}"
        elif kind == 1:
            span = ".".join(str(pick.randint(1, 255)) for _ in range(4))
        elif kind == 2:
            span = card()
        elif kind == 3:
            span = pick.choice(phones).format(digits(3), digits(3), digits(4))
        else:
            span = pick.choice(harmless)()
        before = "".join(pick.choice(words) + " " for _ in range(pick.randint(0, 4)))
        after = "".join(" " + pick.choice(words) for _ in range(pick.randint(0, 4)))
        yield before + span + after, [] if kind is None else [(kind, len(before), len(before) + len(span))]


def fit_span_field(docs: DataFrame, sample_docs: int = 200, examples: int = 4000) -> SpanField:
    """Train on ``examples`` made-up lines whose ordinary words come from about ``sample_docs`` documents."""
    rows = docs.where(F.length("text") > 0)
    share = min(1.0, sample_docs / max(1, docs.select("doc_id").count()))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) <= int(share * 1_000_000)).select(
        F.substring("text", 1, 500).alias("text"))

    def train(frame: pd.DataFrame) -> pd.DataFrame:
        words = sorted({word for text in frame["text"] for word in text.split() if word.isalpha()}) or ["word"]
        field, sums = SpanField(), defaultdict(float)
        for text, spans in written_examples(words, examples):
            field.learn(text, spans, sums)
        return pd.DataFrame({"weights": [json.dumps({k: round(v, 4) for k, v in field.weights.items()})]})

    found = sample.groupBy().applyInPandas(train, "weights string").collect()
    return SpanField(json.loads(found[0][0]) if found else {})


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Regular spans, and these together with what the field adds away from them."""
    regular = regular_spans(text)
    regions: list[list[int]] = []
    for sign in _SIGN.finditer(text):
        start, end = max(0, sign.start() - REACH), min(len(text), sign.end() + REACH)
        if regions and start <= regions[-1][1] and end - regions[-1][0] <= 20 * REACH:
            regions[-1][1] = end
        else:
            regions.append([start, end])
    taken = sorted((start, end) for _, start, end in regular)
    starts, reach = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    added = set()
    for start, end in regions:
        while 0 < start < end and _UNIT.match(text[start - 1]) and _UNIT.match(text[start]):
            start += 1  # a unit that the region cuts is none
        inside = text[start:end]
        for kind, a, b in field.best(inside):
            b -= len(inside[a:b]) - len(inside[a:b].rstrip(".)/"))
            if end < len(text) and b == len(inside) and _UNIT.match(text[end]):
                continue
            before = bisect_left(starts, start + b)
            if not before or reach[before - 1] <= start + a:
                added.add((kind, start + a, start + b))
    kept: list[Span] = []
    for span in sorted(added, key=lambda s: (s[1], s[2])):
        if not kept or kept[-1][2] <= span[1]:
            kept.append(span)
    return regular, sorted(regular + kept)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """Counts of regular spans per kind, the checksum of their list, and the list of all spans, per row of ``docs``.

    Spans are listed as ``kind:start:end`` by kind and start, in characters. Null text counts as empty.
    """
    def work(block):
        found = [all_spans(text, field) for text in texts_of(block)]
        counts = {f"n_{kind}": [sum(s[0] == k for s in regular) for regular, _ in found] for k, kind in enumerate(KINDS)}
        return {"doc_id": block.column(0), **counts,
                "base_sha256": [hashlib.sha256(listed(regular).encode()).hexdigest() for regular, _ in found],
                "spans": [listed(every) for _, every in found]}

    return map_blocks(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), work,
                      "doc_id bigint,n_email bigint,n_ip bigint,n_card bigint,n_phone bigint,"
                      "base_sha256 string,spans string")


def scan_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_personal_data(docs, fit_span_field(docs))


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_personal_data(docs: DataFrame, field: SpanField | None = None) -> DataFrame:
    """``docs`` with personal data replaced in ``text``, and ``n_chars`` to match if there is such a column."""
    field = field or fit_span_field(docs)
    at = docs.columns.index("text")

    def run(batches):
        for block in blocks(batches):
            texts = [None if text is None else redacted(text, all_spans(text, field)[1])
                     for text in block.column(at).to_pylist()]
            yield block.set_column(at, block.schema.field(at), pa.array(texts, block.schema.field(at).type))

    changed = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))
    return changed
