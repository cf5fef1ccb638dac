"""Personal data in texts, plain or disguised, with positions in the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import slices

#: In this order where two spans start together.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like the Latin letters below them.
_LOOKALIKE = dict(zip(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhqwABEKMHOPCTYXIJSaopvikABEZHIKMNOPTYX", strict=True))
_DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_DIGITS |= {"plus": "+"}

_number = "zero|one|two|three|four|five|six|seven|eight|nine"
_spoken = rf"(?:{_number}|[0-9]+)"
_label = "[A-Za-z0-9-]+"
_dot = r"(?:\.|\s*[\[({]\s*(?:dot|\.)\s*[\])}]\s*|\s+dot\s+)"
_name = "[A-Za-z]{2,}(?![A-Za-z0-9])"
#: Disguised addresses.  After a bare "at" or a spaced "@" the domain must end in a name, unlike a
#: price or time; spaced dots count only if all are, so that a full stop after an address does not.
_ADDRESS = re.compile(
    rf"[A-Za-z0-9._%+-]+(?:(?:@|\s*[\[({{]\s*(?:at|@)\s*[\])}}]\s*){_label}(?:{_dot}{_label})+"
    rf"|(?:\s+at\s+|\s*@\s*){_label}(?:{_dot}{_label})*{_dot}{_name}"
    rf"|\s+(?:@|at)\s+{_label}(?:\s+\.\s+{_label})*\s+\.\s+{_name})", re.I)
_AT_OR_DOT = re.compile(r"\s*[\[({]\s*(?:(at|@)|(?:dot|\.))\s*[\])}]\s*|\s+(?:(at|@)|dot|\.)\s+|\s+(@)|(@)\s+", re.I)
#: Disguised dots between the numbers of an IP address.
_IP_DOT = re.compile(r"\s*[\[({]\s*(?:dot|\.)\s*[\])}]\s*|\s+(?:dot|\.)\s+", re.I)
_SPACED_IP = re.compile(rf"(?<![0-9])[0-9]++(?:(?:\.|{_IP_DOT.pattern})[0-9]++){{3}}", re.I)
_SPOKEN = re.compile(rf"\b(?:plus[ -]?)?{_spoken}(?:[ -]{_spoken}){{6,}}\b", re.I)
_SPOKEN_WORD = re.compile(rf"{_number}|plus ?", re.I)
_GLYPH = re.compile("[" + "".join(_LOOKALIKE) + r"！-～٠-٩۰-۹०-९​-‍⁠﻿]")
#: Every disguised address holds one of these.
_HINT = re.compile(r"[\[({]\s*(?:dot|\.|at|@)\s*[\])}]|\s(?:dot|\.)\s|\s@|@\s|\sat\s+[A-Za-z0-9-]+\.[A-Za-z0-9]", re.I)
_IP_HINT = re.compile(r"[0-9](?:\s*+[\[({]\s*+|\s++)(?:dot|\.)(?:\s*+[\])}]\s*+|\s++)[0-9]", re.I)
#: "look at example.com" names a site.  After these words a bare "at" makes an address only where one is announced.
_BEFORE_SITES = frozenset(
    "available based bought buy docs documentation download downloads find found here hosted info information it join live "
    "look looked looking looks me meet more now online order page published read register see shop sign site sold start "
    "store them this us visit website work worked working works".split())
_BARE_AT = re.compile(r"([A-Za-z]+)\s+at\s+[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", re.I)
_CUE = re.compile(r"\b(?:e-?mail(?:s|ed|ing)?|mail|write|writing|contact|reach|address|send|sent|message)\b", re.I)
_CUE_REACH = 60
_SPOKEN_HINT = re.compile(rf"\b(?:{_number})[ -](?:{_number})\b", re.I)

Span = tuple[int, int, int]  # start, kind, end


def plain_spans(text: str) -> list[Span]:
    """Personal data as written, leftmost and without overlap for each kind."""
    spans = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            spans.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    if _has_digit(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
        spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and _is_card(m[0])]
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans)


_has_digit = re.compile("[0-9]").search


def _is_ip(found: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()] if len(found) < 40 else []
    if not 14 <= len(digits) <= 19:
        return False
    return (sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0


def disguised_spans(text: str) -> list[Span]:
    """Personal data that shows only once disguises are undone.

    Each step replaces what it recognises and notes where; spans found in the
    last text are carried back through the notes to the source text.
    """
    steps, now = [], text
    if not now.isascii() and _GLYPH.search(now):
        now = _rewrite(now, ((m.start(), m.end(), _plain_character(m[0])) for m in _GLYPH.finditer(now)), steps)
    if _HINT.search(now):
        now = _rewrite(now, ((a.start() + m.start(), a.start() + m.end(), "@" if m.lastindex else ".")
                             for a in _addresses(now) for m in _AT_OR_DOT.finditer(a[0])), steps)
    if _IP_HINT.search(now):
        now = _rewrite(now, ((a.start() + m.start(), a.start() + m.end(), ".")
                             for a in _SPACED_IP.finditer(now) for m in _IP_DOT.finditer(a[0])), steps)
    if _SPOKEN_HINT.search(now):
        now = _rewrite(now, ((a.start() + m.start(), a.start() + m.end(), _DIGITS[m[0].strip().lower()])
                             for a in _SPOKEN.finditer(now) for m in _SPOKEN_WORD.finditer(a[0])), steps)
    if not steps:
        return []
    spans = []
    for start, kind, end in plain_spans(now):
        for notes in reversed(steps):
            start, end = _source(notes, start, 0), _source(notes, end - 1, 1)
        spans.append((start, kind, end))
    return spans


def _addresses(text: str) -> Iterator[re.Match]:
    """Disguised addresses, looked for around each hint only."""
    end = 0
    for hint in _HINT.finditer(text):
        if hint.start() >= end:
            start = max(end, text.rfind("\n", 0, hint.start()) + 1, hint.start() - 320)
            for m in _ADDRESS.finditer(text, start, hint.end() + 320):
                if not _is_site(text, m):
                    yield m
                end = m.end()


def _is_site(text: str, address: re.Match) -> bool:
    bare = _BARE_AT.fullmatch(address[0])
    return bool(bare) and bare[1].lower() in _BEFORE_SITES and not _CUE.search(text, max(0, address.start() - _CUE_REACH), address.start())


def _plain_character(c: str) -> str:
    if c in _LOOKALIKE:
        return _LOOKALIKE[c]
    if 0xFF01 <= ord(c) <= 0xFF5E:  # full-width forms
        return chr(ord(c) - 0xFEE0)
    return str(unicodedata.digit(c, ""))  # other digits; characters without width vanish


def _rewrite(text: str, edits: Iterator[tuple[int, int, str]], steps: list) -> str:
    """Apply edits in order and note each one's place before and after."""
    out, notes, done, length = [], ([0], [(0, 0)]), 0, 0
    for start, end, new in edits:
        out += [text[done:start], new]
        length += start - done
        if new:
            notes[0].append(length)
            notes[1].append((start, end))
        length += len(new)
        notes[0].append(length)
        notes[1].append((end, 0))
        done = end
    if done:
        steps.append(notes)
    return "".join([*out, text[done:]])


def _source(notes: tuple[list, list], at: int, is_end: int) -> int:
    """Where the character ``at`` of the new text stood: its start, or its end."""
    k = bisect_right(notes[0], at) - 1
    start, end = notes[1][k]
    return (end if is_end else start) if end else start + at - notes[0][k] + is_end


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and these with the disguised ones that reach beyond every plain one of their kind."""
    plain = plain_spans(text)
    more = [s for s in disguised_spans(text) if not any(k == s[1] and a <= s[0] and s[2] <= b for a, k, b in plain)]
    return plain, sorted(plain + more) if more else plain


_LISTED = "array<struct<kind:string,start:int,end:int>>"
_FOUND = f"doc_id long, plain {_LISTED}, spans {_LISTED}"


def find_personal_data(documents: DataFrame) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each text.

    Takes ``doc_id`` and ``text``.  Returns ``doc_id``, ``plain`` (spans as
    written) and ``spans`` (with disguised ones), one row for each row.  Where a
    disguise hides a part only, the part as written and the whole are both in
    ``spans``.  Spans count code points, exclude their end and are ordered by
    start, then kind.
    A NULL text has none.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_find, _FOUND)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    listed = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
    for table in slices(batches, "text"):
        found = [all_spans(t) if t else ([], []) for t in table["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks(), *(pa.array([listed(f[i]) for f in found], kind) for i in (0, 1))],
            ["doc_id", "plain", "spans"])


def redact(documents: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind, such as ``<EMAIL>``.

    Spans that overlap are replaced as one, named after the first.
    Keeps all columns and rows; ``n_chars``, if there, is counted again where a
    text changed.  NULL texts stay NULL.
    """
    names = documents.columns

    def redact_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices(batches, "text"):
            texts = table["text"].to_pylist()
            new = [_masked(t) if t else t for t in texts]
            columns = dict(zip(names, table.columns, strict=True))
            columns["text"] = pa.array(new, table["text"].type)
            if "n_chars" in columns:
                counts = [len(b) if b != a else n for a, b, n in zip(texts, new, table["n_chars"].to_pylist(), strict=True)]
                columns["n_chars"] = pa.array(counts, table["n_chars"].type)
            yield from pa.table(columns).to_batches()

    return documents.mapInArrow(redact_texts, documents.schema)


def _masked(text: str) -> str:
    out, done = [], 0
    for start, kind, end in all_spans(text)[1]:
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document of a folder."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda k: F.size(F.filter("plain", lambda s: s.kind == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("plain").cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
