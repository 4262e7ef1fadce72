"""Finding and masking personal data by expanding anchors.

One Aho-Corasick scan of each text finds the signs that personal data cannot do without: at-signs,
plus signs, digits, URL schemes and words that announce an identifier. A small parser then expands
each anchor to the left and right and checks what it has found. Text without anchors costs no more
than the scan. Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import functools
import re
import string
from bisect import bisect_left
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerloom.llm.batches import map_batches, read_table, texts_of

KINDS = ("email", "ip", "card", "phone", "account", "address")
BASE_KINDS = KINDS[:4]

DIGITS = frozenset(string.digits)
LABEL = frozenset(string.ascii_letters + string.digits + "-")
LOCAL = LABEL | frozenset("._%+")
PHONE = DIGITS | frozenset(" ().-")
IDENTIFIER = LABEL | frozenset("_")
CUE_WORDS = ("account", "iban", "passport", "password", "secret", "ssn", "token")
BETWEEN = frozenset(" \t:=#'\"")
# Words that may stand between a cue word and its identifier, as in "account no. is".
LINKS = re.compile(r"""(?:[ \t:=#'"_-]*(?:(?:number|id|is)(?![\w-])|n[or](?:\.|(?![\w-]))))*""", re.IGNORECASE)
DATE = re.compile(r"\d{4}[-_]\d\d[-_]\d\d(?!\d)")
# An international bank account number: country, two check digits, then groups of four.
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
URL_END = frozenset(string.whitespace + "\"'<>/?#")


def run_end(text: str, at: int, allowed: frozenset) -> int:
    """The first position from ``at`` on whose character is not allowed."""
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def email_at(text: str, sign: int, low: int) -> tuple[int, int] | None:
    """The address around an at-sign, starting no earlier than ``low``."""
    start = sign
    while start > low and text[start - 1] in LOCAL:
        start -= 1
    end, dots = run_end(text, sign + 1, LABEL), 0
    if start == sign or end == sign + 1:
        return None
    while end < len(text) and text[end] == "." and (after := run_end(text, end + 1, LABEL)) > end + 1:
        end, dots = after, dots + 1
    return (start, end) if dots else None


def ip_at(text: str, start: int) -> tuple[int, list[str]] | None:
    """Four numbers joined by dots: where they end, and the numbers."""
    end, parts = run_end(text, start, DIGITS), []
    parts.append(text[start:end])
    while len(parts) < 4:
        after = run_end(text, end + 1, DIGITS)
        if text[end: end + 1] != "." or after == end + 1:
            return None
        parts.append(text[end + 1: after])
        end = after
    return end, parts


def number_end(text: str, start: int) -> int:
    """Where digits end that are at most one blank or hyphen apart."""
    end = run_end(text, start, DIGITS)
    while text[end: end + 1] in (" ", "-") and text[end + 1: end + 2] in DIGITS:
        end = run_end(text, end + 1, DIGITS)
    return end


def phone_at(text: str, sign: int) -> int | None:
    """Where a number that begins with this plus sign ends."""
    if text[sign + 1: sign + 2] not in DIGITS:
        return None
    end = run_end(text, sign + 2, PHONE)
    while end > sign + 3 and text[end - 1] not in DIGITS:
        end -= 1
    return end if end > sign + 3 else None


def identifier_after(text: str, cue_end: int) -> tuple[int, int] | None:
    """The identifier that a cue word announces: six characters or more, with a digit, and no date.

    If only blanks stand between the two, half of it must be digits, so that words don't count.
    """
    start = run_end(text, LINKS.match(text, cue_end).end(), BETWEEN)
    end = run_end(text, start, IDENTIFIER)
    digits = sum(c in DIGITS for c in text[start:end])
    if start == cue_end or end - start < 6 or not digits or DATE.match(text, start):
        return None
    return None if text[cue_end:start].isspace() and 2 * digits < end - start else (start, end)


def iban_at(text: str, digit: int) -> tuple[int, int] | None:
    """The bank account number whose check digits start here, if they are right."""
    start = digit - 2
    if start < 0 or text[start - 1: start].isalnum() and start or not (found := IBAN.match(text, start)):
        return None
    for end in (found.end(), text.rfind(" ", start, found.end())):  # the last group may be a word that follows
        compact = text[start:end].replace(" ", "")
        if len(compact) >= 15 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1:
            return start, end
    return None


def address_after(text: str, scheme_end: int) -> tuple[int, int] | None:
    """The user name and password, if any, at the start of a URL's authority."""
    end = scheme_end
    while end < len(text) and text[end] not in URL_END:
        end += 1
    sign = text.rfind("@", scheme_end, end)
    return (scheme_end, sign) if sign > scheme_end else None


@functools.cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "+", "://", *string.digits):
        found.add_word(sign, (sign, len(sign)))
    for word in CUE_WORDS:
        for form in (word, word.upper(), word.capitalize()):
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All ``(kind, start, end)`` by start, then in the order of KINDS.

    Spans of one base kind never overlap; where a pattern fits but its check fails, the text it
    covers is not tried again for that kind. ``account`` holds identifiers announced by a cue word and
    valid international bank account numbers; ``address`` the credentials in a URL.
    These two are only reported where no other span lies.
    """
    found: list[tuple[str, int, int]] = []
    more: list[tuple[str, int, int]] = []
    email_done = ip_done = number_done = run_done = 0
    for last, (anchor, size) in anchors().iter(text):
        at = last - size + 1
        if anchor in DIGITS:
            if at >= run_done:
                run_done = run_end(text, at, DIGITS)
                if span := iban_at(text, at):
                    more.append(("account", *span))
                if at >= ip_done and (ip := ip_at(text, at)):
                    ip_done = ip[0]
                    if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in ip[1]):
                        found.append(("ip", at, ip_done))
                if at >= number_done:
                    number_done = number_end(text, at)
                    digits = text[at:number_done].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn(digits):
                        found.append(("card", at, number_done))
        elif anchor == "@":
            if span := email_at(text, at, email_done):
                found.append(("email", *span))
                email_done = span[1]
        elif anchor == "+":
            if end := phone_at(text, at):
                if 10 <= sum(c in DIGITS for c in text[at:end]) <= 15:
                    found.append(("phone", at, end))
        elif anchor == "://":
            if span := address_after(text, last + 1):
                more.append(("address", *span))
        elif not text[at - 1: at].isalpha() or not at:
            if span := identifier_after(text, last + 1):
                more.append(("account", *span))
    if more:
        found.sort(key=lambda s: s[1])
        starts = [start for _, start, _ in found]
        furthest = list(accumulate((end for _, _, end in found), max, initial=0))
        done = 0
        for kind, start, end in sorted(more, key=lambda s: (s[1], -s[2])):
            if start >= done and furthest[bisect_left(starts, end)] <= start:
                found.append((kind, start, end))
                done = end
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = "array<struct<kind: string, start: long, end: long>>"


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every row; a null or empty text has no spans."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t.as_py())] for t in batch["text"]]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return map_batches(texts_of(docs), find, f"doc_id long, spans {SPANS}")


def mask_text(text: str) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in find_spans(text):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; other columns and null texts stay as they are."""

    def mask(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [None if t is None else mask_text(t) for t in batch["text"].to_pylist()]
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return map_batches(docs, mask, ", ".join(f"`{n}` {t}" for n, t in docs.dtypes))


def personal_data_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts of the base kinds, and the spans as text."""
    found = personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *(count(kind) for kind in BASE_KINDS),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
