"""Personal data in texts: e-mail, network and card numbers, phones, accounts and credentials.

An Aho-Corasick automaton finds anchors (at-signs, plus signs, digits, URL
schemes and words that introduce an account or a credential). A small parser
for the anchor's kind then expands it to the boundaries of the whole item and
checks it (number ranges, digit counts, Luhn and IBAN check digits).

Spans are counted in code points, the end exclusive. A null text has none, and
``mask`` leaves it null. Repeated rows are kept.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.texts import map_texts

KINDS = ["email", "ip", "card", "phone", "url", "iban", "secret"]
BASE_KINDS = KINDS[:4]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBER = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A URL is personal when it carries a user name or password before its host.
USER_URL = re.compile(r"://[^\s/?#@:\"'<>]++(?::[^\s/?#@\"'<>]*+)?@[A-Za-z0-9.-]+(?::[0-9]+)?[^\s\"'<>]*")
IBAN_GAP = re.compile(r"[\s:]{0,3}")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SECRET = re.compile(r"[\"']?\s?[=:]\s?[\"']?([^\s\"',;]{8,})")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")

IBAN_CUES = ["IBAN", "Iban", "iban"]
SECRET_CUES = ["password", "passwd", "secret", "token", "api_key", "apikey", "access_key"]


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _iban_valid(text: str) -> bool:
    account = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in "0123456789":
        automaton.add_word(anchor, ("number", 1))
    automaton.add_word("@", ("email", 1))
    automaton.add_word("+", ("phone", 1))
    automaton.add_word("://", ("url", 3))
    automaton.add_word("AKIA", ("key", 4))
    for cue in IBAN_CUES:
        automaton.add_word(cue, ("iban", 4))
    for word in SECRET_CUES:
        for cue in (word, word.capitalize(), word.upper()):
            automaton.add_word(cue, ("secret", len(cue)))
    automaton.make_automaton()
    return automaton


def _expand(text: str) -> Iterator[tuple[int, int, str]]:
    """The spans of each kind, left to right and without overlap within a kind."""
    done = dict.fromkeys([*KINDS, "at"], 0)  # where the next item of a kind may start
    for last, (anchor, size) in _anchors().iter(text):
        start = last - size + 1
        if anchor == "number":
            if start >= done["ip"]:
                item = IP.match(text, start)
                if item is None:  # the same digits fail from any later start as well
                    done["ip"] = NUMBER.match(text, start).end()
                else:
                    done["ip"] = item.end()
                    parts = [part.lstrip("0") for part in item[0].split(".")]
                    if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                        yield start, item.end(), "ip"
            if start >= done["card"] and (item := CARD.match(text, start)):
                done["card"] = item.end()
                digits = _digits(item[0])
                if 14 <= len(digits) <= 19 and luhn(digits):
                    yield start, item.end(), "card"
        elif anchor == "email":
            # What precedes the previous at-sign or address can't belong to this one.
            before = text[max(done["email"], done["at"]):start]
            local = len(before) - len(before.rstrip(LOCAL_PART))
            done["at"] = start + 1
            if local and (item := DOMAIN.match(text, start + 1)):
                done["email"] = item.end()
                yield start - local, item.end(), "email"
        elif anchor == "phone":
            if start >= done["phone"] and (item := PHONE.match(text, start)):
                done["phone"] = item.end()
                if 10 <= len(_digits(item[0])) <= 15:
                    yield start, item.end(), "phone"
        elif anchor == "url":
            if start >= done["url"] and (item := USER_URL.match(text, start)):
                before = text[max(done["url"], start - 20):start]
                scheme = len(before) - len(before.rstrip(LOCAL_PART))
                done["url"] = item.end()
                yield start - scheme, item.end(), "url"
        elif anchor == "iban":
            gap = IBAN_GAP.match(text, last + 1).end()
            if gap >= done["iban"] and (item := IBAN.match(text, gap)) and _iban_valid(item[0]):
                done["iban"] = item.end()
                yield gap, item.end(), "iban"
        elif start >= done["secret"]:
            if anchor == "key":
                item, group = ACCESS_KEY.match(text, start), 0
            else:
                item, group = SECRET.match(text, last + 1), 1
            if item:
                done["secret"] = item.end()
                yield item.start(group), item.end(group), "secret"


def find_spans(text: str | None) -> list[tuple[int, int, str]]:
    """All spans of a text as (start, end, kind), by start and then in the order of ``KINDS``."""
    return sorted(_expand(text or ""), key=lambda span: (span[0], KINDS.index(span[2])))


def mask_spans(text: str | None) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end, kind in find_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _listing(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def span_report(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Count the base kinds of each text and list its spans as ``kind:start:end``.

    ``base_sha256`` is the digest of the list of base spans alone.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [find_spans(text) for text in texts.to_pylist()]
        base = [[span for span in spans if span[2] in BASE_KINDS] for spans in found]
        counts = [pa.array([sum(s[2] == kind for s in spans) for spans in base], pa.int64())
                  for kind in BASE_KINDS]
        digests = [hashlib.sha256(_listing(spans).encode()).hexdigest() for spans in base]
        return [*counts, pa.array(digests, pa.string()),
                pa.array(map(_listing, found), pa.string())]

    return map_texts(docs, "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                           "base_sha256 string, spans string", compute, keep)


def mask(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text``; the other columns stay as they are."""
    masked = map_texts(docs, "text string",
                       lambda texts: [pa.array(map(mask_spans, texts.to_pylist()), pa.string())],
                       keep=docs.columns)
    return masked.select(*docs.columns)
