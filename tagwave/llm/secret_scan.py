"""Secret scans: fixed patterns, and literals judged by the names that they are assigned to.

The lexer reads ``name = literal``, ``name: literal`` and ``name => literal`` as written in source code,
shell, JSON, YAML and INI files.  A name assigned from another name takes over that one's literal, so the
key in ``k = "..."; password = k`` is found where it is written.  A type may stand between name and literal,
as in ``key: Optional[str] = "..."``, and all names of ``a = b = "..."`` and ``a: b = "..."`` share the literal.
Quoted parts joined by ``+`` or ``.`` are one literal.  The text of an XML element belongs to the element's name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "named")
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
NAME = r"[A-Za-z_$][\w.\-]*+"
#: The ``=`` that gives a value to what stands before it, not the padding of a base64 literal.
GIVES = r"""(?=(?<=[ \t])=(?![=>])|=[ \t]*+["'][^\s"',;)])"""
#: A type that is more than one plain name, such as ``str | None``, ``&'static str`` or ``String?``.
TYPE = rf"(?!{NAME}[ \t]*+=)(?=[^=\s])(?:{NAME}(?:::\w++)*+)?+(?:[ \t]*+[<\[(|&*](?:[^=:\n]|::)*+|[?!]?+[ \t]*+)"
#: What follows a quoted literal that goes on in further quoted parts.  Parts with spaces are more likely prose.
PARTS = r"""(?:\s*+[+.]\s*+(?:"[^"\\\s]*+"|'[^'\\\s]*+'))++"""
QUOTED = re.compile(r""""[^"]*+"|'[^']*+'""")
PAIR = re.compile(
    rf"""(?<![\w.\-])(?:(?P<quote>["'])(?P<key>[\w.\- ]{{1,100}})(?P=quote)|(?P<name>{NAME}))(?:[?!](?=:))?+"""
    rf"""(?:[ \t]*+:[ \t]*+{TYPE}{GIVES})?+[ \t]*+(?P<sign>:=|=>|[:=])(?!=)[ \t]*+"""
    rf"""(?:(?P<link>(?={NAME}[ \t]*+{GIVES}))|(?P<mark>"{{3}}|'{{3}})(?P<triple>[^"'\s]++)(?P=mark)"""
    rf"""|(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)')(?:(?=(?P<parts>{PARTS})))?+"""
    r"""|(?P<bare>[^\s,;#"'(){}\[\]<>]++))"""
)
ELEMENT = re.compile(rf"<(?P<name>{NAME}(?::{NAME})?+)(?:\s[^<>]*+)?+>\s*+(?P<text>[^<>\s]++)\s*+</(?P=name)\s*+>")
#: Words of a name that mark its value as secret, with their weight.
SENSITIVE = {
    "password": 3, "passwd": 3, "pass": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 3, "apikey": 3, "credential": 3,
    "credentials": 3, "private": 2, "access": 1, "auth": 2, "api": 1, "key": 1, "encryption": 2, "signing": 2,
}
HARMLESS = re.compile(r"(?i)example|changeme|placeholder|your[_-]|xxxx|\*\*\*|^\$|^%|^(none|null|true|false)$")
LEAST_SCORE = 5.0


def name_weight(name: str) -> int:
    """How strongly the words of a name, split at case changes and signs, speak of a secret."""
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    return sum(SENSITIVE.get(x.lower(), 0) for x in parts)


def literal_weight(literal: str) -> float:
    """How random a literal looks: its bits of entropy per character, 0 if short, spaced or a placeholder."""
    if len(literal) < 8 or " " in literal or HARMLESS.search(literal):
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    return entropy if any(c.isdigit() for c in literal) or entropy >= 3.5 else entropy / 2


def is_secret(names: Iterable[str], literal: str) -> bool:
    """Whether the most sensitive of the names and the look of the literal together speak of a secret."""
    name, look = max(map(name_weight, names)), literal_weight(literal)
    return name >= 2 and look > 0 and name + look >= LEAST_SCORE


def named_literals(text: str) -> Iterable[tuple[int, int]]:
    """Spans of the literals whose own name, or a name that they reach, is sensitive."""
    constants: dict[str, tuple[str, int, int]] = {}
    types: set[str] = set()
    names: list[str] = []
    end, sign = 0, ""
    for pair in PAIR.finditer(text):
        if pair.start() != end:
            names = []
        name = pair["name"] or pair["key"]
        # A name behind a colon may be a type, which has no value where it stands behind another colon.
        (types.add if names and sign == ":" else types.discard)(name)
        names.append(name)
        end, sign = pair.end(), pair["sign"]
        if pair["link"] is not None:
            continue
        group = next(g for g in ("triple", "double", "single", "bare") if pair[g] is not None)
        found = pair[group], *pair.span(group)
        if pair["parts"]:
            found = pair[group] + "".join(x[1:-1] for x in QUOTED.findall(pair["parts"])), pair.start(group), pair.end("parts") - 1
        if group == "bare" and not (sign == ":" and pair[group] in types):
            found = constants.get(pair[group], found)
        constants.update(dict.fromkeys(names, found))
        if is_secret(names, found[0]):
            yield found[1:]
        names = []
    for element in ELEMENT.finditer(text) if "</" in text else ():
        if is_secret([element["name"]], element["text"]):
            yield element.span("text")


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of every finding, by start, then kind; ends are exclusive."""
    if not text:
        return []
    spans = [(*m.span(), 1) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(*m.span(), 2) for m in HEX.finditer(text)]
    if "=" in text or ":" in text or "</" in text:
        spans += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        spans += [(*span, 3) for span in set(named_literals(text))]
    return sorted(spans, key=lambda x: (x[0], x[2], x[1]))


def secret_spans(text: Column) -> Column:
    """``array<struct<kind: string, start: int, end: int>>`` of each text, in code points; empty for a null text."""

    def of_batch(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in find_secrets(x.as_py())] for x in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(of_batch, "array<struct<kind: string, start: int, end: int>>")(text)


def redacted(text: Column, mark: str = "[SECRET]") -> Column:
    """Each text with every finding, overlapping ones together, replaced by ``mark``; null stays null."""

    def redact(text: str | None) -> str | None:
        parts, done = [], 0
        for start, end, _ in find_secrets(text):
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([redact(x.as_py()) for x in texts], pa.string())

    return F.arrow_udf(of_batch, "string")(text)
