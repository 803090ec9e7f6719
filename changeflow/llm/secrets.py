"""Secrets in texts: known shapes, and literals assigned to sensitive names.

Three known shapes are always reported: assignments to words such as password
or token, access key ids, and long hexadecimal runs.  Beyond them, source and
configuration syntax is read into pairs of a name and a literal.  A name that
was given a literal passes it on to names assigned from it, and a literal is
reported when its target's name is sensitive and it looks like a secret rather
than a word, a placeholder or a path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.staging import documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_LENGTH, ACCESS_LENGTH = 12, 18

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")

# No part has an upper length, and none gives back what it took, so the time stays in proportion to the text.
# A string may have a prefix, three quotes, or brackets around it.
STRING = r"""(?P<group>\([\s(]*+)?+(?:[bBrRuUfFL@$]{1,2}+(?=["']))?+""" \
         r"""(?:(?P<triple>\"{3}|'{3})(?P<long>(?s:.+?))(?P=triple)""" \
         r"""|(?P<quote>["'`])(?P<quoted>(?:[^"'`\\\n]++|(?!(?P=quote))["'`]|\\.)++)(?P=quote))"""
VALUE = "(?:" + STRING + r"""|(?:new[ \t]++(?=[\w.]++\())?+\$?\{?(?P<bare>[^\s"'`,;{}()]++))"""
NAME = r"""(?<![\w.-])[\d.-]*+(?P<name>[A-Za-z_][\w.-]*+)"""
SIGN = r"(?P<sign>:=|=>|[:=])"
# name = "literal", "name": "literal", name := other_name, name => ${other_name}, name[] = "literal",
# names["name"] = "literal", name string = "literal", name == "literal"
PAIR = re.compile(NAME + r"""["'`]?(?:\[\w*+\]|\]|[ \t]++string)?+[ \t]*+(?:!?=(?==))?""" + SIGN + r"[ \t]*+" + VALUE, re.ASCII)
# What follows "name:" in a declaration: str = "literal", Optional[str] = "literal", &'static str = "literal"
PART = r"""["']?[A-Za-z_](?:[\w.-]|::)*+["']?(?:[\[<][^=:;\n]*[\]>])?\??"""
TYPED = re.compile(r"[ \t]*+(?P<type>(?>(?:&(?:'\w++[ \t]++)?)?" + PART + r"(?:[ \t]*+\|[ \t]*+" + PART + r")*+))[ \t]*+=(?![=>])[ \t]*+" + VALUE,
                   re.ASCII)
# A pair inside a bare value, such as a parameter of an address.
INNER = re.compile(NAME + SIGN + "(?![:=])", re.ASCII)
# A string joined to the one before it by a sign or, in brackets, by standing next to it.
JOINED = re.compile(r"\s*+[+\\]\s*+" + STRING)
BESIDE = re.compile(r"\s*+(?:[+\\]\s*+)?+" + STRING)
# Pairs without a sign: setName("literal"), ("name", "literal"), #define NAME "literal", <name>literal</name>
UNSIGNED = (
    re.compile(r"(?<!\w)(?:[sS]et|[wW]ith)(?P<name>\w++)\(\s*+" + STRING, re.ASCII),
    re.compile(r"""\(\s*+["'](?P<name>[A-Za-z_][\w.-]*+)["']\s*+,\s*+""" + STRING, re.ASCII),
    re.compile(r"#[ \t]*+define[ \t]++(?P<name>\w++)[ \t]++" + STRING, re.ASCII),
)
TAGGED = re.compile(r"<(?P<name>[A-Za-z_][\w.:-]*+)[^<>]*+>\s*+(?P<inside>[^<\s]++)\s*+</(?P=name)", re.ASCII)
# What is called or looked up in a bare value: load("name", "literal"), names["name"]
CALLED = re.compile(r"[A-Za-z_](?:[\w.]|::)*+", re.ASCII)
ARGUMENT = re.compile(r"\s*+(?:[A-Za-z_]\w*+\s*+=\s*+)?+(?:" + STRING + r"""|[^\s"'`,()]*+)\s*+(?P<more>,)?""", re.ASCII)
LOOKUP = re.compile(r"(?i)get|env|read|load|fetch|find|lookup|prompt|input")
SUBSCRIPT = re.compile(r"""(["'])(?P<name>[\w.-]++)\1\]""", re.ASCII)
# The lines of "name: |" and "name: >-" in indented settings; a line with blanks inside is no part of a secret.
BLOCK_SIGN = re.compile(r"[|>][-+\d]*+")
BLOCK_LINE = r"(?:-----[^\n]*+|\S++[ \t]*+$)"
INDENTED = re.compile(r"[ \t]*+\n(?:[ \t]*+\n)*+(?P<indent>[ \t]++)(?P<block>" + BLOCK_LINE + r"(?:\n(?P=indent)[ \t]*+" + BLOCK_LINE + ")*+)",
                      re.MULTILINE)

# How strongly a part of a name speaks for a secret; the score of a pair is this times its literal's.
SENSITIVE_PARTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "privatekey": 1.0, "accesskey": 1.0,
    "auth": 0.7, "bearer": 0.9, "key": 0.6, "salt": 0.6, "signature": 0.6,
}
PLACEHOLDER = re.compile(r"(?i)example|placeholder|change.?me|your[_-]|dummy|redacted|^x+$|^\*+$|^<.*>$|^(.)\1+$")
LEAST_SCORE = 0.4


def name_score(name: str) -> float:
    """How sensitive a variable or key is by the parts of its name, 0 to 1."""
    parts = [p.lower() for p in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+", name)]
    pairs = [a + b for a, b in zip(parts, parts[1:], strict=False)]
    return max((SENSITIVE_PARTS.get(p, 0.0) for p in parts + pairs), default=0.0)


def literal_score(text: str) -> float:
    """How much a literal looks like a secret: long, of mixed characters and without blanks, 0 to 1."""
    if len(text) < 8 or re.search(r"\s", text) or PLACEHOLDER.search(text) or text.startswith(("/", "http", "./")):
        return 0.0
    kinds = sum(bool(re.search(p, text)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    entropy = -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
    return min(1.0, entropy / 3.5) * (0.4, 0.4, 0.8, 1.0, 1.0)[kinds]


class Literal(NamedTuple):
    """Where a literal starts and ends in the text, and its own characters."""

    start: int
    end: int
    content: str


def _lines(start: int, content: str) -> Literal:
    """A literal that may span lines, without blanks around it, its lines' indents and lines such as -----BEGIN KEY-----."""
    inside = content.strip()
    start += len(content) - len(content.lstrip())
    lines = [line.strip() for line in inside.split("\n")]
    return Literal(start, start + len(inside), "".join(line for line in lines if not line.startswith("-----")))


def _string(text: str, first: re.Match[str]) -> tuple[Literal, int]:
    """The string that ``first`` matched with all that are joined to it, and where to read on."""
    parts, more = [first], BESIDE if first["group"] else JOINED
    while part := more.match(text, parts[-1].end()):
        parts.append(part)
    if len(parts) == 1 and first["long"] is not None:
        return _lines(first.start("long"), first["long"]), first.end()
    groups = ["quoted" if p["long"] is None else "long" for p in parts]
    content = "".join(p[g] for p, g in zip(parts, groups, strict=True))
    return Literal(first.start(groups[0]), parts[-1].end(groups[-1]), content), parts[-1].end()


def _argument(text: str, called: str, at: int) -> Literal | None:
    """The first string among a call's arguments; what a lookup is given first is a name."""
    name = LOOKUP.search(called)
    while True:
        m = ARGUMENT.match(text, at)
        if m["triple"] or m["quote"]:
            if not name:
                return _string(text, m)[0]
        if not m["more"]:
            return None
        name, at = None, m.end()


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    literals: dict[str, Literal] = {}
    found = set()
    label = None

    def assign(name: str, literal: Literal | None) -> None:
        nonlocal label
        if literal is None:
            return
        # name="db_pwd" value="literal", in whatever syntax
        if name.lower() == "value" and label:
            name = label
        label = literal.content if name.lower() in ("name", "key") else None
        literals[name] = literal
        if (score := name_score(name)) and score * literal_score(literal.content) >= LEAST_SCORE:
            found.add(literal[:2])

    if "(" in text or "#" in text:
        for form in UNSIGNED:
            for m in form.finditer(text):
                assign(m["name"], _string(text, m)[0])
    if "</" in text:
        for m in TAGGED.finditer(text):
            assign(m["name"], Literal(*m.span("inside"), m["inside"]))

    at = 0 if "=" in text or ":" in text else len(text)
    while m := PAIR.search(text, at):
        pairs = [(m["name"], m)]
        if m["sign"] == ":" and (typed := TYPED.match(text, m.end("sign"))):
            # "environment: AUTH_KEY=..." reads like a declaration, so the type may be a name too.
            # A plain word may as well be a secret before a sign; only what has a type's own marks is surely none.
            pairs = ([] if re.search(r"[\[<?]|::", typed["type"]) else pairs) + [(m["name"], typed), (typed["type"], typed)]
        for name, value in pairs:
            at = value.end()
            if value["bare"] is None:
                literal, at = _string(text, value)
            elif BLOCK_SIGN.fullmatch(value["bare"]):
                lines = INDENTED.match(text, at) if name_score(name) else None
                literal, at = (_lines(lines.start("block"), lines["block"]), lines.end()) if lines else (None, at)
            else:
                literal = _bare_value(text, value, literals)
            assign(name, literal)
        if value["bare"] is not None and at == value.end():
            inner, at = _inner_pairs(text, *value.span("bare"))
            for name, span in inner:
                assign(name, Literal(*span, text[slice(*span)]))
    whole: list[tuple[int, int]] = []
    for span in sorted(found, key=lambda s: (s[0], -s[1])):
        if not whole or span[1] > whole[-1][1]:
            whole.append(span)
    return whole


def _bare_value(text: str, value: re.Match[str], literals: dict[str, Literal]) -> Literal | None:
    """What a value without quotes stands for: itself, a known name's literal or a call's argument."""
    bare, end = value["bare"], value.end()
    if text.startswith("(", end) and CALLED.fullmatch(bare):
        return _argument(text, bare, end + 1)
    if bare.endswith("[") and (key := SUBSCRIPT.match(text, end)):
        return literals.get(key["name"])
    return literals.get(bare, Literal(*value.span("bare"), bare))


def _inner_pairs(text: str, start: int, end: int) -> tuple[list[tuple[str, tuple[int, int]]], int]:
    """Sensitive names and their values inside a bare value, and where to read on.

    A value ends where the next sensitive name begins.  A name right behind a
    sensitive name's sign belongs to that one's value.
    """
    names = []
    for m in INNER.finditer(text, start, end):
        if m.end() == end and text[end:end + 1] in ("'", '"', "`"):
            end = m.start()
            break
        if name_score(m["name"]) and not (names and names[-1].end() == m.start()):
            names.append(m)
    ends = [m.start() - (text[m.start() - 1] == "&") for m in names[1:]] + [end]
    return [(m["name"], (m.end(), e)) for m, e in zip(names, ends, strict=False)], end


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; code points, end exclusive."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known, at, reach = sorted((s, e) for _, s, e in spans), 0, 0
    for start, end in assigned_literals(text):
        while at < len(known) and known[at][0] <= start:
            reach, at = max(reach, known[at][1]), at + 1
        if end > reach:
            spans.append(("literal", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """``text`` with each run of overlapping spans replaced by ``mask``."""
    out, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and secrets (kind, start, end) of every whole text; a missing text has none."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t or "")] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": spans})

    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets array<struct<kind:string,start:long,end:long>>")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in text replaced by ``mask``; rows and other columns stay."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: masked(t, find_spans(t), mask), na_action="ignore")

    return docs.withColumn("text", clean("text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in every document."""
    found = F.col("secrets")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter(found, lambda s: s["kind"] != "literal")
    return scan_secrets(documents(spark, data_dir)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(found).alias("spans"))
