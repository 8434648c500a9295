"""Secret scanning with a trigram inverted index.

From each rule's regular expression a Boolean query over trigrams is derived that every match must
satisfy. Each batch of texts gets an inverted index (trigram -> texts); a rule's postings are
intersected and united as its query says, and only the remaining texts are scanned with the
expression itself. A rule from which no trigram follows scans all texts.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match shorter than ``least`` characters in ``group`` is dropped."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False


#: Kinds that are always reported.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=8, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Well-known token and key formats. Between its first and last line, a private key may have headers or escaped line
#: breaks; any text counts up to the next such line.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+"
                        r"-----END (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"(?:gh[pousr]_|github_pat_|glpat-)[A-Za-z0-9_-]{20,}"),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
    # Only the start of a run of scheme characters is tried, so that long runs are read once.
    Rule("url_login", r"(?<![a-z0-9+.-])[a-z0-9+.-]++://[^\s/:@]+:[^\s/:@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: More literal strings than this from one part of an expression are not told apart.
MOST_STRINGS = 64


def trigram_query(pattern: str) -> tuple:
    """What every match of an expression must contain, in lower case.

    The result is ``("all", [...])`` or ``("any", [...])`` over trigrams and further queries;
    ``("all", [])`` holds for every text, so the rule scans fully.
    """

    def of_strings(strings: set[str]) -> tuple:
        if any(len(s) < 3 for s in strings):
            return "all", []
        return "any", [("all", sorted({s[i:i + 3] for i in range(len(s) - 2)})) for s in sorted(strings)]

    def walk(items) -> tuple[set[str] | None, list]:
        """The strings that the items stand for, if they are few, and the queries found besides."""
        queries: list = []
        strings: set[str] = {""}
        whole = True
        for kind, value in items:
            more: set[str] | None = None
            if kind is op.LITERAL:
                more = {chr(value).lower()}
            elif kind is op.SUBPATTERN:
                more, found = walk(value[3])
                queries += found
            elif kind is op.BRANCH:
                sides = [walk(side) for side in value[1]]
                if all(side is not None for side, _ in sides):
                    more = set().union(*(side for side, _ in sides))
                else:
                    queries.append(("any", [("all", found + ([of_strings(side)] if side else []))
                                            for side, found in sides]))
            elif kind is op.MAX_REPEAT:
                low, high, inner = value
                again, found = walk(inner)
                if low:
                    queries += found
                if again is not None and high == low == 1:
                    more = again
                elif again is not None and (low, high) == (0, 1):
                    more = again | {""}
            elif kind is op.IN and len(value) <= 4 and all(k is op.LITERAL for k, _ in value):
                more = {chr(v).lower() for _, v in value}
            if more is not None and len(strings) * len(more) <= MOST_STRINGS:
                strings = {a + b for a in strings for b in more}
            else:
                queries.append(of_strings(strings))
                if more is not None:
                    queries.append(of_strings(more))
                strings, whole = {""}, False
        if whole:
            return strings, queries
        queries.append(of_strings(strings))
        return None, queries

    strings, queries = walk(parser.parse(pattern))
    return "all", [q for q in [*queries, *([of_strings(strings)] if strings else [])] if q != ("all", [])]


def _trigrams(query: tuple | str) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


@functools.lru_cache(maxsize=8)
def _prepared(rules: tuple[Rule, ...]) -> tuple:
    """Compiled expressions, queries and the number of each trigram that a query names."""
    queries = [trigram_query(r.pattern) for r in rules]
    names = sorted(set().union(*map(_trigrams, queries)))
    numbers = np.zeros(1 << 24, np.uint16)
    for k, name in enumerate(names):
        a, b, c = name.encode("latin-1")
        numbers[a << 16 | b << 8 | c] = k + 1
    # ASCII: only a letter's own two cases are equal.
    compiled = [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)) for r in rules]
    return compiled, queries, {name: k for k, name in enumerate(names)}, numbers


def posting_lists(texts: list[bytes], numbers: np.ndarray, count: int) -> np.ndarray:
    """The inverted index of some texts: for each trigram number, which texts contain it."""
    postings = np.zeros((count + 1, len(texts)), bool)
    for k, text in enumerate(texts):
        # A long text is read in parts that share two bytes.
        for at in range(0, len(text), 1 << 22):
            b = np.frombuffer(text[at:at + (1 << 22) + 2].lower(), np.uint8).astype(np.uint32)
            found = numbers[b[:-2] << 16 | b[1:-1] << 8 | b[2:]]
            postings[found[found > 0], k] = True
    return postings[1:]


def _matching(query: tuple | str, postings: np.ndarray, number: dict[str, int]) -> np.ndarray:
    if isinstance(query, str):
        return postings[number[query]]
    sides = [_matching(q, postings, number) for q in query[1]]
    if query[0] == "any":
        return np.logical_or.reduce(sides)
    return np.logical_and.reduce(sides) if sides else np.ones(postings.shape[1], bool)


def find_secrets(texts: list[str | None], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of every secret in each text, by start, then in the order of the rules.

    Offsets are in code points, the end exclusive. Matches of one rule are leftmost and don't
    overlap; those of different rules may. A null or empty text has none.
    """
    texts = [t or "" for t in texts]
    compiled, queries, number, numbers = _prepared(rules)
    postings = posting_lists([t.encode("utf-8", "replace") for t in texts], numbers, len(number))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for k, (rule, expression, query) in enumerate(zip(rules, compiled, queries)):
        for at in np.flatnonzero(_matching(query, postings, number)):
            for m in expression.finditer(texts[at]):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    found[at].append((m.start(), k, m.end()))
    return [[(rules[k].kind, a, b) for a, k, b in sorted(spans)] for spans in found]


def secret_spans(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text column as an array of (kind, start, end)."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        found = find_secrets(list(texts), rules)
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in found], dtype=object)

    return spans(text)


def masked(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each secret, or run of overlapping ones, replaced by its kind in brackets."""
    if not text or not spans:
        return text
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """A text column with its secrets masked; null stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        rows = list(texts)
        return pd.Series([masked(t, s) for t, s in zip(rows, find_secrets(rows, rules))], dtype=object)

    return mask(text)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id, spans) per row of ``docs``; repeated rows return once each, an empty table none."""
    return docs.select(F.col(id_col).alias("id"), secret_spans(text_col, rules).alias("spans"))
