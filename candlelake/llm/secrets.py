"""Find secrets by regular expressions, with a trigram index that skips texts that cannot match.

Each rule's expression is turned into a Boolean query over three-letter strings that every match
must contain. A small inverted index of one batch of texts (trigram to texts) answers the query by
intersecting and uniting postings, and only the texts that remain are scanned. A rule without
mandatory trigrams, such as a bare run of hexadecimal digits, scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from re import _constants as op
from re import _parser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.words import sliced
from candlelake.workspace import ship_package

#: A query is True (any text), a trigram, or ("and" | "or", parts).
Query = bool | str | tuple
#: Alternative strings are listed up to this many; beyond it they count as unknown text.
MOST_STRINGS = 64


def both(parts: list[Query]) -> Query:
    known = list(dict.fromkeys(p for p in parts if p is not True))
    return True if not known else known[0] if len(known) == 1 else ("and", tuple(known))


def either(parts: list[Query]) -> Query:
    known = list(dict.fromkeys(parts))
    return True if True in known or not known else known[0] if len(known) == 1 else ("or", tuple(known))


def of_strings(strings: set[str]) -> Query:
    """What a text must contain when it contains one of the strings."""
    needed = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    least = [n for n in needed if not any(other < n for other in needed)]
    return either([both(sorted(n)) for n in sorted(least, key=sorted)])


def possible(items) -> set[str] | None:
    """Every string that a parsed expression can match, in lower case; None when there are too many."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            more = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            more = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            more = possible(value[3])
        elif kind is op.BRANCH:
            options = [possible(branch) for branch in value[1]]
            more = None if None in options else set().union(*options)
        elif kind is op.MAX_REPEAT and value[1] <= 4:
            once, more = possible(value[2]), set()
            for count in range(value[0], value[1] + 1) if once else ():
                repeated = {""}
                for _ in range(count):
                    repeated = {a + b for a in repeated for b in once}
                more |= repeated
            more = more or None
        elif kind is op.AT:
            more = {""}
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """A Boolean query over lower-case trigrams that holds for every text with a match."""

    def of(items) -> Query:
        parts, run = [], []
        for item in [*items, None]:
            if item is not None and possible([*run, item]) is not None:
                run.append(item)
                continue
            if run:
                parts.append(of_strings(possible(run)))
            run = []
            if item is None:
                continue
            kind, value = item
            if possible([item]) is not None:
                run = [item]
            elif kind is op.SUBPATTERN:
                parts.append(of(value[3]))
            elif kind is op.BRANCH:
                parts.append(either([of(branch) for branch in value[1]]))
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                parts.append(of(value[2]))
        return both(parts)

    return of(list(_parser.parse(pattern)))


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret; a match counts when `group` has at least `least` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.compiled.finditer(text) if len(m[self.group]) >= self.least]


#: A repetition with a lower bound finds the same matches as an unbounded one that is checked
#: afterwards whenever a match is a whole run of its characters.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
        any_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    #: Up to its end line whatever stands between; without one, its header lines and the lines of the key.
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:(?!-----)[\s\S])*-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----|(?:\s*[A-Za-z-]+: [^\n]*)*(?:\s*[A-Za-z0-9+/=]{16,})*)",
    ),
    SecretRule("bearer", r"authorization:\x20*bearer\x20+[A-Za-z0-9._~+/=-]{16,}", any_case=True),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("code_host_token", r"gh[opsur]_[A-Za-z0-9]{20,}"),
    SecretRule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{30,}"),
    SecretRule("payment_key", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]+:[^\s:/@]{3,}@"),
)
RULES = BASE_RULES + MORE_RULES


def trigrams(query: Query) -> set[str]:
    return {query} if isinstance(query, str) else set() if query is True else set().union(*map(trigrams, query[1]))


def candidates(query: Query, postings: dict[str, set[int]], everything: set[int]) -> set[int]:
    if query is True:
        return everything
    if isinstance(query, str):
        return postings[query]
    parts = [candidates(part, postings, everything) for part in query[1]]
    return set.intersection(*parts) if query[0] == "and" else set.union(*parts)


def find_all(texts: list[str], rules: tuple[SecretRule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """For each text its matches as (start, number of the rule, end), sorted."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    folded = [text.lower() for text in texts]
    postings = {t: {i for i, text in enumerate(folded) if t in text} for t in set().union(*map(trigrams, queries))}
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for number, (rule, query) in enumerate(zip(rules, queries)):
        for i in candidates(query, postings, set(range(len(texts)))):
            found[i] += [(start, number, end) for start, end in rule.spans(texts[i])]
    return [sorted(spans) for spans in found]


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id and `secrets`, an array of (kind, start, end) by start.

    Positions count characters, the end exclusive. Kinds are searched independently, so spans may
    overlap. NULL and empty texts have none; repeated rows are reported each.
    """
    ship_package(documents.sparkSession)
    found = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            rows = [
                [{"kind": rules[n].kind, "start": start, "end": end} for start, n, end in spans]
                for spans in find_all(texts, rules)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.list_(found))], ["doc_id", "secrets"]
            )

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, secrets array<struct<kind:string,start:bigint,end:bigint>>"
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def redact_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The documents with every secret replaced by `[KIND]`; overlapping secrets become one.

    All rows and columns stay; `n_chars`, where there is such a column, follows the new text.
    """
    ship_package(documents.sparkSession)

    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, at = [], 0
        for start, number, end in spans:
            if start >= at:
                parts += [text[at:start], f"[{rules[number].kind.upper()}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = batch.column("text").to_pylist()
            spans = find_all([text or "" for text in texts], rules)
            cleaned = [clean(text, s) if s else text for text, s in zip(texts, spans)]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(cleaned, batch.schema.field(place).type))

    redacted = documents.mapInArrow(redact, documents.schema)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        redacted = redacted.withColumn("n_chars", F.length("text").cast(kind)).select(documents.columns)
    return redacted
