"""Find credentials in texts: by their usual forms, and by how badly a tokenizer compresses them.

A vocabulary learnt from ordinary text spells words with few tokens, but random
characters with many.  Strings with few characters per token are therefore
reported too, unless they have the form of a digest or identifier.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KINDS = ["assign", "access", "hex", "random"]
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
LETTERS = re.compile(r"[A-Za-z]+")
#: Digests of the usual lengths, and UUIDs.
KNOWN = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                   r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![0-9A-Za-z])")
PARTS = re.compile(r"[A-Za-z0-9]+")
#: How many letters and digits of a string have to be in parts that look random.
LEAST_RANDOM = 12
MOST_CHARS_PER_TOKEN = 2.2
#: For strings without digits; some long compound words come close to the limit above.
MOST_LETTERS_PER_TOKEN = 2.05
SPANS = "array<struct<kind:string,start:int,stop:int>>"


@functools.lru_cache(maxsize=1)
def tokenizer(ranks: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file's text: one token in base64 and its rank per line."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def is_random(string: str, encoding: tiktoken.Encoding) -> bool:
    """Few characters per token in the parts between signs, once known digests and identifiers are cut out.

    Numbers are left out, so links with dates, file names and the like pass.  Without digits, all letters count
    together, so that short words joined by signs pass.
    """
    string = KNOWN.sub("/", string)
    tokens = lambda part: len(encoding.encode_ordinary(part))
    if any(c.isdigit() for c in string):
        parts = [p for p in PARTS.findall(string) if not p.isdigit()]
        limits = [MOST_LETTERS_PER_TOKEN if p.isalpha() else MOST_CHARS_PER_TOKEN for p in parts]
        return sum(len(p) for p, limit in zip(parts, limits) if len(p) / tokens(p) < limit) >= LEAST_RANDOM
    words = LETTERS.findall(string)
    return sum(map(len, words)) >= LEAST_RANDOM and sum(map(len, words)) / sum(map(tokens, words)) < MOST_LETTERS_PER_TOKEN


def find_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """``kind, start, stop`` of all findings in code points, by start, then in the order of :data:`KINDS`.

    Other findings are cut out of a string before what is left of it is tested for randomness.
    """
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [("assign", m.start(), m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    usual = sorted((start, stop) for _, start, stop in found)
    for match in CANDIDATE.finditer(text):
        at, end = match.span()
        inside = [span for span in usual if span[0] < end and span[1] > at]
        for start, stop in [*inside, (end, end)]:
            if start - at >= SHORTEST and is_random(text[at:start], encoding):
                found.append(("random", at, start))
            at = max(at, stop)
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """The text with every finding, or run of overlapping findings, replaced by ``mask``."""
    parts, at = [], 0
    for _, start, stop in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, stop)
    return "".join([*parts, text[at:]])


def _ship(docs: DataFrame, ranks_file: str):
    with open(ranks_file, encoding="ascii") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def find_secrets(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs(doc_id, text)``: the places of likely secrets in the whole text.

    Null and empty texts have none.  Repeated rows are repeated in the result; other columns are ignored.  The
    driver reads the tokenizer's rank file and ships it.
    """
    shipped = _ship(docs, ranks_file)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(shipped.value)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "stop"), f)) for f in find_spans(t.as_py() or "", encoding)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, spans {SPANS}")


def mask_secrets(docs: DataFrame, ranks_file: str, mask: str = "[secret]") -> DataFrame:
    """``docs`` with likely secrets in ``text`` replaced by ``mask``; other columns and all rows are kept."""
    shipped, schema = _ship(docs, ranks_file), docs.schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(shipped.value)
        for batch in batches:
            texts = [t if t is None else masked(t, find_spans(t, encoding), mask) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, batch.column("text").type))
    return docs.mapInArrow(clean, schema)


def spelled(spans, *kinds: str):
    """Spans of some kinds as ``kind:start:stop``, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
