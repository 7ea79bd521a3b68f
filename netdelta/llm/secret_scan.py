"""Secret scan: known secret formats plus a token-efficiency test for random strings.

Passwords and keys in common formats are found by pattern.  Other secrets are
random strings, and those give themselves away under a text tokenizer: prose
and code need one token for several characters, random characters barely
merge.  A long run with few characters per token is reported unless it is a
digest of a known length, a UUID or an identifier made of readable words.  Runs are
judged between the words of a path, which would hide a random part in their midst.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.llm.tokens import encoding

KINDS = ("assign", "access", "hex", "random")

# Keyword, separator and value of an assignment; values under 6 characters are no secrets.
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_LEAST_RUN = 20
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{_LEAST_RUN},}}")
_PIECE = re.compile(r"[^/=]+[/=]*")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}"
                     r"|[0-9a-fA-F]{128})")
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Words joined by _, -, / or case changes, perhaps with numbers at the end of a word.
# Letter runs are never tried in shorter parts, so that the time stays linear.
_IDENTIFIER = re.compile(r"(?:[/_=+-]*+(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)[0-9]{0,4}+|[/_=+-]++[0-9]{1,8}+)++[/_=+-]*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_readable(run: str, tokenizer: str, most_chars_per_token: float) -> bool:
    """True if ``run`` has the shape of an identifier and its letters merge into tokens as words do."""
    words = _WORD.findall(run) if _IDENTIFIER.fullmatch(run) else []
    return sum(map(len, words)) > most_chars_per_token * sum(
        len(encoding(tokenizer).encode_ordinary(word)) for word in words)


def is_random(run: str, tokenizer: str, most_chars_per_token: float) -> bool:
    """True if ``run`` has letters, is no digest or readable identifier, and hardly merges into tokens."""
    return (any(c.isalpha() for c in run) and not _DIGEST.fullmatch(run) and not _UUID.fullmatch(run)
            and len(run) <= most_chars_per_token * len(encoding(tokenizer).encode_ordinary(run))
            and not _is_readable(run, tokenizer, most_chars_per_token))


def random_parts(text: str, start: int, end: int, tokenizer: str, most_chars_per_token: float) -> list[tuple[int, int]]:
    """Spans of the random strings in the run ``text[start:end]``.

    Words, digests and UUIDs between the separators / and = part the run.  What lies
    between them is judged as one string, as random keys may hold separators too.
    """
    parts: list[list[int]] = []
    joined = False
    for m in _PIECE.finditer(text, start, end):
        piece = m[0].rstrip("/=")
        plain = (_DIGEST.fullmatch(piece) or _UUID.fullmatch(piece)
                 or len(m[0]) > most_chars_per_token * len(encoding(tokenizer).encode_ordinary(m[0])))
        if not plain and joined:
            parts[-1][1] = m.end()
        elif not plain:
            parts.append([m.start(), m.end()])
        joined = not plain
    return [(a, b) for a, b in parts
            if b - a >= _LEAST_RUN and is_random(text[a:b], tokenizer, most_chars_per_token)]


def find_secrets(text: str | None, tokenizer: str, most_chars_per_token: float = 2.0) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of each secret, in order of start, then of ``KINDS``; offsets in code points.

    Kinds are searched independently and may overlap, but a random string that
    touches a known secret is not reported again.
    """
    found: list[tuple[int, str, int]] = []
    text = text or ""
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    runs = [m.span() for m in _RUN.finditer(text)]
    # Long keys and hexadecimal strings lie inside the long runs.
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        found += [(m.start(), kind, m.end()) for start, end in runs for m in pattern.finditer(text, start, end)]
    known, at, reached = sorted((a, b) for a, _, b in found), 0, 0
    for run in runs:
        for start, end in random_parts(text, *run, tokenizer, most_chars_per_token):
            while at < len(known) and known[at][0] < end:  # both in order of start
                reached = max(reached, known[at][1])
                at += 1
            if reached <= start:
                found.append((start, "random", end))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def scan(docs: DataFrame, tokenizer: str, most_chars_per_token: float = 2.0) -> DataFrame:
    """``(doc_id, secrets)`` per row of ``docs(doc_id, text)``.

    ``secrets`` is an array of ``(start, kind, end)``; it is empty for clean,
    empty and null texts.
    """
    kind = "array<struct<start:long,kind:string,end:long>>"
    arrow = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def rows(batches):
        for batch in batches:
            spans = [[dict(zip(("start", "kind", "end"), s)) for s in find_secrets(t, tokenizer, most_chars_per_token)]
                     for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(spans, arrow)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, f"doc_id long, secrets {kind}")


def redact(docs: DataFrame, tokenizer: str, most_chars_per_token: float = 2.0, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; all rows and other columns stay."""
    @F.pandas_udf("string")
    def clean(texts):
        def one(text):
            out, at = [], 0
            for start, _, end in find_secrets(text, tokenizer, most_chars_per_token):
                if end > at:
                    out += [text[at:start], mask] if start >= at else []
                    at = end
            return text if not out else "".join(out) + text[at:]
        return texts.map(one)

    return docs.withColumn("text", clean("text"))
