"""Find secrets in texts: fixed patterns, and strings that do not compress in their context."""

from __future__ import annotations

import hashlib
import inspect
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from importlib import import_module
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base patterns in the order in which kinds are listed.
ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that make the strings after them worth measuring.
SENSITIVE = re.compile(r"(?ai)passphrase|password|passwd|credential|private[ _-]?key|access[ _-]?key|auth|bearer|secret|token|signature|api[ _-]?key")
#: Names and literals that are common in code and configuration.
IDENTIFIERS = ("username password passwd secret token api_key access_key private_key client_id client_secret "
               "authorization bearer credentials signature session_id request response configuration environment "
               "application development production localhost example placeholder changeme undefined function "
               "return import export default public static string boolean integer timestamp created_at updated_at "
               "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 01234567890123456789 xxxxxxxxxxxxxxxx "
               "0000000000000000 ----------------")
#: Modules whose names and documentation give the words that identifiers are made of.
CODE = ("argparse", "ast", "asyncio", "calendar", "configparser", "email.message", "http.client", "http.cookies", "inspect",
        "logging", "os", "socket", "ssl", "string", "subprocess", "threading", "typing", "unittest", "urllib.request", "zipfile")
#: One word of a name such as ``userName`` or ``USER_name``, or what stands between words.
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+|[^A-Za-z0-9]+")
#: How far before a candidate a sensitive word may stand, and how much text around it primes.
REACH, AROUND = 64, 512
#: The next string worth measuring, if it begins within reach.
CANDIDATE = re.compile(rf"(?s).{{0,{REACH}}}?([A-Za-z0-9+/_=-]{{16,}})")
#: Compressed bytes per byte from which a string counts as new, beyond the frame's own.
NOVELTY = 0.95
#: Characters measured at once.  In longer strings the compressor also packs single
#: characters, and a random key of few different ones would look known.
SLICE = 48

Span = tuple[int, int, int, str]


def base_spans(text: str) -> list[Span]:
    """``(start, order of the kind, end, kind)`` of all pattern matches that are long enough."""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)])


@cache
def dictionary() -> str:
    """Words that names in code are made of, and the common identifiers, which count most."""
    words = {w.lower() for module in CODE for name, value in vars(import_module(module)).items()
             for w in WORD.findall(f"{name} {inspect.getdoc(value) or ''}") if w.isalpha() and len(w) > 3}
    return f"{' '.join(sorted(words))} {IDENTIFIERS}"


def novelty(candidate: str, around: str) -> float:
    """Marginal compressed bytes per byte, given identifiers and the surrounding text.

    A name is measured as it stands and as lower-case words; the smaller size counts.
    """
    import zstandard

    primed = zstandard.ZstdCompressionDict(f"{dictionary()} {around}".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    press = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_checksum=False)
    size = lambda text: len(press.compress(text.encode())) - frame
    frame = len(press.compress(b""))
    parts = [candidate[i:i + SLICE] for i in range(0, len(candidate), SLICE)]
    as_words = [" ".join(w.lower() for w in WORD.findall(part) if w not in "_-/") for part in parts]
    return sum(min(size(part), size(words)) for part, words in zip(parts, as_words)) / len(candidate)


def surroundings(text: str, start: int, end: int) -> str:
    """The text around a candidate, with blanks for its further copies, also those cut at the border.

    Without them a credential that stands twice would look known.  In ``name=value`` the
    value counts by itself.
    """
    found = text[start:end]
    reach = AROUND + len(found)
    before, after = text[max(0, start - reach):start], text[end:end + reach]
    for part in (found, *found.split("=")):
        if len(part) >= 16:
            before, after = (side.replace(part, " " * len(part)) for side in (before, after))
    return f"{before[-AROUND:]} {after[:AROUND]}"


def novel_spans(text: str, base: list[Span]) -> list[Span]:
    """Incompressible strings shortly after a sensitive word, outside the base spans."""
    starts, ends = [b[0] for b in base], [0, *accumulate((b[2] for b in base), max)]
    out, done = [], 0
    for word in SENSITIVE.finditer(text):
        done = max(word.end(), done)
        while (m := CANDIDATE.match(text, done)) and m.start(1) <= word.end() + REACH:
            found, (start, done) = m[1], m.span(1)
            if ends[bisect_left(starts, done)] <= start and novelty(found, surroundings(text, start, done)) >= NOVELTY:
                out.append((start, 3, done, "novel"))
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, n_novel, base_sha256, spans`` of every document.

    ``spans`` lists ``kind:start:end`` in code points by start; ``base_sha256`` is the
    digest of the same list without the ``novel`` ones.  A null text counts as empty.
    Every string of 16 characters or more shortly after a sensitive word is measured;
    only what compresses, such as a name made of known words, is left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text in b.column(1).to_pylist():
                base = base_spans(text or "")
                novel = novel_spans(text or "", base)
                kinds = [s[3] for s in base]
                rows.append((*map(kinds.count, ("assign", "access", "hex")), len(novel),
                             hashlib.sha256(written(base).encode()).hexdigest(), written(sorted(base + novel))))
            if rows:
                yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c) for c in zip(*rows))], names=names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string")
