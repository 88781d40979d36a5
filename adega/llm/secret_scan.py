"""Credentials in texts: three fixed patterns, and strings that a primed compressor cannot shorten.

The patterns find assignments of passwords and tokens, access key ids and long
hexadecimal runs.  Before and after words that announce a credential, and on from
each secret found there, as in keys of many lines, every longer string is also
compressed with zstandard, primed with common identifiers and with the text around it,
from which other copies of the string are taken out.  What costs nearly as many bytes
as it has is new to both, as keys are and names and paths are not, and is reported as
``novel``.

A credential found once is reported wherever else it stands in the text: a ``novel`` string as
such, an assigned value as a ``copy``.  Values that read as plain words (``token: string``) are not followed,
since the same word elsewhere is no credential.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel", "copy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")

SENSITIVE = ("password", "passwd", "secret", "token", "apikey", "api_key", "api-key", "api key", "private key",
             "access key", "credential", "bearer", "authorization", "client_id", "akia")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
#: The short last line of a key in lines: padded, or before the line that ends the key.
LAST_LINE = re.compile(r"""(?:\\[rn]|[\s"',>#]|\+(?=\s)){1,48}+([A-Za-z0-9+/]++(?:=++|(?=(?:\\[rn]|[\s"',>#]|\+(?=\s)){1,48}+-----END)))""")
#: Characters between a candidate and a sensitive word or another secret, on either side, and those around it that prime the compressor.
REACH, AROUND = 48, 400
#: Compressed bytes for each byte of a candidate from which it counts as new.
NOVELTY = 0.6
IDENTIFIERS = (b"import from return function const static public private class string value config settings environ getenv "
               b"process.env username password secret token access_key api_key client_id client_secret authorization bearer "
               b"https://www.example.com/index.html http://localhost:8080/api/v1/ application/json content-type utf-8 "
               b"0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 2020-01-01T00:00:00 00000000-0000-0000-0000 ")

#: Values made of words, which are not followed through the text, and what may surround a value without being part of it.
WORDS = re.compile(r"(?:[A-Z]{0,3}+[a-z]{2,}+[+/_.=-]*+)++|[A-Z+/_.=-]++")
EDGES = "+/_.=-"
#: Fewest characters of a value that is followed, and of one that is also found inside longer words.
SHORTEST, INSIDE = 6, 16

SPANS = "array<struct<kind:string,start:int,stop:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))


def novelty(value: str, around: str, identifiers: bytes = IDENTIFIERS) -> float:
    """Bytes that ``value`` adds to its primed surroundings when compressed, for each byte it has."""
    known = zstandard.ZstdCompressionDict(identifiers + around.encode("utf-8", "replace"),
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    press = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)
    return (len(press.compress(value.encode())) - len(press.compress(b""))) / len(value)


def _value(string: str) -> str:
    """What is assigned in ``string``, or all of it, without padding and outer marks."""
    value = string.rstrip("=").rpartition("=")[2].strip(EDGES)
    return value if len(value) >= INSIDE else string.strip(EDGES)


def _surroundings(text: str, start: int, stop: int) -> str:
    """The text around a string, with other copies of its value blanked out."""
    value, size = _value(text[start:stop]), stop - start
    before, after = text[max(0, start - AROUND - size):start], text[stop:stop + AROUND + size]
    blank = " " * len(value)
    return before.replace(value, blank)[-AROUND:] + " " + after.replace(value, blank)[:AROUND]


def _copies(text: str, values: dict[str, str]) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, stop)`` of every place of the ``values``, which have their kinds, in one pass over the text."""
    sizes: dict[str, set[int]] = {}
    for value in values:
        sizes.setdefault(value[:SHORTEST], set()).add(len(value))
    for start in range(len(text) - SHORTEST + 1 if sizes else 0):
        for size in sizes.get(text[start:start + SHORTEST], ()):
            stop = start + size
            kind = values.get(text[start:stop])
            if kind and (size >= INSIDE or not (text[start - 1:start].isalnum() or text[stop:stop + 1].isalnum())):
                yield kind, start, stop


def _near(strings: list[tuple[int, int]], words: list[int], is_secret: Callable[[int, int], bool]) -> None:
    """Ask ``is_secret`` for the strings that begin within reach after a word's end or a secret's end."""
    limit, at = float("-inf"), 0
    for start, stop in strings:
        while at < len(words) and words[at] <= start:
            limit = max(limit, words[at] + REACH)
            at += 1
        if start <= limit and is_secret(start, stop):
            limit = max(limit, stop + REACH)


def _novel_spans(text: str, lower: str, taken: list[tuple[int, int]]) -> set[tuple[int, int]]:
    words = []
    for word in SENSITIVE:
        at = lower.find(word)
        while at >= 0:
            words.append((at, at + len(word)))
            at = lower.find(word, at + len(word))
    if not words:
        return set()
    covered = bytearray(len(text))
    for start, stop in taken:
        covered[start:stop] = b"\1" * (stop - start)
    strings = {m.span() for m in CANDIDATE.finditer(text)}
    # A sensitive word may be part of the string itself, as in client_id=..., so what it leaves is a string too.
    bare = bytearray(len(text))
    for start, stop in words:
        bare[start:stop] = b"\1" * (stop - start)
    for start, stop in [s for s in strings if bare.find(1, *s) >= 0]:
        piece = "".join(" " if hidden else c for c, hidden in zip(text[start:stop], bare[start:stop], strict=True))
        strings |= {(start + m.end() - len(m[0].lstrip("=")), start + m.end()) for m in CANDIDATE.finditer(piece)}
    known: dict[tuple[int, int], bool] = {}
    found = set()

    def is_secret(start: int, stop: int) -> bool:
        if (start, stop) not in known:
            old = covered.find(1, start, stop) >= 0
            new = not old and novelty(text[start:stop], _surroundings(text, start, stop)) >= NOVELTY
            known[start, stop] = old or new
            if new:
                found.add((start, stop))
                covered[start:stop] = b"\1" * (stop - start)
                if last := LAST_LINE.match(text, stop):
                    found.add(last.span(1))
                    covered[last.start(1):last.end(1)] = b"\1" * len(last[1])
        return known[start, stop]

    _near(sorted(strings), sorted(stop for _, stop in words), is_secret)
    _near(sorted((-stop, -start) for start, stop in strings), sorted(-start for start, _ in words), lambda a, b: is_secret(-b, -a))
    return found


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, stop)`` of every secret in code points, by start and then by kind."""
    if not text:
        return []
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # lowers A-Z alone
    found, values = [], {}
    if any(word in lower for word in ("password", "passwd", "secret", "token", "api")):
        assigned = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [("assign", *m.span()) for m in assigned]
        values = {_value(m[2]): "copy" for m in assigned}
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    taken = [(a, b) for _, a, b in found]
    novel = [("novel", a, b) for a, b in _novel_spans(text, lower, taken)]
    found += novel
    values = {_value(text[a:b]): "novel" for _, a, b in novel} | values
    values = {value: kind for value, kind in values.items() if len(value) >= SHORTEST and not WORDS.fullmatch(value)}
    if values:
        covered = bytearray(len(text))
        for _, a, b in found:
            covered[a:b] = b"\1" * (b - a)
        found += [(kind, a, b) for kind, a, b in _copies(text, values) if covered.find(0, a, b) >= 0]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redacted(text: str, spans: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str:
    """``text`` with one ``mark`` for each run of overlapping spans."""
    parts, done = [], 0
    for _, start, stop in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, stop)
    return "".join(parts) + text[done:]


def find_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each row's ``text`` as ``kind``, ``start`` and ``stop`` in code points.

    Null and empty texts have none.  Repeated rows get the same spans; other columns
    pass through, one called ``name`` is replaced.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "stop": b} for k, a, b in secret_spans(t.as_py())] for t in batch["text"]]
            yield batch.append_column(name, pa.array(spans, _SPANS))

    docs = docs.drop(name)
    added = docs.select(F.lit(None).cast(SPANS).alias(name)).schema[0]
    return docs.mapInArrow(scan, StructType([*docs.schema.fields, StructField(name, added.dataType)]))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a mark; all else stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t and redacted(t, secret_spans(t)) for t in (x.as_py() for x in batch["text"])]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
