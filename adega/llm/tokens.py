"""Token ids of whole texts with a tokenizer file of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
import threading
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Strings between spaces that a worker remembers the ids of.
MEMORY = 1_000_000
#: Seconds without use after which it forgets them, so that other jobs in the same worker have its memory.
FORGET_AFTER = 10
_LONG = 80
#: Characters whose pieces are held at a time.
AT_ONCE = 1_000_000
_OTHER_SPACE = re.compile(r"[^\S \n]")
_CUT = re.compile(r" (?=\S)")


def _is_even(text: str) -> bool:
    """Whether all white space is single spaces and line breaks between other characters."""
    return not ("  " in text or "\n\n" in text or " \n" in text or "\n " in text or text[:1].isspace() or text[-1:].isspace()
                or _OTHER_SPACE.search(text))


class TextEncoder:
    """Encodes texts without adding special tokens; where their strings stand in a text they become their ids.

    A byte-level tokenizer never joins what stands before a space with the space and
    the word behind it, nor a single line break with either side.  So texts are cut there
    and each distinct piece is encoded once; other tokenizers get whole texts.  ``dtype`` is the least unsigned type that
    holds every id.
    """

    def __init__(self, specification: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(specification)
        parts = json.loads(specification)
        added = [re.escape(token["content"]) for token in parts.get("added_tokens") or []]
        self.special = re.compile("|".join(added) or r"(?!)")
        cutter = parts.get("pre_tokenizer") or {}
        self.by_piece = (cutter.get("type") == "ByteLevel" and not cutter.get("add_prefix_space")
                         and cutter.get("use_regex", True) and not parts.get("normalizer"))
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        if self.by_piece:
            (self.line_break,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        self.lock = threading.Lock()
        self.timer: threading.Timer | None = None

    def _forget(self) -> None:
        with self.lock:
            self.known = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.dtype).tobytes() for x in found]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of pieces without white space inside; a line break, always an id of its own, parts them."""
        width = self.dtype.itemsize
        for at in range(0, len(pieces), 500):
            ids = np.frombuffer(self._encode(["\n".join(pieces[at:at + 500]) + "\n"])[0], self.dtype)
            start, data = 0, ids.tobytes()
            for stop in (np.flatnonzero(ids == self.line_break) * width).tolist():
                yield data[start:stop]
                start = stop + width

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as bytes of ``dtype``; null counts as empty."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= AT_ONCE:
                yield from self._encode_held(held)
                held, size = [], 0
        yield from self._encode_held(held)

    def _encode_held(self, texts: list[str]) -> list[bytes]:
        with self.lock:
            if self.timer:
                self.timer.cancel()
            found = self._encode_some(texts)
            self.timer = threading.Timer(FORGET_AFTER, self._forget)
            self.timer.daemon = True
            self.timer.start()
        return found

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        if not texts or not self.by_piece:
            return self._encode(texts)
        even = [_is_even(t) for t in texts]
        # What stands beside a special token is encoded as if the text ended there, so such texts stay whole.
        cut = [[t] if self.special.search(t) else t.replace("\n", " \n").split(" ") if e else _CUT.split(t) for t, e in zip(texts, even, strict=True)]
        heads = self._encode([pieces.pop(0) for pieces in cut])
        new = set().union(*(pieces for pieces, e in zip(cut, even, strict=True) if e)).difference(self.known)
        lines = [piece for piece in new if piece[0] == "\n"]
        plain = list(new.difference(lines))
        ids = dict(zip(plain, self._encode_pieces([" " + piece for piece in plain]), strict=True))
        line_break = np.array([self.line_break], self.dtype).tobytes()
        ids.update((piece, line_break + found) for piece, found in
                   zip(lines, self._encode_pieces([piece[1:] for piece in lines]), strict=True))
        other = list(set().union(*(pieces for pieces, e in zip(cut, even, strict=True) if not e)).difference(self.known, ids))
        ids.update(zip(other, self._encode([" " + piece for piece in other]), strict=True))
        # Frequent pieces come early; once the memory is full, new ones stay for this call only.
        passing = list(ids) if len(self.known) >= MEMORY else [piece for piece in ids if len(piece) > _LONG]
        self.known.update(ids)
        found = [head + b"".join(map(self.known.__getitem__, pieces)) for head, pieces in zip(heads, cut, strict=True)]
        for piece in passing:
            del self.known[piece]
        return found


@lru_cache(maxsize=2)
def text_encoder(specification: str) -> TextEncoder:
    """The encoder of a tokenizer file's text, made once in each Python worker."""
    return TextEncoder(specification)
