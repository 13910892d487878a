"""Token ids of whole texts, tokenizing each distinct word once per worker.

Both families of tokenizers used here cut a text into words before they merge
letters into tokens.  Words of ASCII, Latin and Cyrillic letters, digits and
signs are cut here and go straight to the tokenizer's model; anything beside
another character stays in one piece, up to the next white space, and goes
through the whole tokenizer.  Known pieces are looked up.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from tessera.llm.store import worker_cache

SPACE = "\t-\r \x85\xa0  -     　"
# Letters with one lower-case form each, whatever stands beside them.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſЀ-ҁ"
OTHER = f"[^{SPACE}!-~{LETTERS}]"
SIGNS = r"[!-/:-@\[-`{-~]"
# With byte-level tokens a word owns the space before it; other white space stands alone.
KEEPS_SPACE = re.compile(
    f"'(?:[stmd]|re|ve|ll)(?!{OTHER})"
    f"| ?(?:[{LETTERS}]++|[0-9]++|(?!'[a-z]{{1,2}}{OTHER}){SIGNS}++)(?!{OTHER})"
    f"| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
# The words of a lower-casing tokenizer, which drops white space and takes digits one by one.
LOWER_CASE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
DROPS_SPACE = re.compile(
    f"'(?:[stmdSTMD]|[rR][eE]|[vV][eE]|[lL][lL])(?!{OTHER})"
    f"|(?:[{LETTERS}]++|[0-9]|(?!'[A-Za-z]{{1,2}}{OTHER}){SIGNS}++)(?!{OTHER})"
    f"|[^{SPACE}]+")
END = 2
WORD = re.compile(f" ?[!-~{LETTERS}]+")
# Byte-level tokens spell a printable byte as its Latin-1 character, and the others from U+0100 on.
# Line feeds stay: they part the words.
BYTES = np.arange(256, dtype="<u4")
BYTES[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)
BYTES[ord("\n")] = ord("\n")
# Pieces remembered by a worker; beyond that it starts afresh, which costs time but changes nothing.
REMEMBERED = 150_000
# New pieces tokenized as one text; the tokenizer slows down on longer ones.
RUN = 100


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts with the tokenizer of a definition and appends the end id to each."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        held = worker_cache(f"tokenizer {hash(definition)}")
        if not held:
            told = json.loads(definition)
            steps = told["pre_tokenizer"] or {}
            first = (steps.get("pretokenizers") or [steps])[0]
            lowers = "Lowercase" in [n["type"] for n in (told["normalizer"] or {}).get("normalizers", [])]
            if first.get("type") == "ByteLevel" and first.get("use_regex") and not told["normalizer"]:
                pattern, mark = KEEPS_SPACE, "\n"
            elif first.get("pattern") == {"Regex": LOWER_CASE_WORDS} and first["behavior"] == "Removed" and lowers:
                pattern, mark = DROPS_SPACE, " \x01 "
            else:
                pattern, mark = None, ""
            held.update(tokenizer=Tokenizer.from_str(definition), pattern=pattern, mark=mark,
                        special=[t["content"] for t in told["added_tokens"]])
        self.held = held
        self.tokenizer, self.pattern, self.mark, self.special = (held[k] for k in ("tokenizer", "pattern", "mark", "special"))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _tokenize(self, pieces: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The pieces in the order of their ids, all ids in a row, and the number of ids of each piece.

        Words go to the model.  Other pieces go through the tokenizer in runs, joined by a mark with an id of its own.
        """
        words, others = [], []
        for piece in pieces:
            (words if WORD.fullmatch(piece) else others).append(piece)
        spelled = "\n".join(words)
        spelled = (spelled.lower() if self.pattern is DROPS_SPACE else spelled).encode()
        spelled = BYTES[np.frombuffer(spelled, np.uint8)].tobytes().decode("utf-32-le")
        tokens = list(map(self.tokenizer.model.tokenize, spelled.split("\n") if words else []))
        mark = self.mark.strip(" ")
        plain = [p for p in others if mark not in p and not p.isspace()]
        odd = [p for p in others if mark in p or p.isspace()]
        end = self._ids(mark)
        runs = [self.mark.join(plain[i:i + RUN]) for i in range(0, len(plain), RUN)]
        found = self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(chain(x.ids, end) for x in found), np.uint32)
        cuts = np.flatnonzero(ids == end[0])
        rest = [self._ids(p) for p in odd]
        return (words + plain + odd,
                np.concatenate((np.fromiter((t.id for word in tokens for t in word), np.uint32), np.delete(ids, cuts),
                                np.fromiter(chain.from_iterable(rest), np.uint32))),
                np.concatenate((np.fromiter(map(len, tokens), np.int64), np.diff(cuts, prepend=-1) - 1,
                                np.fromiter(map(len, rest), np.int64))))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the ends of the texts in them, from 0."""
        held = self.held
        if len(held.get("known", ())) > REMEMBERED or "known" not in held:
            held.update(known={}, flat=np.zeros(0, np.uint32), sizes=np.zeros(0, np.int64))
        known, flat, sizes = held["known"], held["flat"], held["sizes"]
        texts = [t or "" for t in texts]
        whole = [self.pattern is None or any(s in t for s in self.special) for t in texts]
        pieces = [[] if w else self.pattern.findall(t) for t, w in zip(texts, whole)]
        number = np.cumsum([0, *map(len, pieces)])
        every = pa.array(chain.from_iterable(pieces), pa.string()).dictionary_encode()
        distinct, own = every.dictionary.to_numpy(zero_copy_only=False).tolist(), every.indices.to_numpy()
        code = np.fromiter(map(known.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(code < 0)
        if len(missing):
            fresh, ids, lengths = self._tokenize([distinct[i] for i in missing.tolist()])
            place = dict(zip(fresh, range(len(fresh))))
            code[missing] = [len(sizes) + place[distinct[i]] for i in missing.tolist()]
            # Most new pieces never come again; those that already did are worth remembering.
            again = missing[np.bincount(own, minlength=len(distinct))[missing] > 1]
            known.update(zip((distinct[i] for i in again.tolist()), range(len(sizes), len(sizes) + len(again))))
            held["flat"] = np.concatenate((flat, _gather(ids, lengths, code[again] - len(sizes))))
            held["sizes"] = np.concatenate((sizes, lengths[code[again] - len(sizes)]))
            flat, sizes = np.concatenate((flat, ids)), np.concatenate((sizes, lengths))
        codes = code[own]
        ids = _gather(flat, sizes, codes)
        ends = np.concatenate(([0], np.cumsum(sizes[codes])))[number]
        parts = [np.append(self._ids(t) if w else ids[a:b], END).astype(np.uint32) for t, w, a, b in zip(texts, whole, ends, ends[1:])]
        return np.concatenate([np.zeros(0, np.uint32), *parts]), np.cumsum([0, *map(len, parts)])


def _gather(flat: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The ids of the pieces with these codes, in a row."""
    begin, size = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
    return flat[np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())]
