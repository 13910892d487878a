"""Porter's suffix-stripping stemmer (Porter, 1980, "An algorithm for suffix
stripping"), in the form of Porter's own published program.

That program differs from the paper in three small ways, all kept here:
words of one or two characters are returned unchanged, step 2 rewrites
``bli`` to ``ble`` (the paper has ``abli`` to ``able``) and step 2 also
rewrites ``logi`` to ``log``.

Only the letters ``a`` to ``z`` are vowels or the special ``y``; every other
character counts as a consonant, so accented and non-Latin words pass
through the same rules.  The input is expected to be lower-cased already.

This module is a small per-word helper.  The corpus jobs call it through an
Arrow-batched pandas UDF (:func:`tessera.functions.text.stem_column`) that
memoizes per worker, so each distinct word is stemmed once per worker.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiou")


class _Word:
    """Mutable buffer with the cursor variables of Porter's program.

    ``k`` is the index of the last character of the current word and ``j``
    the end of the stem left after the most recent successful suffix test.
    """

    __slots__ = ("b", "k", "j")

    def __init__(self, word: str) -> None:
        self.b = list(word)
        self.k = len(word) - 1
        self.j = 0

    def cons(self, i: int) -> bool:
        ch = self.b[i]
        if ch in _VOWELS:
            return False
        if ch == "y":
            return True if i == 0 else not self.cons(i - 1)
        return True

    def m(self) -> int:
        """Number of consonant-vowel sequences in b[0..j]."""
        n = 0
        i = 0
        j = self.j
        while True:
            if i > j:
                return n
            if not self.cons(i):
                break
            i += 1
        i += 1
        while True:
            while True:
                if i > j:
                    return n
                if self.cons(i):
                    break
                i += 1
            i += 1
            n += 1
            while True:
                if i > j:
                    return n
                if not self.cons(i):
                    break
                i += 1
            i += 1

    def vowel_in_stem(self) -> bool:
        return any(not self.cons(i) for i in range(self.j + 1))

    def double_c(self, j: int) -> bool:
        if j < 1 or self.b[j] != self.b[j - 1]:
            return False
        return self.cons(j)

    def cvc(self, i: int) -> bool:
        if i < 2 or not self.cons(i) or self.cons(i - 1) or not self.cons(i - 2):
            return False
        return self.b[i] not in "wxy"

    def ends(self, s: str) -> bool:
        n = len(s)
        o = self.k - n + 1
        if o < 0:
            return False
        if "".join(self.b[o:self.k + 1]) != s:
            return False
        self.j = self.k - n
        return True

    def set_to(self, s: str) -> None:
        o = self.j + 1
        self.b[o:] = list(s)
        self.k = self.j + len(s)

    def r(self, s: str) -> None:
        if self.m() > 0:
            self.set_to(s)

    def text(self) -> str:
        return "".join(self.b[: self.k + 1])


def _step1ab(w: _Word) -> None:
    if w.b[w.k] == "s":
        if w.ends("sses"):
            w.k -= 2
        elif w.ends("ies"):
            w.set_to("i")
        elif w.k >= 1 and w.b[w.k - 1] != "s":
            w.k -= 1
    if w.ends("eed"):
        if w.m() > 0:
            w.k -= 1
    elif (w.ends("ed") or w.ends("ing")) and w.vowel_in_stem():
        w.k = w.j
        del w.b[w.k + 1:]
        if w.ends("at"):
            w.set_to("ate")
        elif w.ends("bl"):
            w.set_to("ble")
        elif w.ends("iz"):
            w.set_to("ize")
        elif w.double_c(w.k):
            w.k -= 1
            if w.b[w.k] in "lsz":
                w.k += 1
        elif w.m() == 1 and w.cvc(w.k):
            w.set_to("e")
    del w.b[w.k + 1:]


def _step1c(w: _Word) -> None:
    if w.ends("y") and w.vowel_in_stem():
        w.b[w.k] = "i"


# Step 2 suffix rewrites, grouped by the penultimate letter Porter's
# program switches on, in its order of testing.
_STEP2 = {
    "a": (("ational", "ate"), ("tional", "tion")),
    "c": (("enci", "ence"), ("anci", "ance")),
    "e": (("izer", "ize"),),
    "l": (("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous")),
    "o": (("ization", "ize"), ("ation", "ate"), ("ator", "ate")),
    "s": (("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous")),
    "t": (("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")),
    "g": (("logi", "log"),),
}

# Step 3 suffix rewrites, grouped by the last letter.
_STEP3 = {
    "e": (("icate", "ic"), ("ative", ""), ("alize", "al")),
    "i": (("iciti", "ic"),),
    "l": (("ical", "ic"), ("ful", "")),
    "s": (("ness", ""),),
}

# Step 4 suffixes removed when m() > 1, grouped by the penultimate letter.
_STEP4 = {
    "a": ("al",),
    "c": ("ance", "ence"),
    "e": ("er",),
    "i": ("ic",),
    "l": ("able", "ible"),
    "n": ("ant", "ement", "ment", "ent"),
    "o": ("ion", "ou"),
    "s": ("ism",),
    "t": ("ate", "iti"),
    "u": ("ous",),
    "v": ("ive",),
    "z": ("ize",),
}


def _rewrite(w: _Word, rules) -> None:
    for suffix, replacement in rules:
        if w.ends(suffix):
            w.r(replacement)
            return


def _step2(w: _Word) -> None:
    if w.k == 0:
        return
    rules = _STEP2.get(w.b[w.k - 1])
    if rules:
        _rewrite(w, rules)


def _step3(w: _Word) -> None:
    rules = _STEP3.get(w.b[w.k])
    if rules:
        _rewrite(w, rules)


def _step4(w: _Word) -> None:
    if w.k == 0:
        return
    suffixes = _STEP4.get(w.b[w.k - 1])
    if not suffixes:
        return
    for suffix in suffixes:
        if w.ends(suffix):
            if suffix == "ion" and not (w.j >= 0 and w.b[w.j] in "st"):
                continue
            break
    else:
        return
    if w.m() > 1:
        w.k = w.j


def _step5(w: _Word) -> None:
    w.j = w.k
    if w.b[w.k] == "e":
        a = w.m()
        if a > 1 or (a == 1 and not w.cvc(w.k - 1)):
            w.k -= 1
    if w.b[w.k] == "l" and w.double_c(w.k) and w.m() > 1:
        w.k -= 1


def stem(word: str) -> str:
    """Return the Porter stem of a lower-cased word."""
    if word is None:
        return None
    if len(word) <= 2:
        return word
    w = _Word(word)
    _step1ab(w)
    if w.k > 0:
        _step1c(w)
        _step2(w)
        _step3(w)
        _step4(w)
        _step5(w)
    return w.text()
