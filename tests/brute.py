"""Plain-Python versions of the corpus rules, used to check the Spark jobs.

They work on lists of ``(doc_id, text)`` pairs and follow the written rules
directly, one document at a time.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import regex

from tessera.functions.porter import stem

LINE_BREAK = re.compile(r"\r\n|\r|\n")
WORD = re.compile(r"[^ \t\n\r\f]+")
TOKEN = regex.compile(r"\p{L}+|\p{Nd}+|([^\p{L}\p{Nd} \t\n\x0B\f\r\p{Z}\x1C-\x1F])\1*")


def lines_of(text):
    return LINE_BREAK.split(text)


def positional_index(docs):
    out = []
    for doc, text in docs:
        for ln, line in enumerate(lines_of(text)):
            for pos, w in enumerate(WORD.findall(line)):
                out.append((doc, ln, pos, w))
    return out


def document_index(docs):
    return [(doc, pos, w) for doc, text in docs for pos, w in enumerate(WORD.findall(text))]


def latest_word(postings):
    """postings: (doc, tie, pos, word); largest doc, then smallest tie."""
    best = {}
    for doc, tie, pos, word in postings:
        key = (-doc, tie, word)
        if pos not in best or key < best[pos]:
            best[pos] = key
    return {pos: (-k[0], k[2]) for pos, k in best.items()}


def tokens(text):
    return [m.group(0) for m in TOKEN.finditer(text)]


def stop_list(lines):
    words = set()
    for line in lines:
        w = line.split("\t", 1)[0].strip(" \t\n\x0b\f\r")
        if w:
            words.add(w)
    return words


def terms(docs, stop, fold_case_first=False):
    out = []
    for doc, text in docs:
        for i, t in enumerate(tokens(text)):
            if fold_case_first:
                t = t.lower()
                if t in stop:
                    continue
                out.append((doc, i, stem(t)))
            else:
                if t in stop:
                    continue
                out.append((doc, i, stem(t.lower())))
    return out


def term_counts(term_rows):
    return Counter(t for _, _, t in term_rows)


def document_frequency(term_rows):
    return Counter(t for _, t in {(d, t) for d, _, t in term_rows})


def tfidf(term_rows, n_docs):
    tf = Counter((d, t) for d, _, t in term_rows)
    df = document_frequency(term_rows)
    return {(d, t): (n, df[t], n * math.log10(n_docs / (df[t] + 1))) for (d, t), n in tf.items()}


def forward_pairs(docs, window, vocab=None):
    out = Counter()
    for _, text in docs:
        for line in lines_of(text.lower()):
            words = WORD.findall(line)
            for i, w in enumerate(words):
                for j in range(i + 1, min(i + window, len(words) - 1) + 1):
                    if vocab is None or (w in vocab and words[j] in vocab):
                        out[(w, words[j])] += 1
    return out


def stripes(docs, window, vocab=None):
    out = {}
    for _, text in docs:
        for line in lines_of(text.lower()):
            words = WORD.findall(line)
            for i, w in enumerate(words):
                if vocab is not None and w not in vocab:
                    continue
                s = out.setdefault(w, Counter())
                for j in range(max(0, i - window), min(len(words), i + window + 1)):
                    if j != i and (vocab is None or words[j] in vocab):
                        s[words[j]] += 1
    return {w: dict(c) for w, c in out.items()}
