"""Plain-Python restatements of the text rules, used as test oracles.

These run on small collected inputs inside tests only; the library itself
never uses them.
"""

from __future__ import annotations

import math

import regex

TOKEN_RE = regex.compile(r"[\p{L}\p{N}]+(?:['&.-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]")


def tokens(title):
    if title is None:
        return []
    return [(m.group(0), m.start(), m.end()) for m in TOKEN_RE.finditer(title)]


def mentions(title, names: dict[str, str], max_tokens=512):
    """Leftmost-longest scan; returns (name, type, first, last)."""
    toks = tokens(title)
    words = [t[0] for t in toks]
    if max_tokens is not None:
        words = words[:max_tokens]
    by_len = {}
    for name, typ in names.items():
        parts = tuple(name.split(" "))
        by_len.setdefault(len(parts), {})[parts] = typ
    lengths = sorted(by_len, reverse=True)
    out = []
    i = 0
    while i < len(words):
        hit = None
        for k in lengths:
            if i + k <= len(words) and tuple(words[i:i + k]) in by_len[k]:
                hit = (k, by_len[k][tuple(words[i:i + k])])
                break
        if hit:
            k, typ = hit
            out.append((title[toks[i][1]:toks[i + k - 1][2]], typ, i, i + k - 1))
            i += k
        else:
            i += 1
    return out


def tone(title, lexicon: dict[str, int]):
    s = sum(lexicon.get(w.lower(), 0) for w, _, _ in tokens(title))
    logits = [s, 0.5, -s]
    top = max(logits)
    e = [math.exp(x - top) for x in logits]
    z = sum(e)
    p, n, g = (x / z for x in e)
    label = "positive" if p >= n and p >= g else ("neutral" if n >= g else "negative")
    return {"s": s, "positive": p, "neutral": n, "negative": g, "score": p - g, "label": label}
