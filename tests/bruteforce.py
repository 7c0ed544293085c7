"""Plain-Python versions of the scoring rules, giving the expected results."""

from __future__ import annotations

import math
from collections import Counter

import regex

TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")


def tfidf(texts: dict, stop_words, ngrams: int = 1, max_terms: int | None = None) -> dict:
    counts = {}
    for key, text in texts.items():
        words = [w for w in TOKEN.findall((text or "").lower()) if w not in stop_words]
        terms = list(words)
        if ngrams >= 2:
            terms += [f"{a} {b}" for a, b in zip(words, words[1:])]
        counts[key] = Counter(terms)
    n = len(texts)
    df, total = Counter(), Counter()
    for c in counts.values():
        df.update(c.keys())
        total.update(c)
    vocab = set(df) if max_terms is None else set(sorted(total, key=lambda t: (-total[t], t))[:max_terms])
    vectors = {}
    for key, c in counts.items():
        w = {t: k * (math.log((1 + n) / (1 + df[t])) + 1) for t, k in c.items() if t in vocab}
        norm = math.sqrt(sum(v * v for v in w.values()))
        vectors[key] = {t: v / norm for t, v in w.items()} if norm else {}
    return vectors


def dot(a: dict, b: dict) -> float:
    if len(a) > len(b):
        a, b = b, a
    return sum(v * b.get(t, 0.0) for t, v in a.items())


def top(scores: dict, n: int) -> list:
    """[(item, score)] best first by score rounded to 9 decimals, then item."""
    ordered = sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))
    return ordered[:n]


def content_recs(seeds: dict, vectors: dict, n: int) -> dict:
    out = {}
    for user, items in seeds.items():
        profile = Counter()
        for i in items:
            for t, v in vectors.get(i, {}).items():
                profile[t] += v
        scores = {}
        for item, vec in vectors.items():
            if item in items:
                continue
            s = dot(profile, vec)
            if s > 0:
                scores[item] = s
        out[user] = top(scores, n)
    return out
