"""A plain-Python statement of the matching rule, used to check the Spark plans."""

from __future__ import annotations

import regex

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def tokens(text: str) -> list[str]:
    return TOKEN.findall(text.lower())


def phrases(concept_rows) -> list[tuple]:
    """(class_uri, ontology_uri, match_type, phrase, tokens) per distinct phrase."""
    seen = {}
    for cls, onto, label, _defs, syns in concept_rows:
        seen[cls] = (cls, onto, label, syns)
    out = set()
    for cls, onto, label, syns in seen.values():
        if label is not None:
            out.add((cls, onto, "PREF", label))
        for s in syns or []:
            if s is not None:
                out.add((cls, onto, "SYN", s))
    return [(c, o, m, p, tuple(tokens(p))) for c, o, m, p in out if tokens(p)]


def hits(term: str, vocab: list[tuple]) -> list[tuple]:
    t = tokens(term)
    out = []
    for cls, onto, mtype, phrase, ptoks in vocab:
        n = len(ptoks)
        for i in range(len(t) - n + 1):
            if tuple(t[i:i + n]) == ptoks:
                out.append((i + 1, n, cls, onto, mtype, phrase))
    return out


def weight(mtype: str, n: int) -> int:
    return (10 if mtype == "PREF" else 5) + (3 if n >= 2 else 0)


def scores(term: str, vocab: list[tuple]) -> dict[str, int]:
    per = {}
    for start, n, _cls, onto, mtype, _p in hits(term, vocab):
        for pos in range(start, start + n):
            key = (onto, pos)
            per[key] = max(per.get(key, 0), weight(mtype, n))
    out = {}
    for (onto, _pos), w in per.items():
        out[onto] = out.get(onto, 0) + w
    return out


def best(term: str, vocab: list[tuple]):
    s = scores(term, vocab)
    if not s:
        return None
    onto = sorted(s, key=lambda o: (-s[o], o.encode()))[0]
    hs = [h for h in hits(term, vocab) if h[3] == onto]
    start, n, cls, _o, mtype, phrase = sorted(
        hs, key=lambda h: (h[0], -h[1], h[4], h[2].encode(), h[5].encode()))[0]
    return (onto, cls, mtype, phrase, s[onto])


def edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
