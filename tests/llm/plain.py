"""Plain, slow versions of the operators' results, to compare with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def without_repeats(docs: dict, window: int = 20) -> dict:
    """(words, words removed, digest of the kept words) by id."""
    seen, out = set(), {}
    for i in sorted(docs):
        words = SPACED.findall(docs[i] or "")
        gone = set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at: at + window])
            if run in seen:
                gone.update(range(at, at + window))
            seen.add(run)
        out[i] = (len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def near_groups(docs: dict, n: int, percent: int) -> dict:
    """(set size, smallest id that links reach) by id."""
    sets = {}
    for i, text in docs.items():
        words = SPACED.findall((text or "").translate(FOLD))
        sets[i] = {tuple(words[k: k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    holders = defaultdict(list)
    for i, grams in sets.items():
        for gram in grams:
            holders[gram].append(i)
    root = {i: i for i in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    pairs = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    for a, b in pairs:
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in docs}


def contamination(docs: dict, items: list, window: int = 13) -> dict:
    """(words, words hit, ids of items found) by id."""
    windows = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(FOLD))
        for at in range(max(1, len(words) - window + 1)):
            if words:
                windows[tuple(words[at: at + window])].add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for i, text in docs.items():
        words = ALPHANUMERIC.findall((text or "").translate(FOLD))
        hit, found = set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if (run := tuple(words[at: at + size])) in windows:
                    hit.update(range(at, at + size))
                    found |= windows[run]
        out[i] = (len(words), len(hit), sorted(found))
    return out


def license_names(text: str | None) -> tuple:
    """(words, places, first place, last place, labels)"""
    words = ALPHANUMERIC.findall((text or "").translate(FOLD))
    places = [(at, label) for label, name in (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
              for at in range(len(words)) if words[at: at + len(name.split())] == name.split()]
    starts = [p for p, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def nearest(vectors: dict, k: int) -> set:
    """(query, rank, vector, score) of every fiftieth vector."""
    whole = {i: [math.floor(256 * float(x)) for x in v] for i, v in vectors.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def copies(docs: list, keep=min) -> list:
    """(id, id that stays, group size, digest) of each row."""
    groups = defaultdict(list)
    for i, text in docs:
        groups[(text or "").translate(FOLD)].append(i)
    return sorted((i, keep(ids), len(ids), sha(text)) for text, ids in groups.items() for i in ids)


def hard_negatives(vectors: dict, anchors: list, n_positives=5, k=3, low=50, high=95) -> list:
    """``vectors`` maps ids to a vector and a label."""
    out = []
    for a in anchors:
        scores = sorted((-sum(x * y for x, y in zip(vectors[a][0], v)), i) for i, (v, _) in vectors.items() if i != a)
        same = [x for x in scores if vectors[x[1]][1] == vectors[a][1]]
        other = [x for x in scores if vectors[x[1]][1] != vectors[a][1]]
        for p, positive in same[:n_positives]:
            hard = [(-s, i) for s, i in other if low * -p <= 100 * -s <= high * -p]
            out += [(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(hard[:k], 1)]
    return sorted(out)


def prefix_nodes(conversations: dict) -> list:
    """(smallest member, depth, that of the parent, members, children, leaves, saved bytes, members that end) of each node."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += children[node] == 0
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((m[0], len(node), members[node[:-1]][0] if node else None, len(m), children[node], leaves[node], saved[node],
                   tuple(c for c in m if len(conversations[c]) == len(node))) for node, m in members.items())
