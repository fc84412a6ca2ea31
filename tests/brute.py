"""Plain-Python versions of the graph algorithms, for small inputs in tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque

import numpy as np

DIGITS = re.compile(r"[0-9]+")
BIGINT_MAX = 2**63 - 1


def listings(lines) -> dict[int, set[int]]:
    """F(u) per user over an iterable of (user_id, friends) rows."""
    f: dict[int, set[int]] = defaultdict(set)
    for user, friends in lines:
        if friends is None:
            continue
        f[user]
        for tok in friends.split(","):
            if DIGITS.fullmatch(tok) and int(tok) <= BIGINT_MAX:
                f[user].add(int(tok))
    return f


def owners(lines) -> set[int]:
    return {u for u, _ in lines}


def nodes(lines, f) -> set[int]:
    out = set(owners(lines))
    for vs in f.values():
        out |= vs
    return out


def two_way(f) -> dict[int, set[int]]:
    n: dict[int, set[int]] = defaultdict(set)
    for u, vs in f.items():
        for v in vs:
            if v != u and u in f.get(v, ()):
                n[u].add(v)
    return n


def undirected(f) -> dict[int, set[int]]:
    g: dict[int, set[int]] = defaultdict(set)
    for u, vs in f.items():
        for v in vs:
            if v != u:
                g[u].add(v)
                g[v].add(u)
    return g


def components(all_nodes, g) -> dict[int, int]:
    parent = {v: v for v in all_nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, vs in g.items():
        for v in vs:
            a, b = find(u), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots: dict[int, int] = {}
    for v in all_nodes:
        r = find(v)
        roots[r] = min(roots.get(r, r), v)
    return {v: roots[find(v)] for v in all_nodes}


def bfs(n, source) -> dict[int, int]:
    dist = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in n.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def pagerank(all_nodes, f, d=0.85, iters=2000) -> dict[int, float]:
    ids = sorted(all_nodes)
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = {u: [v for v in vs if v != u] for u, vs in f.items()}
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n)
        dangling = 0.0
        for u in ids:
            targets = out.get(u, [])
            if targets:
                share = d * r[idx[u]] / len(targets)
                for v in targets:
                    new[idx[v]] += share
            else:
                dangling += r[idx[u]]
        new += d * dangling / n
        if np.max(np.abs(new - r)) < 1e-15:
            r = new
            break
        r = new
    return {v: float(r[idx[v]]) for v in ids}


def label_propagation(node_ids, n, rounds=5) -> dict[int, int]:
    label = {v: v for v in node_ids}
    for _ in range(rounds):
        new = dict(label)
        for u in node_ids:
            if n.get(u):
                c = Counter(label.get(v, v) for v in n[u])
                top = max(c.values())
                new[u] = min(lab for lab, k in c.items() if k == top)
        label = new
    return label


def core_numbers(node_ids, n) -> dict[int, int]:
    deg = {v: len(n.get(v, ())) for v in node_ids}
    core = {}
    remaining = set(node_ids)
    k = 0
    while remaining:
        k = max(k, min(deg[v] for v in remaining))
        stack = [v for v in remaining if deg[v] <= k]
        while stack:
            v = stack.pop()
            if v not in remaining:
                continue
            remaining.discard(v)
            core[v] = k
            for w in n.get(v, ()):
                if w in remaining:
                    deg[w] -= 1
                    if deg[w] <= k:
                        stack.append(w)
    return core


def two_hop_reach(n) -> dict[int, int]:
    out = {}
    for u, vs in n.items():
        if not vs:
            continue
        seen = set(vs)
        for v in vs:
            seen |= n.get(v, set())
        seen.discard(u)
        out[u] = len(seen)
    return out
