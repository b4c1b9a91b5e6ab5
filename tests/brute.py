"""Plain-Python restatements of job rules, used as brute-force checks on small tables."""

import json
import math
import unicodedata

import duckdb
import regex

from postwave.plans import reference_sql

WORD = r"[\p{L}\p{N}]+"
KW_TOKEN = r"[\p{L}\p{N}_]{2,}"
STOP = set(
    "a an and are as at be but by for from has have how i if in into is it its of on or our "
    "so than that the their this to was we were what why with you your".split()
)


def norm(text):
    return unicodedata.normalize("NFKC", text).lower()


def current_posts(root, extra_sql=""):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("landed_posts", "search_topics", "model_terms", "landed_users"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    df = con.execute(f"WITH c AS ({reference_sql.statement('current_posts')}) SELECT * FROM c {extra_sql}").fetchdf()
    return con, df.astype(object).where(df.notna(), None)


def lexicons(con):
    lex = {}
    for model, label, term in con.execute("SELECT model, label, term FROM model_terms").fetchall():
        lex.setdefault(model, {}).setdefault(term, set()).add(label)
    return lex


def vote(lex, model, text):
    if text is None:
        return None
    counts = {}
    for tok in regex.findall(WORD, norm(text)):
        for label in lex.get(model, {}).get(tok, ()):
            counts[label] = counts.get(label, 0) + 1
    if not counts:
        return "other"
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


def keywords(text, top_n=5):
    if text is None:
        return []
    toks = [t for t in regex.findall(KW_TOKEN, norm(text)) if t not in STOP]
    if not toks:
        return []
    counts = {}
    for t in toks:
        counts[t] = counts.get(t, 0) + 1
    nrm = math.sqrt(sum(c * c for c in counts.values()))
    cands = {}
    for t in counts:
        cands[t] = counts[t] / nrm
    for a, b in zip(toks, toks[1:]):
        s = counts[a] / nrm if a == b else (counts[a] + counts[b]) / (math.sqrt(2) * nrm)
        cands[f"{a} {b}"] = s
    ranked = sorted(((round(s + 0.0, 4), p) for p, s in cands.items()), key=lambda x: (-x[0], x[1]))
    return [(i + 1, p, s) for i, (s, p) in enumerate(ranked[:top_n])]


def tags(text, sigil):
    return regex.findall(r"(?:^|[^\p{L}\p{N}_])" + regex.escape(sigil) + r"([\p{L}\p{N}_]+)", norm(text))


def clean(text):
    t = norm(text)
    t = regex.sub("[​-‍﻿]", "", t)
    return " ".join(t.split())


def rule_matches(rule, text):
    words = regex.findall(r"[\p{L}\p{N}_]+", norm(text))
    tagged = set(regex.findall(r"#([\p{L}\p{N}_]+)", norm(text)))
    joined = " " + " ".join(words) + " "
    for alt in regex.split(r"\s+OR\s+", rule):
        ok = True
        for term in regex.findall(r'"[^"]*"|\S+', alt):
            if term.startswith('"'):
                pw = regex.findall(r"[\p{L}\p{N}_]+", norm(term[1:-1]))
                ok &= bool(pw) and (" " + " ".join(pw) + " ") in joined
            elif term.startswith("#"):
                ok &= norm(term[1:]) in tagged
            else:
                ok &= norm(term) in words
        if ok:
            return True
    return False


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        m = min(members)
        for n in members:
            out[n] = (m, len(members))
    return out


def pagerank(nodes, weights, damping=0.85, iters=500):
    nodes = sorted(nodes)
    n = len(nodes)
    out = {}
    for (s, d), w in weights.items():
        out[s] = out.get(s, 0.0) + w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(rank[v] for v in nodes if v not in out)
        new = {v: (1 - damping) / n + damping * dangling / n for v in nodes}
        for (s, d), w in weights.items():
            new[d] += damping * rank[s] * w / out[s]
        rank = new
    return rank


def page_posts(body):
    try:
        page = json.loads(body)
    except (ValueError, TypeError):
        return None
    return page.get("data") or []
