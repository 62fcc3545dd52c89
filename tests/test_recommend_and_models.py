import math
import re
import statistics

import pytest
from conftest import SMALL
from tasklens.plans import jobs

LEVELS = ["energy_level", "focus_level", "difficulty"]
RANGES = {"energy_level": (1, 10), "focus_level": (1, 10), "difficulty": (1, 5)}
CATS = ["category", "priority", "mood", "intent"]


def _terms(text, stop):
    words = [w for w in re.findall(r"\w{2,}", text.lower()) if w not in stop]
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _text(r):
    return " ".join([r.task, " ".join(r.tags), r.notes]).strip()


def _brute_force(log_rows, query, stop):
    """Dense cosine ranking for one request, computed row by row."""
    name = query.context_task.lower().strip()
    mine = [r for r in log_rows if r.user_id == query.user_id]
    same = [r for r in mine if r.task == name]
    if not same or len(mine) < 5:
        return []
    ctx = max(same, key=lambda r: (r.date, r.task_id))
    cands = [r for r in mine if not (query.exclude_completed and r.completed)]
    med = {}
    for c in LEVELS:
        vals = [getattr(r, c) for r in cands if getattr(r, c) is not None and getattr(r, c) != -1]
        med[c] = statistics.median(vals) if vals else None

    def imp(r, c):
        v = getattr(r, c)
        v = med[c] if v is None or v == -1 else float(v)
        lo, hi = RANGES[c]
        return None if v is None else min(max(v, lo), hi)

    lv = {c: [imp(r, c) for r in cands] for c in LEVELS}
    mu = {c: sum(lv[c]) / len(lv[c]) for c in LEVELS}
    sd = {c: math.sqrt(sum((x - mu[c]) ** 2 for x in lv[c]) / len(lv[c])) or 1.0 for c in LEVELS}
    docs = [_terms(_text(r), stop) for r in cands]
    df = {}
    for d in docs:
        for t in set(d):
            df[t] = df.get(t, 0) + 1
    idf = {t: math.log((1 + len(cands)) / (1 + n)) + 1 for t, n in df.items()}

    def vec(ts):
        v = {}
        for t in ts:
            if t in idf:
                v[t] = v.get(t, 0.0) + idf[t]
        norm = math.sqrt(sum(x * x for x in v.values()))
        return {t: x / norm for t, x in v.items()} if norm else {}

    known = {c: {getattr(r, c) for r in cands} for c in CATS}
    q_cat = {"category": query.category_override or ctx.category, "priority": query.priority_override or ctx.priority,
             "mood": ctx.mood, "intent": ctx.intent}
    q_cat = {c: (v if v in known[c] else None) for c, v in q_cat.items()}
    q_text = vec(_terms(_text(ctx), stop))
    q_z = {c: (imp(ctx, c) - mu[c]) / sd[c] for c in LEVELS}
    scored = []
    for r, d in zip(cands, docs):
        c_text = vec(d)
        c_z = {c: (imp(r, c) - mu[c]) / sd[c] for c in LEVELS}
        dot = sum(w * c_text.get(t, 0.0) for t, w in q_text.items())
        dot += sum(q_z[c] * c_z[c] for c in LEVELS)
        dot += sum(1 for c in CATS if q_cat[c] is not None and q_cat[c] == getattr(r, c))
        nq = (1 if q_text else 0) + sum(z * z for z in q_z.values()) + sum(v is not None for v in q_cat.values())
        nc = (1 if c_text else 0) + sum(z * z for z in c_z.values()) + sum(getattr(r, c) is not None for c in CATS)
        s = dot / math.sqrt(nq * nc) if nq and nc else 0.0
        if s < 1 - 1e-9:
            scored.append((-round(s, 12), r.task_id, s))
    scored.sort()
    return [(i + 1, t, s) for i, (_, t, s) in enumerate(scored[: query.top_n])]


def test_reasons_cover_every_recommendation(spark):
    recs = jobs.recommend_tasks(spark, SMALL).count()
    reasons = jobs.recommendation_reasons(spark, SMALL).collect()
    assert len(reasons) == recs
    assert all(r.reason for r in reasons)
