"""Plain-Python statements of what the jobs compute, used as test oracles.

They run on the driver over small test tables only.
"""

from __future__ import annotations

import ast
import json
from collections import defaultdict

# Weight tables of the predictor, by rarity 0-7 and tier 0-3.
W = [1.000, 1.333, 1.528, 1.667, 1.774, 1.862, 1.936, 2.000]
R = [1.20, 1.15, 1.10, 1.05, 0.98, 0.90, 0.82, 0.75]
T = [0.00, 1.2, 1.1, 0.95]
# Second factor tables: A by rarity 0-7, B by tier 1-3.
A = [1.10, 1.08, 1.05, 1.02, 1.00, 0.97, 0.94, 0.90]
B = [1, 0.9, 0.8]


def load(value):
    try:
        return json.loads(value)
    except Exception:
        pass
    try:
        return ast.literal_eval(value)
    except Exception:
        return "BAD"


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def short_name(cid):
    parts = cid.split("_") if isinstance(cid, str) else []
    return parts[1] if len(parts) >= 2 and parts[1] != "" else None


def classify(value):
    """(reason or None, document) following the documented order of checks."""
    if value is None or value.strip() == "":
        return "empty", None
    d = load(value)
    if d == "BAD":
        return "unparseable", None
    md = d.get("metadata") if isinstance(d, dict) else None
    if not isinstance(md, dict) or md.get("match_id") is None:
        return "no_match_id", d
    info = d.get("info")
    parts = info.get("participants") if isinstance(info, dict) else None
    if not isinstance(parts, list):
        return "no_participants", d
    for p in parts:
        if not isinstance(p, dict) or not is_int(p.get("placement")) or not isinstance(p.get("units"), list):
            return "bad_participant", d
    for p in parts:
        for u in p["units"]:
            if not isinstance(u, dict) or not is_int(u.get("rarity")) or not is_int(u.get("tier")):
                return "bad_unit", d
            if short_name(u.get("character_id")) is None:
                return "bad_unit", d
    return None, d


def boards_of(doc):
    return [
        (p["placement"], [(u["character_id"], u["rarity"], u["tier"]) for u in p["units"]])
        for p in doc["info"]["participants"]
    ]


def dedup(values):
    """{(match_id, placement): least non-empty units list} over document texts."""
    best = {}
    for v in values:
        reason, doc = classify(v)
        if reason:
            continue
        mid = doc["metadata"]["match_id"]
        for placement, units in boards_of(doc):
            if not units:
                continue
            k = (mid, placement)
            if k not in best or units < best[k]:
                best[k] = units
    return best


def unit_stats(boards):
    """{(character, rarity, tier): (placement_sum, n)} over {(match, placement): units}."""
    acc = defaultdict(lambda: [0, 0])
    for (_, placement), units in boards.items():
        for cid, r, t in units:
            a = acc[(short_name(cid), r, t)]
            a[0] += placement
            a[1] += 1
    return {k: tuple(v) for k, v in acc.items()}


def pick(table, i):
    return table[i] if i is not None and 0 <= i < len(table) else None


def effective_weight(r, t, alternate=False):
    if alternate:
        parts = [pick(W, r), pick(A, r), pick(B, t - 1 if t is not None else None)]
    else:
        parts = [pick(W, r), pick(R, r), pick(T, t)]
    if any(p is None for p in parts):
        return None
    return parts[0] * parts[1] * parts[2]


def predict(slots, stats, alternate=False):
    """slots: list of (character, tier); stats as from unit_stats."""
    by_ct = defaultdict(list)
    for (c, r, t), (s, n) in stats.items():
        by_ct[(c, t)].append((r, s / n))
    matched, num, den = 0, 0.0, 0.0
    seen_weight = False
    for c, t in slots:
        for r, avg in by_ct.get((c, t), []):
            matched += 1
            w = effective_weight(r, t, alternate)
            if w is not None:
                seen_weight = True
                num += avg * w
                den += w
    return matched, (num / den if seen_weight and den != 0 else None)


def user_slot(line):
    fields = line.split(", ")
    if len(fields) < 2:
        return None
    tier = fields[1].strip()
    try:
        if not tier.lstrip("+-").isdigit():
            return None
        return fields[0], int(tier)
    except ValueError:
        return None


def latest_matches(landings):
    """{match_id: document}: each valid match once, from its latest landing (then the least requested id)."""
    best = {}
    for r in landings:
        reason, doc = classify(r.value)
        if reason is None:
            rank = (-r.fetched_at.timestamp(), r.match_id)
            mid = doc["metadata"]["match_id"]
            if mid not in best or rank < best[mid][0]:
                best[mid] = (rank, doc)
    return {mid: doc for mid, (_, doc) in best.items()}


def item_numbers(unit):
    items = unit.get("items")
    return [i for i in items if is_int(i)] if isinstance(items, list) else []
