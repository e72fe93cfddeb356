"""A plain-Python replay of the load scripts, one file at a time, for checking the Spark plans.

Deliberately naive: it keeps the store as a list and deletes rows from a staging
list step by step, as the scripts do, so it shares no logic with the Spark code.
"""

from __future__ import annotations

import re

PERMISSION_WORDS = (("CREATE", 1), ("READ", 2), ("UPDATE", 4), ("DELETE", 8))
INT_TEXT = re.compile(r"^[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*$")


def int32(text):
    m = INT_TEXT.match(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def mask(text):
    return 0 if text is None else sum(bit for word, bit in PERMISSION_WORDS if word in text)


def strip(v):
    return None if v is None else v.strip(" ")


def _dedupe(rows, key, strict):
    seen, kept, dups = set(), [], 0
    for r in rows:
        k = key(r)
        if all(k[i] is not None for i in strict) and k in seen:
            dups += 1
            continue
        seen.add(k)
        kept.append(r)
    return kept, dups


def seed(feed, rows, resources, roles):
    """The seed script of one file: grow ``resources`` and ``roles`` (lists) in place."""
    if feed == "grant":
        if any(r[1] is not None and r[1] != "USER" for r in rows):
            return
        if any(r[4] is not None and int32(r[4]) is None for r in rows):
            return
        rows = [tuple(strip(v) if i not in (1, 4) else v for i, v in enumerate(r)) for r in rows]
        res = {(r[5], r[7], r[6]) for r in rows if None not in (r[5], r[7], r[6])}
        rol = {(r[8], "IDAM", "PUBLIC", "EXPLICIT") for r in rows if r[8] is not None}
    elif feed == "case":
        res = {(r[1], "CASE", r[1]) for r in rows if r[1] is not None}
        rol = {(r[3], "RESOURCE", "PUBLIC", "ROLE_BASED") for r in rows if r[3] is not None}
    else:
        res = {("Annotations", "ANNOTATION", r[5]) for r in rows if r[5] is not None}
        rol = set()
    resources.extend(sorted(x for x in res if x not in resources))
    new_roles = [x for x in rol if x not in roles]
    if not any(x[0] in {r[0] for r in roles} for x in new_roles):
        roles.extend(sorted(new_roles))


def replay(files, store, resources, roles, seeding=False):
    """``files``: [(feed, src_file, received_at, rows)]. Returns (appended, reports).

    With ``seeding``, each file's seed script runs right before its load.
    """
    store = list(store)
    resources, roles = list(resources), list(roles)
    appended, reports = [], {}
    for feed, src, _, rows in sorted(files, key=lambda f: (f[2], f[1])):
        if seeding:
            seed(feed, rows, resources, roles)
        names = {r[2] for r in resources}
        triples = set(resources)
        role_names = {r[0] for r in roles}
        n = len(rows)
        if feed in ("annotation", "grant") and any(r[1] is not None and r[1] != "USER" for r in rows):
            reports[src] = (n, None)
            continue
        if feed == "grant" and any(r[4] is not None and int32(r[4]) is None for r in rows):
            reports[src] = (n, None)
            continue
        if feed == "case":
            stage, dups = _dedupe(rows, lambda r: r, range(4))
            keys = {(g[0], g[6], g[2], g[8]) for g in store}
            present = [r for r in stage if None not in r and r in keys]
            stage = [r for r in stage if not (None not in r and r in keys)]
            ok = [r for r in stage if None not in r and r[1] in names and r[3] in role_names]
            new = []
            for r in ok:
                for s, t, nm in resources:
                    if nm == r[1]:
                        g = (r[0], "USER", r[2], "", 0, s, r[1], t, r[3])
                        if g not in store and g not in new:
                            new.append(g)
        elif feed == "annotation":
            stage, dups = _dedupe(rows, lambda r: r, range(6))
            keys = {(g[0], g[1], g[2], g[3], g[4], g[6]) for g in store if g[7] == "ANNOTATION"}

            def is_present(r):
                k = (r[0], r[1], r[2], r[3], mask(r[4]), r[5])
                return all(v is not None for v in k) and k in keys

            present = [r for r in stage if is_present(r)]
            stage = [r for r in stage if not is_present(r)]
            ok = [r for r in stage if None not in r and r[5] in names]
            new = []
            for r in ok:
                g = (r[0], r[1], r[2], r[3], mask(r[4]), "Annotations", r[5], "ANNOTATION", None)
                if g not in store and g not in new:
                    new.append(g)
        else:
            typed = [
                (strip(r[0]), r[1], strip(r[2]), strip(r[3]), None if r[4] is None else int32(r[4]),
                 strip(r[5]), strip(r[6]), strip(r[7]), strip(r[8]))
                for r in rows
            ]
            stage, dups = _dedupe(typed, lambda r: r, range(8))
            keys = set(store)
            present = [r for r in stage if None not in r[:8] and r in keys]
            stage = [r for r in stage if not (None not in r[:8] and r in keys)]
            ok = [
                r for r in stage
                if None not in r[:8] and (r[5], r[7], r[6]) in triples and (r[8] is None or r[8] in role_names)
            ]
            new = list(ok)
        store.extend(new)
        appended.extend((g, src) for g in new)
        reports[src] = (n, (dups, len(present), len(stage) - len(ok), len(ok), len(new)))
    return appended, reports
