"""Repair of one conversation by a forward search that keeps whole audits."""

from collections import defaultdict

BLANKS = " \t\n\x0b\f\r"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
LEGAL = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}


def with_inserts(best):
    """Add, to the best (cost, audit, turns) by last role, what further inserted turns reach."""
    for _ in range(3):
        for last, (cost, audit, kept) in list(best.items()):
            role = NEXT[last]
            way = (cost + 3, audit + "I", [*kept, ({"u": "user", "a": "assistant"}[role], "")])
            best[role] = min(best.get(role, way), way)
    return best


def plain_repair(rows):
    """Report and repaired turns of one conversation's (turn, role, text) rows."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        rest = text.rstrip(BLANKS)
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen
                      else "" if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = {"": (0, "", [])}
    for (_, role, text), fault in zip(rows, faults):
        ways = defaultdict(list)
        for last, (cost, audit, kept) in with_inserts(best).items():
            ways[last].append((cost + 4, audit + "D", kept))
            if fault in ("", "truncated"):
                cost += 3 if fault else 0
                if last in LEGAL.get(role[:1], ()):
                    ways[role[0]].append((cost, audit + "K", [*kept, (role, text)]))
                new = NEXT[last]
                ways[new].append((cost + 3, audit + "R", [*kept, ({"u": "user", "a": "assistant"}[new], text)]))
        best = {last: min(w) for last, w in ways.items()}
    cost, audit, kept = min(way for last, way in with_inserts(best).items() if last in ("", "a"))
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [(a[1][:1] + b[1][:1]) for a, b in zip(rows, rows[1:])]
    report = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in
              ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit)
    return report, kept
