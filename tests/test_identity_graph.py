"""Connected components of the device-login graph against a union-find on the same made-up links."""

import random

from clickpath.operators import identity_graph
from rawrows import hit, micros, raw_frame


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    return find


def test_components_match_union_find(spark):
    rng = random.Random(11)
    rows, pairs = [], []
    for i in range(300):
        device = f"dev{rng.randrange(120)}"
        login = rng.choice([None, None, "", f"cust{rng.randrange(60)}", f"CUST{rng.randrange(5)}"])
        rows.append(hit(device, micros(i), user=login))
        if login is not None:
            pairs.append((("d", device), ("l", login)))
    # A long chain, to need several rounds.
    for i in range(40):
        rows.append(hit(f"chain{i}", micros(i), user=f"link{i}"))
        rows.append(hit(f"chain{i}", micros(i), user=f"link{i + 1}"))
        pairs += [(("d", f"chain{i}"), ("l", f"link{i}")), (("d", f"chain{i}"), ("l", f"link{i + 1}"))]
    find = _union_find(pairs)
    logins_of = {}
    for a, b in pairs:
        logins_of.setdefault(find(b), set()).add(b[1])
    expected = {a[1]: min(logins_of[find(a)]) for a, _ in pairs}
    got = {r.anonymous_id: r.person_id
           for r in identity_graph.identity_graph_components(raw_frame(spark, rows)).collect()}
    assert got == expected
    persons = identity_graph.identity_graph_persons(raw_frame(spark, rows)).collect()
    assert sum(p.devices for p in persons) == len(expected)
    assert sum(p.events for p in persons) == sum(1 for r in rows if r["user_pseudo_id"] in expected)
