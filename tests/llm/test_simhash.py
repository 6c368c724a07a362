import itertools
import random

import xxhash

from podium.llm.components import components
from podium.llm.simhash import close_fingerprints, distinct_documents, near_duplicates


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = 3 if len(words) >= 3 else len(words)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest reachable node of each node, by brute force."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_paths_stars_and_cycles(spark):
    random.seed(4)
    order = random.sample(range(60), 60)
    links = [*zip(order[:30], order[1:31]), *((order[31], x) for x in order[32:45]), (order[50], order[51]), (5, 5)]
    df = spark.createDataFrame(links + links[:4], "one long, other long")
    want = groups({x for link in links for x in link}, links)
    got = {r.node: r.component for r in components(df).collect()}
    assert got == {n: c for n, c in want.items() if n != c}
    assert components(df.limit(0)).count() == 0


def test_fingerprints_within_two_bits_are_joined(spark):
    rng = random.Random(8)
    marks = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(25):
        mark = rng.getrandbits(64)
        for _ in range(6):
            marks.add(mark - (mark >> 63 << 64))
            for bit in rng.sample(range(64), rng.choice([1, 2, 3])):
                mark ^= 1 << bit
    df = spark.createDataFrame([(m,) for m in marks], "mark long")
    near = [(a, b) for a, b in itertools.combinations(marks, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    assert near
    found = [(r.mark, r.other) for r in close_fingerprints(df).collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 2 for a, b in found)
    assert groups(marks, found) == groups(marks, near)


def test_documents_share_a_group_when_linked(spark):
    rng = random.Random(2)
    base = " ".join(rng.choices(["ab", "cd", "ef", "gh", "ij", "kl"], k=900))
    texts = [None, "", " \n", "One", "one two", "ONE\ttwo", base, base.upper(), base + " zz", base.replace("ab cd ef", "ab", 1), "far off from it all"]
    texts += [" ".join(rng.choices(base.split(), k=50)) for _ in range(20)]
    rows = [(i + 10, t, "mark", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component long")
    marks = {i: slow_fingerprint(t) for i, t, *_ in rows}
    near = [(a, b) for a, b in itertools.combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 2]
    want = groups(list(marks), near)
    got = near_duplicates(df).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {d: (f"{marks[d]:016x}", want[d]) for d in marks}
    assert len(got) == len(rows)
    kept = distinct_documents(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicates(df.limit(0)).count() == 0
