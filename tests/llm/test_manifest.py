from hashlib import sha256

import numpy as np

from bizregister.llm.manifest import missing_nodes, verify_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields) -> str:
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def proof_and_root(nodes: list, at: int) -> tuple:
    """Siblings of one leaf upwards, and the root, by plain lists."""
    siblings = []
    while len(nodes) > 1:
        run = at // 16 * 16
        siblings += [n for i, n in enumerate(nodes[run:run + 16], run) if i != at]
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at //= 16
    return siblings, nodes[0]


def expected(rows: list) -> dict:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted((r[0] is not None, r[0] or 0, leaf(*r[:5])) for r in rows if r[1] == s) for s in sources}
    subroots = [proof_and_root([x[2] for x in leaves[s]], 0)[1] for s in sources]
    out = {}
    for i, s in enumerate(sources):
        top, root = proof_and_root(subroots, i)
        for at, (_, doc_id, own) in enumerate(leaves[s]):
            siblings, subroot = proof_and_root([x[2] for x in leaves[s]], at)
            out[s, doc_id, own] = subroot, root, "".join(siblings + top)
    return out


def check(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = verify_rows(docs, received="received", with_proof=True, **options).collect()
    want = expected(rows)
    changed = {leaf(*r[:5]) for r in rows if r[4] != r[5]}
    sources = {leaf(*r[:5]): r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        subroot, root, proof = want[sources[r.leaf], r.doc_id or 0, r.leaf]
        assert (r.subroot, r.root, r.proof, r.proof_sha256) == (subroot, root, proof, digest(proof))
        assert r.verified == (r.folded_root == root) == (r.leaf not in changed)


def test_proofs_match_trees_of_plain_lists(spark):
    # Made-up texts; every seventh one arrives changed.
    rows = [(i, s, None if i % 3 else "de", i, f"text {i} é", f"Text {i}" if i % 7 == 0 else f"text {i} é", 1)
            for s, n in (("big", 700), ("Zwölf", 12), ("one", 1), ("seventeen", 17)) for i in range(n)]
    check(spark, rows)
    check(spark, rows, block=50)  # blocks that cut through runs of siblings


def test_many_sources_null_values_and_repeated_rows(spark):
    rows = [(i, f"s{i % 40}", "en", 3, "abc", "abc", 0) for i in range(100)]
    rows += [(None, None, None, None, None, None, None), (None, None, None, None, "", "", 0), (5, None, None, 0, "", "x", 0)]
    check(spark, rows)
    twice = [(1, "a", "en", 1, "x", "x", 0)] * 2 + [(1, "a", "en", 1, "y", "y", 0)]
    check(spark, twice)


def test_single_row_and_empty_table(spark):
    check(spark, [(1, "a", "en", 1, "x", "x", 0)])
    assert verify_rows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_nodes_are_the_smallest_set():
    # Leaves 0-15 give their parent; only the parent's siblings are missing.
    assert [(level, m.tolist()) for level, m in missing_nodes(np.arange(16), 40)] == [(0, []), (1, [1, 2])]
    assert [m.tolist() for _, m in missing_nodes(np.array([1, 17]), 18)] == [[0, *range(2, 16), 16], []]
