import random

import numpy as np
import pytest
import xxhash

from ratingkit.llm import simhash
from ratingkit.llm.components import connected_components


def plain_fingerprint(text) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(rows: list[tuple], near) -> list:
    """For each (id, value), the smallest id that links lead to, by plain search."""
    found = []
    for start in range(len(rows)):
        seen, todo = {start}, [start]
        while todo:
            i = todo.pop()
            for j in range(len(rows)):
                if j not in seen and near(rows[i][1], rows[j][1]):
                    seen.add(j)
                    todo.append(j)
        found.append(min(rows[i][0] for i in seen))
    return found


def test_every_half_has_one_nearest_code_word():
    patterns, first, within = simhash.error_patterns(2)
    assert (within[:, 0] == 1).all()
    assert (simhash.remainder(patterns[first]) == np.arange(1 << 11)).all()


def test_close_fingerprints_meet_at_the_nearest_anchor():
    draw = np.random.default_rng(1)
    x = draw.integers(-2**63, 2**63 - 1, 3000)
    flips = [int(a) ^ int(b) for a, b in np.int64(1) << draw.integers(0, 62, (3000, 2))]
    y = x ^ np.array(flips)
    _, nearest = simhash.near_anchors(x, 0)
    row, anchors = simhash.near_anchors(y, 2)
    replicas = set(zip(row.tolist(), anchors.tolist()))
    assert all((i, a) in replicas for i, a in enumerate(nearest.tolist()))
    assert len(replicas) == len(row)


def test_links_equal_brute_force(spark):
    draw = random.Random(2)
    values = {draw.getrandbits(64) for _ in range(60)}
    for v in list(values):
        values.update(v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(4))
    signed = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    got = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_chains_rings_and_stars_are_whole_components(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(100, 150)]
    ring = [(2000 + i, 2000 + (i + 1) % 7) for i in range(7)]
    got = connected_components(spark.createDataFrame(chain + star + ring + [(5, 5)], "a long, b long")).collect()
    groups = {}
    for r in got:
        groups.setdefault(r["component"], set()).add(r["node"])
    assert sorted(map(len, groups.values())) == [7, 51, 61]
    assert len(got) == 119


def test_documents_equal_brute_force(spark):
    base = "the quick brown fox jumps over the lazy dog and runs far away from here " * 4
    texts = [base, base.upper(), base + " x", None, "", " \n", "one", "ONE", "two words", "three short words",
             base * 30, base * 30 + " y", "é É", "word " * 70_000, "word\x1cword"]
    rows = [(i + 5, t) for i, t in enumerate(texts)] + [(5, base)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int")
    got = sorted(tuple(r) for r in simhash.near_duplicates(docs).collect())
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    roots = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    want = sorted((i, f - 2**64 if f >= 2**63 else f, c) for (i, f), c in zip(prints, roots))
    assert got == want


@pytest.mark.parametrize("rows", [[], [(None, None, "a"), (None, "x y", "b"), (3, None, None)]])
def test_null_ids_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert simhash.near_duplicates(docs).count() == len(rows)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows)


def test_one_document_of_each_group_is_kept(spark):
    rows = [(4, "a b c d e"), (2, "a b c d e"), (2, "a b c d e"), (9, "p q r s t u v")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 9]
