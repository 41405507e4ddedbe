"""Manifests against building every tree level by level on one machine."""

import hashlib
import random

import pytest

from yieldcast.llm import merkle
from yieldcast.llm.merkle import build_block, path_of, prove_records, record_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The top digest, and each node's sibling groups (left, right) on the way there."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place - place % 3
            paths[i].append((nodes[first:place], nodes[place + 1 : first + 3]))
            places[i] = place // 3
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def by_hand(rows):
    groups = {}
    for name, key, digest, changed in rows:
        groups.setdefault(name, []).append((key, digest, changed))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: climb([d for _, d, _ in sorted(groups[n])]) for n in names}
    root, tops = climb([trees[n][0] for n in names])
    found = []
    for name, top in zip(names, tops):
        subroot, paths = trees[name]
        for (key, digest, changed), path in zip(sorted(groups[name]), paths):
            folded = changed or digest
            for left, right in path + top:
                folded = sha(*left, folded, *right)
            siblings = [x for left, right in path + top for x in left + right]
            found.append((key, digest, subroot, root, sha(*siblings), folded))
    return sorted(found)


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 4, "": 1, "b": 2, "é": 30, "Z": 9, "z": 10}])
def test_proofs_equal_those_of_whole_trees(spark, sizes):
    rng = random.Random(7)
    rows = [(name, rng.randrange(10**6), sha(str(rng.random())), rng.choice([None, sha("changed")])) for name, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "source string, doc_id long, digest string, changed string").repartition(3)
    assert sorted(tuple(r) for r in prove_records(table, "source", "doc_id").collect()) == by_hand(rows)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 10, 27, 28])
def test_every_leaf_leads_to_the_top(size):
    nodes = [str(i).encode() for i in range(size)]
    top, steps = build_block(nodes, True)
    assert top.decode() == climb([n.decode() for n in nodes])[0]
    for i, digest in enumerate(nodes):
        for step in path_of(i, steps):
            digest = step.parent_of(digest)
        assert digest == top


def test_groups_larger_than_a_block(spark):
    rows = [("hot", i, sha(str(i)), None if i % 50 else sha("x")) for i in range(3 * merkle.BLOCK // 2)] + [("small", 5, sha("s"), None)]
    table = spark.createDataFrame(rows, "source string, doc_id long, digest string, changed string").repartition(4)
    assert sorted(tuple(r) for r in prove_records(table, "source", "doc_id").collect()) == by_hand(rows)


def test_records_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "é\n"), (None, "a:b", "")], "doc_id long, lang string, text string")
    assert {r[0] for r in docs.select(record_digest("doc_id", "lang", "text")).collect()} == {sha("1:1-3:é\n"), sha("-3:a:b0:")}
    nothing = spark.createDataFrame([], "source string, doc_id long, digest string, changed string")
    assert prove_records(nothing, "source", "doc_id").count() == 0
