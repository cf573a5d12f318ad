"""Repair, shared openings and sharding against direct searches. All chat turns are made up for these tests."""

import hashlib
import heapq
import random
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlake.llm import prefix_trie, repair, sharding

CHAT = "conv_id long, turn long, role string, text string"


def cheapest_by_best_first_search(initials, faults):
    """The least (cost, audit) over all repairs, by expanding the cheapest unfinished one."""
    heap, done = [(0, "", "", 0)], set()
    while True:
        cost, audit, last, i = heapq.heappop(heap)
        if (last, i) in done:
            continue
        done.add((last, i))
        if i == len(initials) and last in ("", "a"):
            return cost, audit
        steps = [(5, "I", r, i) for r in "ua"]
        if i < len(initials):
            steps.append((2, "D", last, i + 1))
            if faults[i] in (repair.FINE, repair.TRUNCATED):
                more = 5 if faults[i] == repair.TRUNCATED else 0
                steps += [(1 + more, "R", r, i + 1) for r in "ua"] + [(more, "K", initials[i], i + 1)]
        for price, edit, role, at in steps:
            if edit == "D" or last + role in ("s", "u", "su", "ua", "au"):
                heapq.heappush(heap, (cost + price, audit + edit, role, at))


def test_cheapest_edits_equal_a_best_first_search():
    rng = random.Random(5)
    for _ in range(3000):
        n = rng.randrange(9)
        initials = [rng.choice("uuaasx") for _ in range(n)]
        faults = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(n)]
        cost, edits = repair.cheapest_edits(initials, faults)
        assert (cost, "".join(e for _, e, _ in edits)) == cheapest_by_best_first_search(initials, faults)


def test_long_conversations_are_repaired():
    initials = list("uua" * 20_000)
    cost, edits = repair.cheapest_edits(initials, [0] * len(initials))
    assert cost <= 40_000 and len(edits) >= len(initials)


def test_repaired_turns_and_counts(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", " \t"), (1, 4, "assistant", "Good day!"),
            (2, None, "assistant", "Hm"), (2, 3, "assistant", "Yes."), (2, 3, "assistant", "Yes."), (3, None, None, None)]
    extra = spark.createDataFrame(rows, CHAT).withColumns({"at": F.lit(1), "position": F.lit("x"), "fault": F.lit(None).cast("int")})
    plans, turns = repair.repair(extra)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found[1] == (1, 1, 0, 0, 1, 2, "KKDK")
    assert found[2] == (0, 0, 1, 1, 2, 6, "DDD")
    assert found[3] == (0, 1, 0, 0, 0, 2, "D")
    lines = [f"{r.role}:{r.text}" for r in turns.where("conv_id = 1").orderBy("position").collect()]
    assert lines == ["system:Be kind.", "user:Hello.", "assistant:Good day!"]
    digests = {r.conv_id: r.sha256 for r in repair.transcript_digests(turns).collect()}
    assert digests == {1: hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], CHAT)
    plans, turns = repair.repair(none)
    assert plans.count() == 0 and turns.count() == 0
    assert prefix_trie.prefix_trie(none.withColumnRenamed("turn", "position")).count() == 0
    assert sharding.shuffle_into_shards(none, 3).count() == 0


def direct_trie(conversations):
    """Nodes by (conv_id, depth) from the lists of all members of every prefix."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = conversations[conv_id]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = {}
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(prefix))
        nodes[ids[0], len(prefix)] = (
            members[prefix[:-1]][0] if prefix else None, len(ids), sum(len(p) == len(prefix) + 1 for p in below), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest())
    return nodes


@pytest.mark.parametrize("shard_turns", [7, 40, 10_000])
def test_prefix_trie_equals_a_direct_count(spark, shard_turns):
    rng = random.Random(11)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a", "b c", ""])) for _ in range(rng.randrange(5))] for c in range(60)}
    conversations |= {c: [("user", "a"), ("user", "b c"), ("", "a")] for c in range(60, 90)}
    conversations[90] = [("user", "a")] * 50
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None) for c in conversations] + [(None, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, position long, role string, text string").withColumn("depth", F.lit("x"))
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
             for r in prefix_trie.prefix_trie(turns, shard_turns).collect()}
    assert found == direct_trie(conversations)


def test_slot_table_is_minimal_and_rejects_foreign_digests():
    keys = np.random.default_rng(1).integers(0, 2**63, (2, 5000), "uint64")
    keys[0, :10] = 7  # equal first halves
    table = prefix_trie.SlotTable(*keys)
    assert sorted(table.find(*keys)) == list(range(5000))
    with pytest.raises(ValueError):
        table.find(keys[0], keys[1] + np.uint64(1))


def test_hypergeometric_draws_follow_their_distribution():
    rng = np.random.default_rng(3)
    good, bad, drawn, n = 12, 9, 8, 20_000
    counts = Counter(sharding.hypergeometric(rng, good, bad, drawn) for _ in range(n))
    expected = {k: n * comb(good, k) * comb(bad, drawn - k) / comb(good + bad, drawn) for k in range(9)}
    assert sum((counts[k] - e) ** 2 / e for k, e in expected.items()) < 30
    huge = [sharding.hypergeometric(rng, 10**11, 3 * 10**11, 10**10) for _ in range(20)]
    assert abs(np.mean(huge) - 25 * 10**8) < 10**5


def test_shards_are_exact_whole_and_uniform(spark):
    rows = spark.range(103).select("id", F.lit("same").alias("shard"), F.lit(None).cast("string").alias("slot")).repartition(5)
    pairs, first_shard = Counter(), np.zeros(103)
    for seed in range(12):
        placed = sharding.shuffle_into_shards(rows, 4, seed).select("row.id", "shard", "slot").toPandas()
        assert sorted(placed.id) == list(range(103))
        assert sorted(placed.shard.value_counts()) == [25, 26, 26, 26]
        for _, part in placed.groupby("shard"):
            assert sorted(part.slot) == list(range(len(part)))
        first_shard[placed.id[placed.shard == 0]] += 1
        together = placed.set_index("id").shard
        pairs[bool(together[0] == together[1])] += 1
    assert first_shard.max() <= 10 and pairs[False] > 2
