"""Test the prefix trie against a pure-Python reference built from full prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from cartcast.llm import prefix_trie
from cartcast.llm.monoid import Polynomial
from cartcast.llm.prefix_trie import build_trie, trie_report
from tests.llm.corpus import table, with_conflicting_columns

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FORKS_SCHEMA = "conv_id BIGINT, base_id BIGINT, base_turns BIGINT"


def reference_prefix_trie(turns, forks=()):
    stored_turns = defaultdict(list)
    normalized_turns = [
        (conv, turn is not None, turn or 0, role or "", text or "")
        for conv, turn, role, text in turns
    ]
    for conv, *_, role, text in sorted(
        row for row in normalized_turns if row[0] is not None
    ):
        stored_turns[conv].append((role, text))
    resolved_turns = dict(stored_turns) | {
        conv: stored_turns.get(base, [])[:n] + stored_turns.get(conv, [])[n:]
        for conv, base, n in forks
    }
    convs_by_prefix = defaultdict(list)
    for conv, messages in sorted(resolved_turns.items()):
        for depth in range(len(messages) + 1):
            convs_by_prefix[tuple(messages[:depth])].append(conv)

    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    rows = []
    for node in sorted(convs_by_prefix, key=len, reverse=True):
        conv_ids = convs_by_prefix[node]
        leaf_counts[node] += not child_counts[node]
        saved_bytes[node] += (
            (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
        )
        terminal_ids_hash = hashlib.sha256(
            ",".join(
                str(conv) for conv in conv_ids if len(resolved_turns[conv]) == len(node)
            ).encode()
        )
        parent = convs_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent,
                len(conv_ids),
                child_counts[node],
                leaf_counts[node],
                saved_bytes[node],
                terminal_ids_hash.hexdigest(),
            )
        )
        child_counts[node[:-1]] += 1
        leaf_counts[node[:-1]] += leaf_counts[node]
        saved_bytes[node[:-1]] += saved_bytes[node]
    return sorted(rows)


def report(spark, turns, forks=None, **kwargs):
    forks_df = (
        None
        if forks is None
        else with_conflicting_columns(table(spark, forks, FORKS_SCHEMA))
    )
    trie = build_trie(
        with_conflicting_columns(table(spark, turns, TURNS_SCHEMA)), forks_df, **kwargs
    )
    return sorted(map(tuple, trie_report(trie).collect()))


def make_conversations(count, seed):
    rng = random.Random(seed)
    return [
        (
            conv,
            10 * turn,
            rng.choice(["user", "user", "bot"]),
            rng.choice(["yes", "no", "héllo"]),
        )
        for conv in range(-5, count)
        for turn in range(rng.randint(1, 7))
    ]


def test_forks_produce_same_trie_as_expanded_conversations(spark):
    turns = make_conversations(300, 0)
    rng = random.Random(1)
    forks = [
        (conv, rng.randrange(-9, 310), rng.choice([0, 1, 2, 3, 6, 2**62]))
        for conv in range(0, 320, 2)
    ]
    assert report(spark, turns, forks) == reference_prefix_trie(turns, forks)


def test_conversations_and_nodes_can_span_multiple_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "_BLOCK_BITS", 4)
    long_conv_turns = [
        (conv, turn, "user", str(turn % 3))
        for conv, length in ((1, 600), (2, 250))
        for turn in range(length)
    ]
    turns = long_conv_turns + [
        (conv, 0, "user", "hi") for conv in range(-90, 200) if conv not in (1, 2)
    ]
    forks = [(2, 1, 100), (7, 1, 500), (1, 9, 3)]
    assert report(spark, turns, forks) == reference_prefix_trie(turns, forks)


def test_handles_edge_case_turns(spark):
    turns = [
        (1, None, None, None),
        (1, 0, "user", "x" * 300_000),
        (2, 5, "", ""),
        (2, 6, "user", "x" * 300_000),
        *[(3, 1, "user", "again")] * 2,
        *[(4, 1, "user", text) for text in ("b", "🙂", "a", "￿")],
        (4, None, "bot", "z"),
        (4, None, "bot", "y"),
        *[
            (5, turn, *message)
            for turn, message in enumerate(
                [("bot", "y"), ("bot", "z"), ("user", "a"), ("user", "b")]
            )
        ],
        (2**63 - 1, 0, "us", "er:again"),
        (-(2**63), 0, "us:er", "again"),
        (None, 0, "user", "nobody's"),
    ]
    assert report(spark, turns) == reference_prefix_trie(turns)


def test_empty_input_returns_no_nodes(spark):
    assert report(spark, []) == []


def test_nodes_reference_stored_turns_and_duplicate_forks_resolve_to_smallest_row(
    spark,
):
    turns = [
        (5, 0, "user", "a"),
        (5, 1, "bot", "b"),
        (1, 0, "user", "gone"),
        (1, 1, "bot", "c"),
        (9, 0, "user", "d"),
    ]
    forks = [(1, 5, 1), (1, 9, 1), (9, None, 4), (5, 1, None), (None, 5, 1)]
    trie = build_trie(
        table(spark, turns, TURNS_SCHEMA), table(spark, forks, FORKS_SCHEMA)
    )
    nodes = trie.nodes.select(
        "conv_id", "depth", "turn_conv_id", "turn_place"
    ).collect()
    assert sorted(map(tuple, nodes)) == [
        (1, 0, None, None),
        (1, 1, 5, 1),
        (1, 2, 1, 2),
        (5, 2, 5, 2),
    ]
    terminals_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert sorted(map(tuple, terminals_df.collect())) == [(1, 2), (5, 2), (9, 0)]


def test_fingerprint_collisions_raise_instead_of_merging_nodes(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_ATTEMPTS", 2)
    turns_df = table(
        spark, [(conv, 0, "user", str(conv)) for conv in range(8)], TURNS_SCHEMA
    )
    with pytest.raises(ValueError, match="sharing a fingerprint"):
        build_trie(turns_df, hashes=Polynomial(lanes=1, prime=7))


def test_fingerprints_concatenate_associatively_and_support_prefix_removal(spark):
    hasher = Polynomial(seed=3)
    one = lit(1)
    two = lit(2)
    a, b, c = (hasher.single(lit(letter)) for letter in "abc")
    ab = hasher.joined(a, one, b)
    bc = hasher.joined(b, one, c)
    abc = hasher.joined(ab, two, c)
    invariants = [
        abc == hasher.joined(a, one, bc),
        hasher.after(abc, a, one) == bc,
        ab != hasher.joined(b, one, a),
    ]
    assert all(
        spark.range(1)
        .select(*invariants, hasher.joined(hasher.empty, lit(0), a) == a)
        .first()
    )
