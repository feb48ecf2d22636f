"""Periodic runs, learned quality rules and the conversation trie against plain versions.

All texts and chat turns written here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import conversation_trie, jobs, periodic_runs, quality_rules
from tests.conftest import data_dir

SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Clashing names on purpose: the operators use such columns themselves.
ODD = "doc_id long, text string, runs string, start int, period int, n_words string, rule int, kept string, label int"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a b", "na " * 20000, "ab" * 3000, "x y\x85z \U0001f600\x1c\t\v\f", "\x00", "#\n#\n\n#"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i % 4 else None, t, "r", 1, 2, "w", 3, "k", 4) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[:3] + rows, ODD)


def plain_runs(words) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing the words with themselves at every lag."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1] if len(words) else np.zeros(0, int)
    least: dict[tuple[int, int], int] = {}
    for period in range(1, len(ids) // 2 + 1):
        same = np.concatenate([[0], ids[:-period] == ids[period:], [0]]).astype(int)
        edges = np.flatnonzero(np.diff(same)).tolist()
        for a, b in zip(edges[::2], edges[1::2]):
            if b - a >= max(period, 12 - period):
                least.setdefault((a, b - a + period), period)
    return sorted((a, length, period) for (a, length), period in least.items())


def repetitive_text(draw: random.Random) -> list[str]:
    kind, letters = draw.randrange(5), draw.choice(["ab", "abc", "abcdefghij"])
    if kind == 0:
        return draw.choices(letters, k=draw.randrange(300))
    if kind == 1:  # whole rounds of a long period, with something around them
        unit = draw.choices(letters, k=draw.randrange(1, 90))
        return draw.choices(letters, k=5) + unit * draw.randrange(2, 7) + unit[: draw.randrange(len(unit))] + ["z"]
    if kind == 2:  # touching runs of one short period, out of step
        unit = draw.choices(letters, k=draw.randrange(1, 9))
        return unit * draw.randrange(5, 60) + unit[: draw.randrange(len(unit))] + unit * draw.randrange(5, 60)
    if kind == 3:
        before, after = ["a"], ["a", "b"]
        for _ in range(draw.randrange(3, 12)):
            before, after = after, after + before
        return after
    units = [draw.choices(letters, k=draw.randrange(1, 40)) for _ in range(3)]
    return [w for _ in range(draw.randrange(12)) for w in draw.choice(units) * draw.choice([1, 1, 2, 9])]


def test_runs_equal_a_comparison_at_every_lag(spark):
    draw = random.Random(5)
    texts = [repetitive_text(draw) for _ in range(400)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in periodic_runs.periodic_runs(docs).collect():
        words = texts[row.doc_id]
        want = plain_runs(words)
        assert [tuple(r) for r in row.runs] == want
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert row.n_words == len(words)


def test_run_digests_of_odd_rows(spark, odd):
    rows = periodic_runs.run_digests(odd).collect()
    assert len(rows) == odd.count()
    nothing = hashlib.sha256().hexdigest()
    silent = [r for r in rows if r.collapsed_sha256 == nothing]
    assert len(silent) == 3 + 4 + 4 and all(r.n_runs == 0 and r.start is None and r.runs_sha256 == nothing for r in silent)
    long = [r for r in rows if r.n_runs]
    assert [(r.start, r.length, r.period, r.exponent_milli) for r in long] == [(0, 20000, 1, 20_000_000)] * 2
    assert {r.runs_sha256 for r in long} == {hashlib.sha256(b"0,20000,1\n").hexdigest()}
    assert {r.collapsed_sha256 for r in long} == {hashlib.sha256(b"na").hexdigest()}
    assert periodic_runs.run_digests(odd.limit(0)).count() == 0


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, earlier, again = SPACED_WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if SPACED_WORD.search(line):
            again += line in earlier
            earlier.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_counts_equal_plain_ones(spark, odd):
    draw = random.Random(2)
    texts = ["".join(draw.choices("ab \n\t\x1c\x85é\U0001d11e#<|  \n", k=draw.randrange(80))) for _ in range(500)]
    texts += ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.text_counts(docs).collect():
        assert tuple(row)[1:6] == plain_counts(texts[row.doc_id])
    assert quality_rules.judge_quality(odd, []).count() == odd.count()
    assert quality_rules.judge_quality(odd.limit(0), []).count() == 0


def test_rules_tell_unseen_texts_apart(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rules = quality_rules.rules_from_labels(docs, labels.where("doc_id % 2 = 0"))
    judged = quality_rules.judge_quality(docs, rules).where("NOT base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id")
    kept = judged.selectExpr("quality", "double(kept) AS kept").groupBy("quality").avg("kept").collect()
    share = {quality: kept_share for quality, kept_share in kept}
    assert share[1] > 0.99 and share[0] < 0.1


def test_rules_are_ordered_conjunctions():
    draw = np.random.default_rng(1)
    table = {name: draw.random(3000) for name in ("capital_share", "mark_share", "digit_share")}
    poor = (table["capital_share"] > 0.8) & (table["mark_share"] <= 0.5) | (table["digit_share"] > 0.9)
    rules = quality_rules.learn_rules(table, poor)
    told = np.zeros(3000, bool)
    for rule in rules:
        told |= np.logical_and.reduce([c.covers(table) for c in rule])
    assert (told == poor).mean() > 0.97
    assert quality_rules.learn_rules(table, np.zeros(3000, bool)) == []
    assert quality_rules.learn_rules({"digit_share": np.zeros(0)}, np.zeros(0, bool)) == []


def test_labels_with_nulls_and_repeats(spark, odd):
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, 0), (None, 0, 0), (2, None, 0), (1, 0, 1)], "doc_id long, quality int, text int")
    assert quality_rules.rules_from_labels(odd, labels) == []
    assert quality_rules.rules_from_labels(odd, labels.limit(0)) == []


def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below: dict[tuple, tuple[int, int]] = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node]))
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), *below[node], digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("turns_in_shard", [1_000_000, 1, 40])
def test_trie_equals_a_plain_one(spark, turns_in_shard):
    draw = random.Random(turns_in_shard)
    talks = [tuple((draw.choice(["user", "bot"]), draw.choice(["", "hi", "Grüße", "a b"])) for _ in range(draw.randrange(5))) for _ in range(300)]
    talks += [(("user", "hi"), ("bot", "hello"))] * 200 + [tuple(("user", "on") for _ in range(60))]
    conversations = dict(enumerate(talks))
    rows = [(c, d, role or None, text or None, 7) for c, t in conversations.items() for d, (role, text) in enumerate(t)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key int")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2 + [(None,)], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    try:
        got = conversation_trie.conversation_trie(turns, ids, turns_in_shard).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, got), key=str) == plain_trie(conversations)


def test_trie_of_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(None, 1, "user", "hi"), (4, 2, "user", "b"), (4, None, None, None), (4, 2, "user", "b")], schema)
    rows = conversation_trie.conversation_trie(turns).collect()
    assert sorted((r.depth, r.conv_id, r.parent_conv_id) for r in rows if r.depth) == [(d, 4, 4) for d in (1, 2, 3)]
    assert conversation_trie.conversation_trie(turns.limit(0)).count() == 0


def test_quality_job_on_samples(spark):
    for name in ("sf0.001", "odd"):
        folder = data_dir(name)
        docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
        rows = jobs.quality_verdicts(spark, folder).collect()
        assert len(rows) == len(docs)
        for r in rows:
            n_words, chars, symbols, lines, repeated = plain_counts(docs[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n_words, chars, symbols, lines, repeated)
            assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words) and not (r.base_failed and r.kept)
