"""Language-model scores, conversation trees and hard negatives against plain versions on small rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from epicount.llm import neural_lm, prefix_tree, residues

DOCS = "doc_id long, text string, score string, own string, found string, word string, n int"


def made_up_chain(rng: random.Random, n: int) -> str:
    """Made-up text in which each word is mostly followed by the next number."""
    at, words = rng.randrange(30), []
    for _ in range(n):
        words.append(f"w{at}")
        at = (at + 1) % 30 if rng.random() < 0.9 else rng.randrange(30)
    return " ".join(words)


def test_scores_learn_order_and_count_exactly(spark, monkeypatch):
    monkeypatch.setattr(neural_lm, "MODELLED", 25)
    monkeypatch.setattr(neural_lm, "LISTED", 40)
    rng = random.Random(4)
    docs = [(i, made_up_chain(rng, 300) + f" Rare{i % 50} RARE{i % 70}\n", "x", "y", None, "z", 1) for i in range(300)]
    docs += [(300, None, "", "", "", "", 1), (301, "", "", "", "", "", 1), (302, "new \t É é new", "", "", "", "", 1), docs[3], docs[7]]
    rows = neural_lm.scored(spark, spark.createDataFrame(docs, DOCS), F.col("doc_id") % 3 > 0).collect()
    split = lambda text: [*(text or "").encode().lower().split(), b""]
    counts = Counter(w for d in docs if d[0] % 3 for w in split(d[1]))
    tokens, texts = sum(counts.values()), {d[0]: split(d[1]) for d in docs}
    assert sorted(r.doc_id for r in rows) == sorted(d[0] for d in docs)
    for r in rows:
        words = texts[r.doc_id]
        plain = sum(math.log10((counts[w] + 1) / (tokens + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), tokens)
        assert r.base_score == pytest.approx(plain) and r.own == {d[0]: d[3] for d in docs}[r.doc_id]
    # Texts that were not learned from: the order of their words makes them far likelier.
    unseen = [r for r in rows if r.doc_id % 3 == 0 and r.n_tokens > 100]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    words, counts = (b"", *(b"%d" % i for i in range(60))), np.arange(61, 0, -1)
    weights = neural_lm.Weights.fresh(np.append(counts[:40], 400) / 1000)
    weights.said += rng.standard_normal(weights.said.shape).astype("f4")
    scorer = neural_lm.Scorer(words, counts, (int(counts.sum()), 61), weights.rows())
    for last, other in rng.integers(41, size=(20, 2)):
        odds = weights.bias + (scorer.predicting[0][last] + scorer.predicting[1][other]) @ weights.said.T
        assert np.exp(odds - scorer.sums[last, other]).sum() == pytest.approx(1, rel=1e-4)
    # Words without a vector, and those never seen, share what the last symbol has.
    assert (counts[40:] + 1).sum() + 1 == scorer.rest_size


def test_contrastive_gradient_equals_finite_differences(monkeypatch):
    rng = np.random.default_rng(2)
    shares = np.full(9, 1 / 9)
    trainer = neural_lm.Trainer(neural_lm.Weights.fresh(shares), shares)
    for name, part in vars(trainer.w).items():
        setattr(trainer.w, name, (part + 0.3 * rng.standard_normal(part.shape)).astype("f8"))
    before, word, noise = rng.integers(9, size=(5, 2)), rng.integers(9, size=5), rng.integers(9, size=4)

    def loss() -> float:
        w = trainer.w
        hat = w.seen[before[:, 0]] @ w.moves[0] + w.seen[before[:, 1]] @ w.moves[1]
        odds = hat @ w.said.T + w.bias - trainer.even
        return np.log1p(np.exp(-odds[np.arange(5), word])).sum() + np.log1p(np.exp(odds[:, noise])).sum()

    for name, (ids, slopes) in trainer.slopes(before, word, noise).items():
        part = getattr(trainer.w, name)
        total = np.zeros(part.shape)
        np.add.at(total, ids, slopes)
        for at in (tuple(rng.integers(part.shape)) for _ in range(6)):
            kept = part[at]
            part[at] = kept + 1e-5
            up = loss()
            part[at] = kept - 1e-5
            assert (up - loss()) / 2e-5 == pytest.approx(total[at], abs=1e-4)
            part[at] = kept


def tree_by_hand(talks: dict[int, list]) -> list[tuple]:
    """All nodes, from a dictionary of every opening."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        rows.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def test_tree_of_long_short_and_equal_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "RUN", 4)
    rng = random.Random(9)
    # Made-up turns: one long conversation, one that follows it for a while, copies and many short ones.
    long = [(rng.choice(["user", "assistant"]), f"say {rng.randrange(5)}") for _ in range(70)]
    talks = {1: long, 5: long[:33] + [("user", "other words here")], 7: [], 8: long[:16], 20: long[:16], -3: [("", "")]}
    talks |= {i: [(rng.choice("ab"), rng.choice(["", "x y", "z"])) for _ in range(rng.randrange(5))] for i in range(30, 90)}
    rows = [(c, 2 * i, role or None, text or None) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "no conversation")]
    rng.shuffle(rows)
    turns = prefix_tree.numbered(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    ids = spark.createDataFrame([(c,) for c in [*talks, 7, None]], "conv_id long")
    got = [tuple(r) for r in prefix_tree.prefix_tree(spark, turns, ids).collect()]
    assert sorted(got, key=str) == sorted(tree_by_hand(talks), key=str)


def test_turns_are_numbered_with_ties_and_repeats(spark):
    rows = [(1, None, "b", "x"), (1, None, "a", None), (1, 3, "u", "y"), (1, 3, "u", "y"), (2, 9, None, None)]
    got = prefix_tree.numbered(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, "a", ""), (1, 2, "b", "x"), (1, 3, "u", "y"), (1, 4, "u", "y"), (2, 1, "", "")
    ]


def test_products_are_exact_beyond_single_precision():
    rng = np.random.default_rng(3)
    for size, width in ((2, 3), (300, 64), (50_000, 2100), (3_000_000, 5)):
        a, b = rng.integers(-size, size + 1, (7, width)), rng.integers(-size, size + 1, (9, width))
        a[0], b[0] = size, -size
        assert np.array_equal(residues.products(a, b, size * size * width), a @ b.T)


def negatives_by_hand(rows: list[tuple]) -> list[tuple]:
    """Every anchor's choice after comparing it with all rows."""
    usable = [
        (v, la, [math.floor(256 * x) for x in e]) for v, e, la in rows
        if la is not None and e is not None and all(x is not None and math.isfinite(x) for x in e)
    ]
    out = []
    for i, (anchor, label, numbers) in enumerate(usable):
        if anchor is None or anchor % 10:
            continue
        order = sorted(
            ((-sum(x * y for x, y in zip(numbers, other)), v is None, v or 0, j) for j, (v, _, other) in enumerate(usable))
        )
        for score, _, _, positive in [o for o in order if o[3] != i and usable[o[3]][1] == label][:5]:
            band = [o for o in order if usable[o[3]][1] != label and 30 * -score <= 100 * -o[0] <= 90 * -score][:10]
            out += [(anchor, usable[positive][0], k + 1, usable[o[3]][0], -score, -o[0]) for k, o in enumerate(band)]
    return out


def test_negatives_equal_comparing_all_rows(spark, monkeypatch):
    monkeypatch.setattr(residues, "ANCHORS", 8)
    monkeypatch.setattr(residues, "CANDIDATES", 50)
    rng = np.random.default_rng(8)
    rows = [(i, [float(np.float32(x)) for x in np.round(rng.standard_normal(4) * 2) / 4], int(rng.integers(3))) for i in range(300)]
    rows += [(310, None, 1), (320, [1.0, None], 1), (330, [float("nan")] * 4, 1), (340, [0.5] * 4, None), (350, [0.0] * 4, 0)]
    rows += [(360, [1.0, 1.0], 2), (None, [0.75] * 4, 1), (370, [], 1), rows[20], rows[33]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, row string")
    got = residues.hard_negatives(spark, table, F.col("vec_id") % 10 == 0)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, negatives_by_hand(rows)))


def test_empty_tables(spark):
    assert neural_lm.scored(spark, spark.createDataFrame([], DOCS)).collect() == []
    turns = prefix_tree.numbered(spark, spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert prefix_tree.prefix_tree(spark, turns, turns.select("conv_id")).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert residues.hard_negatives(spark, vectors, F.lit(True)).collect() == []


def test_a_small_corpus_is_learned_from_once_like_a_large_one(spark):
    texts = ["a b a c", "b a"] * 20
    scorer, _ = neural_lm.fitted(spark, spark.createDataFrame([(t,) for t in texts], "text STRING").coalesce(1))
    words, counts, (tokens, _), rows = scorer.parts
    shares = np.append(counts, tokens - counts.sum()) + 1.0
    shares /= shares.sum()
    places = {word: i for i, word in enumerate(words)}
    ids = [0, 0] + [i for t in texts for i in [*(places[w] for w in neural_lm.words_of(t)), 0, 0]]
    trainer = neural_lm.Trainer(neural_lm.Weights.fresh(shares), shares)
    trainer.learn(np.array(ids, np.int16))
    assert np.allclose(rows, trainer.w.rows(), atol=1e-5)
