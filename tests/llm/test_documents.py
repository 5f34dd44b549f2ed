"""Quality, language, sharding and mixing of documents on small rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from epicount.llm import languages, mixing, quality, sharding

DOCS = "doc_id long, text string, source string, lang string, size string, shard string, host string, own string"


def made_up_docs(n: int = 400) -> list[tuple]:
    """Random texts, a third of them from one source and a fifth copies of one text."""
    rng = random.Random(n)
    docs = []
    for i in range(n):
        text = " ".join(rng.choice(["la", "tisch", "Ünd", "#", "1"]) for _ in range(rng.choice([0, 3, 40, 300])))
        docs.append((i, "copy of one text " * 9 if i % 5 == 0 else text, rng.choice(["a", "a", "b", "é", "Z"]), None, "x", "y", "z", "o"))
    docs += [(n, None, None, None, None, None, None, None), (None, "", "a", None, "", "", "", ""), docs[3], docs[3]]
    return docs


def repeated_by_hand(words: list[str]) -> int:
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    return len({j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)})


def test_measures_count_what_they_say():
    text = "a b\n\n#$ é\na b\n \n \na b"
    assert quality.measure(text) == (8, 9, 2, 2, 0)
    assert quality.measure(None) == quality.measure("") == (0, 0, 0, 0, 0)
    rng = random.Random(1)
    for n in range(120):
        words = [rng.choice("ab") for _ in range(n)]
        assert quality.measure(" ".join(words))[4] == repeated_by_hand(words)


def test_documents_go_with_a_host_that_mostly_fails(spark):
    good = " ".join(f"w{i}" for i in range(30))
    docs = [(i, good if i % 10 else "short", "good.example") for i in range(200)]
    docs += [(200 + i, "short" if i % 10 else good, "bad.example") for i in range(200)]
    docs += [(400, good, "small.example"), (401, good, None), (402, "short", "one.example"), (403, None, "good.example")]
    got = {r.doc_id: r for r in quality.judged(spark, spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(docs)
    assert got[1].kept and not got[0].kept and got[0].base_failed
    assert not got[200].kept and not got[200].base_failed
    assert got[403].base_failed
    # One document says little: its host stays near the rate of all.
    rate = got[402].host_failure_rate
    assert got[200].host_failure_rate > rate > got[1].host_failure_rate
    assert rate < 1


def test_alike_hosts_share_the_common_rate(spark):
    rows = [(h, i < 2) for h in "abcd" for i in range(10)]
    got = quality.host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()
    assert [r.failure_rate for r in got] == pytest.approx([0.2] * 4, abs=1e-6)


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(0)
    net = languages.Network.fresh(["a", "b", "c"], rng)
    for name in ("inputs", "recurrent", "output"):
        setattr(net, name, getattr(net, name).astype("f8"))
    pieces, truth = rng.integers(97, 101, (5, 7)).astype("u1"), np.array([0, 1, 2, 0, 1])
    loss = lambda: -np.log(net.label(net.read(pieces))[:, truth, np.arange(5)]).mean()
    for weights, gradient in zip((net.inputs, net.recurrent, net.output), net.gradient(pieces, truth)):
        for _ in range(6):
            at = tuple(rng.integers(n) for n in weights.shape)
            at = (*at[:2], 98) if weights.shape[-1] == 256 else at
            weights[at] += 1e-2
            above = loss()
            weights[at] -= 2e-2
            below = loss()
            weights[at] += 1e-2
            assert gradient[at] == pytest.approx((above - below) / 2e-2, abs=2e-4)


def test_no_language_is_left_out_of_a_full_sample(spark, monkeypatch):
    learned: list[str] = []
    monkeypatch.setattr(languages, "train", lambda texts, names: learned.extend(names))
    # Made-up texts, in a table ordered by language; the last language is rare.
    rows = [(i, f"text {i}", f"l{min(i // 200, 10):02}") for i in range(2010)]
    languages.fitted(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=80, most=300)
    counts = [learned.count(f"l{k:02}") for k in range(11)]
    rare = sum(1 for i in range(2000, 2010) if zlib.crc32(str(i).encode()) % 5)
    assert min(counts[:10]) >= 10 and counts[10] == rare
    assert languages.even_share([5, 100, 100], 105) == 50 and languages.even_share([5, 7], 100) == 7


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    words = {"x1": ["the", "and", "of", "with"], "x2": ["und", "der", "für", "straße"], "x3": ["él", "año", "que", "y"]}
    docs = []
    for i in range(600):
        lang = rng.choice(sorted(words))
        docs.append((i, " ".join(rng.choices(words[lang], k=rng.choice([5, 50, 300]))), lang, "kept"))
    docs += [(1000, None, "x1", ""), (1001, "123 #!", "x1", ""), (1002, "", None, ""), (None, "the and", None, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, found string")
    got = languages.identified(table).withColumn("held_out", languages.held_out()).collect()
    tested = [r for r in got if r.held_out and r.lang and r.lang_pred != "und"]
    assert len(tested) > 60
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.95 * len(tested)
    assert all(0 <= r.score <= 1 and r.found in ("kept", "") for r in got)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {1000, 1001, 1002}
    nameless = table.drop("lang").selectExpr("*", "cast(null as string) lang")
    assert {r.lang_pred for r in languages.identified(nameless).collect()} == {None, "und"}
    assert languages.identified(table.limit(0)).isEmpty()


def test_pieces_do_not_change_what_counts():
    net = languages.Network.fresh(["a", "b"], np.random.default_rng(3))
    texts = [b"", b"x", b"abc " * 100, b"q" * languages.PIECE]
    whole = languages.probabilities(net, texts)
    assert whole[0].sum() == 0
    assert whole[1:].sum(1) == pytest.approx([1, 1, 1], abs=1e-5)
    for text, row in zip(texts, whole):
        assert languages.probabilities(net, [text])[0] == pytest.approx(row, abs=1e-5)


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_have_equal_bytes_and_gapless_slots(spark, shards):
    docs = made_up_docs()
    got = sharding.sharded(spark, spark.createDataFrame(docs, DOCS), shards).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((d[0] or -1, d[1] or "") for d in docs)
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 1
    assert set(slots) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(len((d[1] or "").encode()) for d in docs)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * longest


def test_boundaries_split_a_hot_text(spark):
    docs = spark.createDataFrame([(i, "same text") for i in range(800)], "doc_id long, text string")
    assert sorted(r["count"] for r in sharding.sharded(spark, docs, 8).groupBy("shard").count().collect()) == [100] * 8


def targets_by_hand(sizes: dict, weights=(3, 1, 2)) -> dict:
    """Share 150% of all words by weight; cap, and share the excess, until none is above."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, capped = {}, set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        target = {s: 2 * sizes[s] for s in capped} | {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if target[s] > 2 * sizes[s]}
        if not over:
            return target
        capped |= over


def test_mix_meets_targets_and_agrees_on_reruns(spark):
    docs = made_up_docs(900)
    table = spark.createDataFrame(docs, DOCS)
    got = mixing.mixed(spark, table).collect()
    assert len(got) == len(docs)
    sizes = Counter()
    for d in docs:
        sizes[d[2]] += len((d[1] or "").split())
    targets, taken = targets_by_hand(dict(sizes)), Counter()
    for r in got:
        assert r.size == len((r.text or "").split()) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    # Rows that agree in all that counts are taken together: three of them here.
    assert all(abs(taken[s] - targets[s]) <= 3 * 300 for s in targets)
    again = mixing.mixed(spark, table.repartition(7)).collect()
    key = lambda r: (r.doc_id or -1, r.text or "", r.copies)
    assert sorted(map(key, got)) == sorted(map(key, again))
    mix = mixing.repeated(spark, table)
    assert mix.columns == table.columns
    assert mix.count() == sum(r.copies for r in got)


def test_expected_copies_are_kept(spark):
    """Over many made sources of the same documents, each is taken as often as its fraction says."""
    items = [(s * 100 + i, f"s{s:03}", 1 + i % 7) for s in range(300) for i in range(10)]
    table = spark.createDataFrame(items, "key long, source string, mass long")
    mass = sum(1 + i % 7 for i in range(10))
    targets = spark.createDataFrame([(f"s{s:03}", mass, 10, 0.3 * mass) for s in range(300)], "source string, source_size long, n long, target double")
    taken = Counter()
    for r in mixing.copies(spark, table, targets).collect():
        taken[r.key % 100] += r.copies
    assert all(abs(taken[i] / 300 - 0.3) < 0.1 for i in range(10))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert quality.judged(spark, empty).isEmpty()
    assert sharding.sharded(spark, empty).isEmpty()
    assert mixing.mixed(spark, empty).isEmpty()
    assert mixing.repeated(spark, empty).isEmpty()
