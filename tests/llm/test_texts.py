"""Near-duplicates, repeated passages and tokens against plain versions on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from epicount.llm import bpe, simhash, substrings
from epicount.llm.components import connected_components

DOCS = "doc_id long, text string, simhash string, own string, content string"


def made_up_docs(rng: random.Random, n: int = 60) -> list[tuple]:
    """Random texts that share passages, with copies, nulls and odd spacing."""
    words = [f"w{i}" for i in range(400)] + ["é", "ÄB", "#"]
    passages = [[rng.choice(words) for _ in range(rng.choice([49, 50, 51, 70, 130]))] for _ in range(4)]
    docs = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a = rng.randrange(len(p) // 2)
            text += p[a:] + [rng.choice(words) for _ in range(rng.randrange(30))]
        docs.append((i, rng.choice([" ", "  ", "\n", "\t "]).join(text), "x", None, "y"))
    docs += [(n, None, None, None, None), (n + 1, "", "", "", ""), (n + 2, " \n\t", "a", "b", "c")]
    docs += [(n + 3, docs[5][1], "", "", ""), (n + 4, "alone " * 90, "", "", ""), docs[7], (None, docs[5][1], "", "", "")]
    return docs


def left_by_hand(docs: list[tuple]) -> dict:
    """What stays of each document when every window is compared with all others."""
    first: dict[tuple, int] = {}
    split = [(d[0], (d[1] or "").encode().split()) for d in docs]
    for i, w in split:
        for k in range(len(w) - 49 if i is not None else 0):
            window = tuple(w[k : k + 50])
            first[window] = min(first.get(window, i), i)
    out = {}
    for i, w in split:
        gone = set()
        for k in range(len(w) - 49 if i is not None else 0):
            if first[tuple(w[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        out[i] = ([x.decode() for j, x in enumerate(w) if j not in gone], len(gone))
    return out


def test_repeated_passages_match_all_windows_compared(spark):
    docs = made_up_docs(random.Random(5))
    got = substrings.deduplicated(spark, spark.createDataFrame(docs, DOCS)).collect()
    want = left_by_hand(docs)
    assert len(got) == len(docs)
    assert sum(r.n_removed > 0 for r in got) > 10
    for r in got:
        assert ((r.text or "").split(), r.n_removed) == want[r.doc_id]


def test_untouched_text_keeps_its_spacing():
    spans = [type("Span", (), {"start": 1, "length": 1})]
    words = [f"w{i}" for i in range(60)]
    text = "  " + "\n ".join(words) + "\t"
    assert substrings.without(text, spans) == ("  w0\n " + "\n ".join(words[51:]) + "\t", 50)
    assert substrings.without(text, None) is None


def components_by_hand(prints: list[int], max_bits: int) -> list[int]:
    """Component number of every fingerprint, each compared with all others."""
    u = np.array(prints, "i8").view("u8")
    near = np.bitwise_count(u[:, None] ^ u) <= max_bits
    root = np.arange(len(u))
    while True:
        new = np.array([root[row].min() for row in near])
        if (new == root).all():
            return root.tolist()
        root = new


def same_groups(a: list, b: list) -> bool:
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


@pytest.mark.parametrize(("max_bits", "group_variants"), [(4, 1 << 22), (4, 8000), (2, 400), (0, 8192)])
def test_links_connect_what_comparing_all_pairs_connects(spark, max_bits, group_variants):
    rng = random.Random(max_bits + group_variants % 97)
    centre, prints = rng.getrandbits(64), set()
    for _ in range(120):
        value = centre
        for bit in rng.sample(range(64), rng.choice([1, 2, 4, 7, 12])):
            value ^= 1 << bit
        prints |= {value, rng.getrandbits(64)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in prints], "simhash long")
    roots = connected_components(spark, simhash.links(spark, table, max_bits, group_variants))
    root = {r.node: r.root for r in roots.collect()}
    assert same_groups([root.get(p, p) for p in prints], components_by_hand(prints, max_bits))


def test_near_duplicates_of_odd_rows(spark):
    docs = made_up_docs(random.Random(8))
    table = spark.createDataFrame(docs, DOCS)
    got = simhash.near_duplicates(spark, table).collect()
    prints = [simhash.fingerprint_of(d[1], 4) for d in docs]
    assert sorted((r.doc_id or -1, r.simhash) for r in got) == sorted((d[0] or -1, p) for d, p in zip(docs, prints))
    group = dict(zip(prints, components_by_hand(prints, 4)))
    first: dict[int, int] = {}
    for d, p in zip(docs, prints):
        if d[0] is not None:
            first[group[p]] = min(first.get(group[p], d[0]), d[0])
    assert all(r.component_id == first[group[r.simhash]] for r in got)
    kept = simhash.keep_first(spark, table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(first.values())


def test_fingerprint_counts_bits_of_all_shingles():
    import xxhash

    text = "One two\tTHREE  four five É"
    shingles = [b"one two three four", b"two three four five", "three four five É".encode()]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) >= 2)
    assert simhash.fingerprint_of(text, 4) % 2**64 == want
    assert simhash.fingerprint_of("A b", 4) % 2**64 == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint_of(None, 4) == simhash.fingerprint_of(" \n", 4) == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (None, 3), (5000, 5000)]
    got = {r.node: r.root for r in connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert set(got) == set(range(201)) | set(range(1000, 1100))
    assert len({got[i] for i in range(201)}) == len({got[i] for i in range(1000, 1100)}) == 1
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).isEmpty()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def test_tokens_equal_those_of_tiktoken(spark, vocabulary):
    ranks = bpe.read_ranks(vocabulary)
    plain = tiktoken.Encoding(
        "plain", pat_str=bpe.PRE_TOKEN, mergeable_ranks={p: i for i, p in enumerate(ranks)}, special_tokens={}
    )
    rng = random.Random(2)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "漢字", "\x00", "\x1f", " ", "​", "😀", "<unk>", "'ll", "123", "Ω", "▁", "?!"]
    texts = [None, "", "x" * 5000, *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    for r in bpe.tokenized(docs, vocabulary).collect():
        assert r.token_ids == plain.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_vocabulary_must_hold_all_bytes():
    with pytest.raises(ValueError):
        bpe.sentencepiece_model([b"a", b"b"])


def test_empty_tables(spark, vocabulary):
    empty = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(spark, empty).isEmpty()
    assert simhash.keep_first(spark, empty).isEmpty()
    assert substrings.deduplicated(spark, empty).isEmpty()
    assert bpe.tokenized(empty, vocabulary).isEmpty()
