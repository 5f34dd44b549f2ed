"""The stages of the corpus pipeline on odd rows, and cases that bounds and hashes once got wrong."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epicount.llm import chat, common, languages, sharding, simhash, substrings, vectors
from epicount.workspace import ensure_checkpoint_dir, list_children

DOCS = "doc_id long, text string, lang string, source string, n_chars long, count int"


def test_stages_keep_whole_clean_texts_and_their_languages(spark):
    words = {"en": "the cat and dog sat on that mat", "de": "der Hund und die Katze sind nicht hier"}
    # Made-up documents: word salads of two languages, copies, a shared passage and empty ones.
    rng, rows = np.random.default_rng(6), []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choice(words[lang].split(), 40)) + f" number{i} " + " ".join(f"x{i}y{k}" for k in range(30))
        rows.append((i, text, None if i % 10 == 3 else lang, f"s{i % 3}", len(text), 1))
    rows += [(200, None, "en", "s0", 0, 1), (201, "", None, None, 0, 1), (202, "12 34", "en", "s1", 5, 1), (203, rows[5][1], "de", None, 9, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    folder = f"{ensure_checkpoint_dir(spark)}/epicount"
    before = set(list_children(spark, folder))
    result = corpus_pipeline.applied(spark, docs)
    found = result.collect()
    assert len(set(list_children(spark, folder)) - before) == 1
    assert {r.doc_id for r in found} <= set(range(120)) and len({r.doc_id for r in found}) > 80
    assert all(r.restores_text and r.n_tokens == len(r.token_ids) > 0 for r in found)
    right = [r.lang == ("en", "de")[r.doc_id % 2] for r in found]
    assert sum(right) > 0.97 * len(right)
    assert corpus_pipeline.applied(spark, docs.limit(0)).collect() == []


def test_no_word_goes_on_equal_hashes_alone(spark):
    # Made up so that both orders of two words have the same polynomial hash whatever its odd base.
    one, other = "w7068525", "w11889244"
    bits = [bin(i).count("1") % 2 for i in range(32)]
    ends = [f"e{i}" for i in range(9)]
    texts = [" ".join([*ends, *((one, other)[b ^ flip] for b in bits), *ends]) for flip in (0, 1)]
    rows = substrings.deduplicated(spark, spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert [(r.text, r.n_removed) for r in rows.orderBy("doc_id").collect()] == [(t, 0) for t in texts]


def test_small_groups_of_equal_texts_share_a_shard(spark):
    rows = [(i, f"{i // 3} " + "x" * (i // 3 % 50)) for i in range(3000)]
    placed = sharding.sharded(spark, spark.createDataFrame(rows, "doc_id long, text string"), 5)
    apart = placed.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1")
    assert apart.collect() == []


def test_links_count_at_both_ends(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PER_CELL", 4)
    rng = np.random.default_rng(12)
    base = vectors.unit(rng.standard_normal((400, 8)))
    side = rng.standard_normal(base.shape)
    side -= np.einsum("ij,ij->i", side, base)[:, None] * base
    near = 0.981 * base + np.sqrt(1 - 0.981**2) * vectors.unit(side)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([base, near]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = {r.vec_id: r.n_links for r in vectors.near_vectors(spark, table, recall=0.7).collect()}
    # Each vector has one neighbour, or chance brings more; a pair is seen by both or by none.
    alone = [i for i in range(400) if ((np.concatenate([base, near]) @ np.stack([base[i], near[i]]).T) >= 0.98).sum() == 4]
    assert len(alone) > 300 and all(links[i] == links[i + 400] for i in alone)
    assert 0 < sum(links[i] for i in alone)


def test_groups_are_bounded_by_what_they_make(spark):
    prints = spark.createDataFrame([(int(x),) for x in np.random.default_rng(2).integers(1 << 52, size=3000)], "simhash long")
    sizes = []
    made = simhash._matcher

    def spy(width, max_bits):
        sizes.append(width)
        return made(width, max_bits)

    simhash._matcher = spy
    try:
        simhash.links(spark, prints, 4, 1 << 20).count()
    finally:
        simhash._matcher = made
    assert len(sizes) > 1  # The equal first bits were lengthened although the rows are few.


def test_languages_survive_a_column_named_count(spark):
    rows = [(i, "ab cd ef"[i % 3 :] * 5, ("x", "y")[i % 2], 1) for i in range(40)]
    found = languages.identified(spark.createDataFrame(rows, "doc_id long, text string, lang string, count int")).collect()
    assert len(found) == 40 and all(r.lang_pred in "xy" for r in found)


def test_token_estimate_is_from_above(spark):
    tiktoken = pytest.importorskip("tiktoken")
    from epicount.llm import bpe

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    coder = tiktoken.Encoding("v", pat_str=bpe.PRE_TOKEN, mergeable_ranks={p: i for i, p in enumerate(ranks)}, special_tokens={})
    texts = ["The quick brown foxes jumped over 1234 lazy dogs!", "Größere Häuser, überall; naïve résumé", "a  b\n\n c", "", "thlyouble inesea"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", chat.count_tokens(F.col("text")).alias("n"))
    assert all(r.n >= len(coder.encode(r.text)) for r in rows.collect())
    given = spark.createDataFrame([(1, i, "user", "short", 900) for i in range(4)], "conv_id long, turn int, role string, text string, n_tokens int")
    assert chat.windows(given).count() == 4


def test_passing_tables_are_deleted(spark):
    with common.passing_tables(spark) as keep:
        first = common.stored(spark, spark.range(5), "first")
        path = first.inputFiles()[0]
        kept = keep(first.where("id > 2"), "kept")
    assert kept.count() == 2 and not os.path.exists(path.removeprefix("file://"))
