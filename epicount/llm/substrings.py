"""Remove long passages that an earlier document holds already.

Every run of ``WINDOW`` consecutive words is an edge of a De Bruijn graph: it
leads from its first 49 words to its last 49. Texts are paths through that
graph, and a passage that several documents share is a path they all take.

* A text's edges are first cut into short paths. Where to cut depends on the
  words alone (each edge belongs to its anchor, the run of ``ANCHOR`` words in
  it with the least hash), so equal edges of any two documents have the same
  anchor, and shared passages fall into the same paths.
* Paths are compacted by grouping: one row stands for all documents that take
  the same path, and only anchors found in several documents go on. On a path,
  all documents but the first repeat it as a whole.
* Only where paths with the same anchor branch, so that they may share some of
  their edges, is the first document of each path looked up again by its
  coordinates, and the single edges compared.
* Paths and edges are equal only if cryptographic digests of their words are.

Texts are moved twice, keys a few times; a passage shared by a third of all
documents is combined before it is shuffled or split by Spark's skewed joins.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.llm.common import one_spaced, spare_name, stored
from epicount.sources.tables import read_table

WINDOW = 50
ANCHOR = 8
BLOCK = 1 << 18  # edges looked at together, which bounds memory for long texts
ODD = 0x9E3779B97F4A7C15  # base of the rolling hash, odd and so invertible
PATHS = "array<struct<anchor:long,path:long,path2:long,start:int,length:int>>"
EDGES = "array<struct<anchor:long,edge:long,edge2:long,start:int>>"


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, "u8"), np.full(n, base % 2**64, "u8")]), dtype="u8")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash so that its order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Runs:
    """Hashes of any runs of words of one text, from prefix sums.

    They only choose anchors: different runs with equal hashes can be made on
    purpose, so nothing is removed on their word.
    """

    def __init__(self, words: list[bytes]):
        n = len(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", n)
        self.sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(hashes * _powers(ODD, n)[:n], dtype="u8")])
        self.inverse = _powers(pow(ODD, -1, 2**64), n)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of the runs with these starts and lengths."""
        return _mixed((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])


def _digests(words: list[bytes], starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Cryptographic digests of runs of words, as two numbers each."""
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    firsts = np.concatenate([[0], ends])[starts].tolist()
    spans = zip(firsts, (ends[starts + lengths - 1] - 1).tolist())
    found = b"".join([hashlib.blake2b(line[a:b], digest_size=16).digest() for a, b in spans])
    return np.frombuffer(found, "<i8").reshape(-1, 2)


def paths_of(text: str | None) -> list[tuple[int, int, int, int, int]]:
    """Anchor, digest (two numbers), first edge and number of edges of each path of a text."""
    words = (text or "").encode("utf-8").split()
    edges = len(words) - WINDOW + 1
    if edges < 1:
        return []
    runs = _Runs(words)
    anchors = runs.of(np.arange(len(words) - ANCHOR + 1), ANCHOR)
    width = WINDOW - ANCHOR + 1
    nearest = np.concatenate([
        i + np.lib.stride_tricks.sliding_window_view(anchors[i : min(i + BLOCK, edges) + width - 1], width).argmin(1)
        + np.arange(min(BLOCK, edges - i))
        for i in range(0, edges, BLOCK)
    ])
    starts = np.flatnonzero(np.diff(nearest, prepend=-1))
    lengths = np.diff(starts, append=edges)
    paths = _digests(words, starts, lengths + WINDOW - 1)
    return list(zip(
        anchors[nearest[starts]].view("i8").tolist(), *paths.T.tolist(), starts.tolist(), lengths.tolist()
    ))


def edges_of(text: str | None, paths: list) -> list[tuple[int, int, int, int]]:
    """Anchor, digest (two numbers) and place of every single edge of some paths of a text."""
    words = (text or "").encode("utf-8").split()
    lengths = np.array([p.length for p in paths])
    firsts = np.repeat([p.start for p in paths], lengths)
    places = firsts + np.arange(len(firsts)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    anchors = np.repeat(np.array([p.anchor for p in paths], "i8"), lengths)
    return list(zip(anchors.tolist(), *_digests(words, places, np.full(len(places), WINDOW)).T.tolist(), places.tolist()))


def without(text: str | None, spans: list | None) -> tuple[str, int] | None:
    """The text without the words under the spans' edges, and how many words went.

    A word goes with the white space after it; everything else stays as it is.
    Texts without spans are not looked at.
    """
    if text is None or spans is None:
        return None
    raw = text.encode("utf-8")
    words = raw.split()
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, [s.start for s in spans], 1)
    np.add.at(cover, [s.start + s.length + WINDOW - 1 for s in spans], -1)
    gone = np.cumsum(cover)[:-1] > 0
    starts, at = [], 0
    for word in words:
        at = raw.index(word, at)
        starts.append(at)
        at += len(word)
    starts = [0, *starts[1:], len(raw)]
    turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=1, append=1)).tolist()
    kept = [raw[starts[a] : starts[b]] for a, b in zip(turns[::2], turns[1::2])]
    return b"".join(kept).decode("utf-8"), int(gone.sum())


def repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Edges of each document that also occur in a document with a smaller doc_id.

    Takes ``doc_id``, ``content`` (a hash of the text) and ``text``; returns
    doc_id, content, start and length. What counts as equal has the same
    128-bit digest of its words.
    """
    split = F.udf(paths_of, PATHS, useArrow=False)
    paths = stored(
        spark, docs.where("doc_id is not null").select("doc_id", "content", F.inline(split("text"))), "paths"
    )
    # Grouped tables are written before they are joined: Spark can split the
    # rows of a very frequent key only in a join of its own.
    anchors = paths.groupBy("anchor").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
        ((F.min("path") < F.max("path")) | (F.min("path2") < F.max("path2"))).alias("branches"),
    )
    anchors = stored(spark, anchors.where("first_id < last_id").drop("last_id"), "anchors")
    shared = stored(spark, paths.join(anchors, "anchor"), "shared-paths")
    heads = shared.where("branches").groupBy("anchor", "path", "path2").agg(F.min("doc_id").alias("head_id"))
    heads = stored(spark, heads, "heads")
    forks = stored(spark, shared.where("branches").join(heads, ["anchor", "path", "path2"]), "forks")
    whole = shared.where("not branches and doc_id > first_id").union(
        forks.where("doc_id > head_id").select(shared.columns)
    )
    wanted = (
        forks.where("doc_id = head_id")
        .groupBy("doc_id", "content").agg(F.collect_list(F.struct("anchor", "start", "length")).alias("paths"))
    )
    open_up = F.udf(edges_of, EDGES, useArrow=False)
    edges = stored(
        spark,
        docs.join(wanted.hint("shuffle_hash"), ["doc_id", "content"])
        .select("doc_id", "content", F.inline(open_up("text", "paths"))),
        "edges",
    )
    earliest = edges.groupBy("anchor", "edge", "edge2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    earliest = stored(spark, earliest.where("first_id < last_id"), "earliest")
    single = edges.join(earliest, ["anchor", "edge", "edge2"]).where("doc_id > first_id")
    return whole.select("doc_id", "content", "start", "length").union(
        single.select("doc_id", "content", "start", F.lit(1).alias("length"))
    )


def deduplicated(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the words of passages that a smaller doc_id holds too.

    A passage is ``WINDOW`` or more consecutive words; what counts is the
    input, not what is left of it. ``text`` is shortened and ``n_removed``
    added (an input column of that name is replaced). Repeats within one
    document or between rows of the same doc_id stay, as do rows without a
    doc_id; null texts stay null. An empty table gives an empty result.
    """
    content = spare_name(docs, "content")
    marked = docs.withColumn(content, F.xxhash64("text"))
    spans = repeated_spans(spark, marked.select("doc_id", F.col(content).alias("content"), "text"))
    of_doc = spans.groupBy("doc_id", "content").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    cut = F.udf(without, "text string, n long", useArrow=False)
    kept = [c for c in docs.columns if c.lower() != "n_removed"]
    own = spare_name(docs, "own")
    rows = marked.select(F.struct(*kept).alias(own), "doc_id", F.col(content).alias("content"))
    joined = rows.join(of_doc.hint("shuffle_hash"), ["doc_id", "content"], "left")
    text = F.col(f"{own}.text")
    shortened = joined.withColumn("cut", cut(F.when(F.col("spans").isNotNull(), text), "spans"))
    return shortened.select(
        *[F.coalesce("cut.text", text).alias(c) if c == "text" else F.col(f"{own}.{c}") for c in kept],
        F.coalesce("cut.n", F.lit(0)).cast("long").alias("n_removed"),
    )


def deduplicated_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest of its words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = deduplicated(spark, docs).select("doc_id", "n_removed", one_spaced(F.col("text")).alias("words"))
    n_kept = F.when(F.col("words") == "", 0).otherwise(
        F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1
    )
    return left.select(
        "doc_id", (n_kept + F.col("n_removed")).cast("long").alias("n_words"), "n_removed",
        F.sha2(F.col("words").cast("binary"), 256).alias("kept_sha256"),
    )
