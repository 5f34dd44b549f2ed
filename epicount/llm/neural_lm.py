"""Score texts by a log-bilinear language model trained on the corpus itself.

The two words before a word are each turned into a vector and moved by a matrix
of their place; the sum predicts the vector of the next word. The model is
trained by noise-contrastive estimation: it learns to tell the word that
follows from words drawn by frequency alone, so no step of training has to sum
over the vocabulary.

* Counting: the words of all training texts are counted in Spark.
* Training: every task runs once through its own share of all training texts, and
  the weights are averaged row by row in Spark. No text leaves its task, and
  the driver sees one set of weights.
* Scoring: as both words add to the exponent, the sum over the vocabulary that
  makes probabilities add up to one is a product of two matrices. It is worked
  out for all pairs of words at once and looked up afterwards.

The ``MODELLED`` most frequent words have vectors. All others share one symbol
and have their part of its probability by their counts, which are exact for
every word: the ``LISTED`` most frequent ones are looked up in memory, and only
what is rarer is joined with the table of counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.llm.common import spare_name, stored
from epicount.sources.tables import read_table

MODELLED = 4094  # words with a vector of their own, besides the end and the rest
LISTED = 1 << 17  # words whose counts every task holds in memory
COUNTED = 1 << 18  # words a task counts before it passes the counts on
WIDTH = 16  # length of a vector
NOISE = 64  # words drawn by frequency for each batch
BATCH = 1024  # words learned by one step
CHUNK = 1 << 17  # words of a task that are shuffled and learned together
END = b""  # the token after the last word; no word is empty
RATE = 0.1  # length of a first step


def words_of(text: bytes | str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased, in UTF-8."""
    raw = text.encode("utf-8") if isinstance(text, str) else text or b""
    return raw.lower().split()


class Weights:
    """The trained part of the model.

    ``seen`` holds the vectors of the words as context, ``moves`` a matrix for
    each of the two places, ``said`` the vectors of the words as what follows
    and ``bias`` how frequent each is whatever came before.
    """

    def __init__(self, seen: np.ndarray, moves: np.ndarray, said: np.ndarray, bias: np.ndarray):
        self.seen, self.moves, self.said, self.bias = seen, moves, said, bias

    @classmethod
    def fresh(cls, shares: np.ndarray) -> Weights:
        """Weights that give every word its share whatever came before."""
        n, rng = len(shares), np.random.default_rng(3)
        moves = np.stack([np.eye(WIDTH, dtype="f4"), np.eye(WIDTH, dtype="f4") / 2])
        seen = (rng.standard_normal((n, WIDTH)) * 0.3).astype("f4")
        return cls(seen, moves, np.zeros((n, WIDTH), "f4"), np.log(shares).astype("f4"))

    def rows(self) -> np.ndarray:
        """All weights as rows of one matrix."""
        return np.concatenate([
            np.pad(np.concatenate([self.seen, *self.moves]), ((0, 0), (0, 1))),
            np.column_stack([self.said, self.bias]),
        ])

    @classmethod
    def from_rows(cls, rows: np.ndarray) -> Weights:
        """The weights that :meth:`rows` gives as these rows."""
        n = len(rows) // 2 - WIDTH
        first, last = rows[:-n, :-1].astype("f4"), rows[-n:].astype("f4")
        return cls(first[:n], first[n:].reshape(2, WIDTH, WIDTH), last[:, :-1].copy(), last[:, -1].copy())


def _summed(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and the sums of their rows."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    starts = np.flatnonzero(np.diff(ids, prepend=-1))
    return ids[starts], np.add.reduceat(rows[order], starts)


class Trainer:
    """Learns from batches of words by noise-contrastive estimation with adaptive steps."""

    def __init__(self, weights: Weights, shares: np.ndarray):
        self.w, self.rng = weights, np.random.default_rng(5)
        self.edges = np.cumsum(shares)
        # What a word scores if it is as likely to be noise as to follow.
        self.even = np.log(NOISE * shares).astype("f4")
        self.sizes = {name: np.ones(len(part), "f4") for name, part in vars(weights).items()}

    def _move(self, name: str, ids: np.ndarray, slopes: np.ndarray) -> None:
        """Step against the slopes, by less the larger they have been so far."""
        size = self.sizes[name]
        size[ids] += (slopes * slopes).reshape(len(ids), -1).mean(1)
        getattr(self.w, name)[ids] -= RATE * slopes / np.sqrt(size[ids]).reshape(-1, *[1] * (slopes.ndim - 1))

    def slopes(self, before: np.ndarray, word: np.ndarray, noise: np.ndarray) -> dict[str, list]:
        """Ids and gradients, by name of the weights, of telling ``word`` from ``noise``."""
        w = self.w
        context = [w.seen[before[:, j]] for j in (0, 1)]
        predicted = context[0] @ w.moves[0] + context[1] @ w.moves[1]
        target, drawn = w.said[word], w.said[noise]
        true = np.einsum("ij,ij->i", predicted, target) + w.bias[word] - self.even[word]
        # Logistic functions in place; where the exponential is infinite they are zero.
        false = predicted @ -drawn.T
        false -= w.bias[noise] - self.even[noise]
        with np.errstate(over="ignore"):
            true = -1 / (1 + np.exp(true))
            np.exp(false, out=false)
        false += 1
        np.reciprocal(false, out=false)
        back = true[:, None] * target + false @ drawn
        return {
            "said": [np.concatenate([word, noise]), np.concatenate([true[:, None] * predicted, false.T @ predicted])],
            "bias": [np.concatenate([word, noise]), np.concatenate([true, false.sum(0)])],
            "seen": [before.T.ravel(), np.concatenate([back @ w.moves[0].T, back @ w.moves[1].T])],
            "moves": [np.arange(2), np.stack([context[0].T @ back, context[1].T @ back])],
        }

    def learn(self, ids: np.ndarray) -> None:
        """Go once through the tokens of several texts, in random order.

        Two ends (token 0) stand before each text and after the last; only the
        first of the two after a text is something to learn.
        """
        learned = np.ones(len(ids), bool)
        learned[:2] = learned[np.flatnonzero(ids == 0)[3::2]] = False
        places = self.rng.permutation(np.flatnonzero(learned) - 2)
        for i in range(0, len(places), BATCH):
            at = places[i : i + BATCH]
            noise = np.searchsorted(self.edges, self.rng.random(NOISE) * self.edges[-1]).astype(ids.dtype)
            for name, (rows, slopes) in self.slopes(np.stack([ids[at + 1], ids[at]], 1), ids[at + 2], noise).items():
                self._move(name, *_summed(rows, slopes))


def log_sums(weights: Weights, block: int = 512) -> np.ndarray:
    """Logarithm of the sum over the vocabulary, for each pair of (last, last but one) word."""
    first = weights.seen @ weights.moves[0] @ weights.said.T
    second = weights.seen @ weights.moves[1] @ weights.said.T
    top = second.max(1)
    second -= top[:, None]
    np.exp(second, out=second)
    found = np.empty((len(first), len(first)), "f4")
    for i in range(0, len(first), block):
        some = first[i : i + block] + weights.bias
        most = some.max(1, keepdims=True)
        some -= most
        np.exp(some, out=some)
        # Below the smallest normal number a sum would be zero.
        found[i : i + block] = np.log(np.maximum(some @ second.T, np.float32(1e-37))) + most + top
    return found


class Scorer:
    """A finished model with the counts it rests on; pickles without its tables."""

    def __init__(self, words: tuple[bytes, ...], counts: np.ndarray, totals: tuple[int, int], rows: np.ndarray):
        self.parts = words, counts, totals, rows
        self.tokens, self.kinds = totals
        self.n_modelled = len(rows) // 2 - WIDTH - 1
        self.rest = self.n_modelled
        self.places = {word: i for i, word in enumerate(words)}
        self.weights = Weights.from_rows(rows)
        self.log_counts = np.log10(np.append(counts, 0) + 1.0)
        # What words without a vector share: their tokens, one more for each
        # of them and one for all words never seen.
        modelled = int(counts[: self.n_modelled].sum())
        self.rest_size = self.tokens - modelled + self.kinds - int((counts[: self.n_modelled] > 0).sum()) + 1
        self.sums = log_sums(self.weights)
        self.predicting = [self.weights.seen @ m for m in self.weights.moves]

    def __reduce__(self):
        words, counts, totals, rows = self.parts
        return _scorer, (words, counts.tobytes(), totals, rows.astype("f4").tobytes())

    def score(self, text: str | None) -> tuple[int, int, float, float, list[tuple[bytes, int]]]:
        """Tokens, known tokens, both log10 scores and the words whose counts are still to be found.

        The scores lack the counts of those words, which add the same to both.
        """
        tokens = words_of(text)
        tokens.append(END)
        places = np.fromiter(map(self.places.get, tokens, [len(self.places)] * len(tokens)), np.int64, len(tokens))
        logs = self.log_counts[places]
        ids = np.minimum(places, self.rest)
        before = np.concatenate([[self.places[END]] * 2, ids[:-1]])
        last, other = before[1:], before[:-1]
        score = -self.sums[last, other].astype("f8")
        for i in range(0, len(ids), CHUNK):
            at = slice(i, i + CHUNK)
            predicted = self.predicting[0][last[at]] + self.predicting[1][other[at]]
            score[at] += np.einsum("ij,ij->i", predicted, self.weights.said[ids[at]]) + self.weights.bias[ids[at]]
        rest = ids == self.rest
        total = score.sum() / np.log(10) + logs[rest].sum() - rest.sum() * np.log10(self.rest_size)
        unlisted = places == len(self.places)
        open_words = Counter(map(tokens.__getitem__, np.flatnonzero(unlisted).tolist()))
        return (
            len(tokens), int((logs > 0).sum()),
            float(logs.sum() - len(tokens) * np.log10(self.tokens + self.kinds + 1)), float(total),
            list(open_words.items()),
        )


@lru_cache(maxsize=1)
def _scorer(words: tuple[bytes, ...], counts: bytes, totals: tuple[int, int], rows: bytes) -> Scorer:
    return Scorer(words, np.frombuffer(counts, "i8"), totals, np.frombuffer(rows, "f4").reshape(-1, WIDTH + 1))


def held_out() -> Column:
    """Whether a document is kept from training: a seventh of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(True))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (BINARY) and ``n`` for every token of the column ``text``, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for text in chain.from_iterable(batch.column(0) for batch in batches):
            seen.update(words_of(text.as_py()))
            seen[END] += 1
            if len(seen) > COUNTED:
                yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())}, counted)
                seen.clear()
        yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())}, counted)

    counted = pa.schema([("word", pa.binary()), ("n", pa.int64())])
    raw = texts.select(F.col("text").cast("binary").alias("text"))
    return raw.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def trained(texts: DataFrame, places: dict[bytes, int], shares: np.ndarray) -> np.ndarray:
    """Weights learned from all texts: those of every task, averaged by its number of tokens.

    ``places`` are the numbers of the words that have vectors, ``shares`` how
    frequent these and, last, all others are.
    """
    rest = len(shares) - 1

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(Weights.fresh(shares), shares)
        ids, seen = [places[END]] * 2, 0
        for text in chain(chain.from_iterable(batch.column(0) for batch in batches), [None]):
            if text is not None:
                tokens = words_of(text.as_py())
                ids += map(places.get, tokens, [rest] * len(tokens))
                ids += [places[END]] * 2
            if len(ids) > CHUNK or (text is None and len(ids) > 2):
                trainer.learn(np.array(ids, np.int16))
                seen += len(ids)
                ids = [places[END]] * 2
        if seen:
            learned = trainer.w.rows()
            yield pa.RecordBatch.from_pydict({
                "row": np.arange(len(learned), dtype="i4"), "tokens": np.full(len(learned), float(seen)),
                "weights": pa.FixedSizeListArray.from_arrays(learned.ravel(), WIDTH + 1).cast(pa.list_(pa.float32())),
            })

    raw = texts.select(F.col("text").cast("binary").alias("text"))
    learned = raw.mapInArrow(learn, "row int, tokens double, weights array<float>")
    means = [(F.sum(F.col("weights")[i] * F.col("tokens")) / F.sum("tokens")).alias(f"w{i}") for i in range(WIDTH + 1)]
    averaged = learned.groupBy("row").agg(*means).toPandas().sort_values("row")
    return averaged.drop(columns="row").to_numpy("f4")


def _most_frequent(counts: DataFrame) -> list:
    """At most ``LISTED`` words, more frequent ones before others.

    Where to stop is read off a histogram, so the driver gets no more words than these.
    """
    size = F.floor(16 * F.log2("n"))
    most, least = 0, None
    for row in sorted(counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        most += row.words
        if most > LISTED:
            break
        least = row["size"]
    return [] if least is None else counts.where(size >= least).collect()


def fitted(spark: SparkSession, texts: DataFrame) -> tuple[Scorer, DataFrame]:
    """Train on all rows of ``texts`` (column ``text``); returns the scorer and the table of counts."""
    counts = stored(spark, word_counts(texts), "word-counts")
    tokens, kinds = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    frequent = sorted(_most_frequent(counts.where(F.col("word") != END)), key=lambda r: (-r.n, r.word))
    ends = counts.where(F.col("word") == END).first()
    # The end comes first, so that it always has a vector.
    words = (END, *(bytes(r.word) for r in frequent))
    sizes = np.array([ends.n if ends else 0, *(r.n for r in frequent)], np.int64)
    n = min(len(words), MODELLED + 1)
    shares = np.append(sizes[:n], (tokens or 0) - sizes[:n].sum()) + 1.0
    shares /= shares.sum()
    places = {word: i for i, word in enumerate(words[:n])}
    if tokens:
        rows = trained(texts, places, shares)
    else:
        rows = Weights.fresh(shares).rows()
    return Scorer(words, sizes, (tokens or 0, kinds), rows), counts


def scored(spark: SparkSession, docs: DataFrame, training: Column | None = None) -> DataFrame:
    """``docs`` with log10 probabilities of their texts under the model and under word counts alone.

    Takes ``text`` and learns from the rows for which ``training`` holds (all
    by default). Adds n_tokens (words and one end), n_known (tokens that occur
    in training), train_tokens, base_score (each token on its own, its count
    raised by one) and score (the model's). Input columns of these names are
    replaced. Null texts are empty and consist of the end alone. Without any
    training text every token is unknown. Repeated rows stay and are scored
    alike. An empty table gives an empty result.
    """
    texts = docs if training is None else docs.where(training)
    scorer, counts = fitted(spark, texts.select("text"))
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c.lower() not in added]
    own, found, row = (spare_name(docs, name) for name in ("own", "found", "row"))
    look = F.udf(
        lambda text: scorer.score(text),
        "n_tokens long, n_known long, base_score double, score double, open array<struct<word:binary,n:long>>",
        useArrow=False,
    ).asNondeterministic()
    first = stored(
        spark,
        docs.select(F.struct(*kept).alias(own), look("text").alias(found), F.monotonically_increasing_id().alias(row)),
        "scores",
    )
    # No word outside the list is frequent, so no key of this join is.
    late = (
        first.select(row, F.inline(f"{found}.open")).join(counts.withColumnRenamed("n", "c"), "word")
        .groupBy(row).agg(F.sum("n").alias("late_known"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("late_logs"))
    )
    late_logs = F.coalesce("late_logs", F.lit(0.0))
    return first.join(late, row, "left").select(
        f"{own}.*",
        F.col(found).n_tokens.alias("n_tokens"),
        (F.col(found).n_known + F.coalesce("late_known", F.lit(0))).alias("n_known"),
        F.lit(scorer.tokens).cast("long").alias("train_tokens"),
        (F.col(found).base_score + late_logs).alias("base_score"),
        (F.col(found).score + late_logs).alias("score"),
    )


def scored_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document, by a model of all documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scored(spark, docs, ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
