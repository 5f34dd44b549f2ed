"""Language of a text by a bidirectional gated recurrent network over its bytes.

One small network (gated recurrent units) reads the bytes of a text forwards, a
second one backwards; from both states every byte gets a probability for each
language. A document's probabilities are the means over all of its bytes.

The network is written and trained in numpy, by backpropagation through time,
on a bounded sample of labelled texts. For prediction texts are cut into
pieces of ``PIECE`` bytes, and thousands of pieces are read side by side.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.llm.common import spare_name
from epicount.sources.tables import read_table

PIECE = 128  # bytes read from a zero state in prediction
TEXTS = 500  # looked at together
SIDE_BY_SIDE = 2048  # pieces read at a time, which bounds memory
STATE = 8
MOST_LANGUAGES = 500  # that one network learns; the most frequent ones
UNKNOWN = "und"


@dataclass
class Network:
    """Weights of both directions (first axis) and of the output layer."""

    languages: list[str]
    inputs: np.ndarray = field(repr=False)  # direction, gate, byte
    recurrent: np.ndarray = field(repr=False)  # direction, gate, state
    output: np.ndarray = field(repr=False)  # language, both states and a constant

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> Network:
        """A network with small random weights."""
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype("f4")
        return cls(languages, draw(2, 3 * STATE, 256), draw(2, 3 * STATE, STATE), draw(len(languages), 2 * STATE + 1))

    def read(self, pieces: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Both states after every byte: position, both states, piece.

        ``pieces`` holds one piece per row. ``keep`` collects what training
        needs of each step.
        """
        n, length = pieces.shape
        both = np.stack([pieces.T, pieces.T[::-1]], 1)
        states = np.empty((length, 2 * STATE, n), "f4")
        h = np.zeros((2, STATE, n), "f4")
        x = np.empty((2, 3 * STATE, n), "f4")
        for t in range(length):
            for d in (0, 1):
                np.take(self.inputs[d], both[t, d], axis=1, out=x[d], mode="clip")
            u = self.recurrent @ h
            gates = x[:, : 2 * STATE] + u[:, : 2 * STATE]
            gates *= 0.25
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            z, r = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(x[:, 2 * STATE :] + r * u[:, 2 * STATE :])
            if keep is not None:
                keep.append((h, gates, new, u[:, 2 * STATE :]))
            h = new + z * (h - new)
            states[t, :STATE], states[length - 1 - t, STATE:] = h
        return states

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probability of each language at every position: position, language, piece."""
        scores = self.output[:, :-1] @ states + self.output[:, -1:]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradient(self, pieces: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy over all positions, by backpropagation through time."""
        n, length = pieces.shape
        steps: list = []
        states = self.read(pieces, steps)
        error = self.label(states)
        error[:, truth, np.arange(n)] -= 1
        error /= n * length
        d_output = np.concatenate([np.einsum("tln,tsn->ls", error, states), error.sum((0, 2))[:, None]], 1)
        back = self.output[:, :-1].T @ error
        d_recurrent, d_x = np.zeros_like(self.recurrent), np.empty((length, 2, 3 * STATE, n), "f4")
        dh = np.zeros((2, STATE, n), "f4")
        for t in range(length - 1, -1, -1):
            h, gates, new, u_new = steps[t]
            z, r = gates[:, :STATE], gates[:, STATE:]
            dh = dh + np.stack([back[t, :STATE], back[length - 1 - t, STATE:]])
            open_gate = 0.25 * ((gates > 0) & (gates < 1))
            d_new = dh * (1 - z) * (1 - new * new)
            d_gates = np.concatenate([dh * (h - new), d_new * u_new], 1) * open_gate
            d_x[t] = np.concatenate([d_gates, d_new], 1)
            du = np.concatenate([d_gates, d_new * r], 1)
            d_recurrent += du @ h.transpose(0, 2, 1)
            dh = dh * z + self.recurrent.transpose(0, 2, 1) @ du
        one = np.eye(256, dtype="f4")
        forwards, backwards = (one[p.ravel()] for p in (pieces.T, pieces.T[::-1]))
        d_inputs = np.stack([
            d_x[:, d].transpose(1, 0, 2).reshape(3 * STATE, -1) @ seen for d, seen in enumerate((forwards, backwards))
        ])
        return [d_inputs, d_recurrent, d_output]


def train(texts: list[bytes], languages: list[str], steps: int = 250, batch: int = 192, length: int = 48) -> Network:
    """Fit a network to labelled texts with Adam; the same input gives the same network.

    Every step draws languages evenly, then texts, then a stretch of
    ``length`` bytes from each (shorter texts are repeated to that length).
    """
    rng = np.random.default_rng(7)
    names = sorted(set(languages))
    by_language = [[np.frombuffer(t, "u1") for t, la in zip(texts, languages) if la == name] for name in names]
    net = Network.fresh(names, rng)
    weights = [net.inputs, net.recurrent, net.output]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        truth = rng.integers(len(names), size=batch)
        pieces = np.empty((batch, length), "u1")
        for i, k in enumerate(truth):
            text = by_language[k][rng.integers(len(by_language[k]))]
            start = rng.integers(max(1, len(text) - length + 1))
            pieces[i] = np.resize(text[start : start + length], length)
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, net.gradient(pieces, truth), means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def probabilities(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over all bytes of each text (text, language).

    Every byte of every text is read. The last piece of a text is filled up
    with blanks, which do not count. Empty texts get zeros.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // PIECE)
    padded = b"".join(t.ljust(c * PIECE) for t, c in zip(texts, counts.tolist()))
    pieces = np.frombuffer(padded, "u1").reshape(-1, PIECE)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    used = np.minimum(PIECE, sizes[owner] - (np.arange(len(pieces)) - first) * PIECE)
    total = np.zeros((len(texts), len(net.languages)))
    for i in range(0, len(pieces), SIDE_BY_SIDE):
        some = slice(i, i + SIDE_BY_SIDE)
        labels = net.label(net.read(pieces[some]))
        counted = np.arange(PIECE)[:, None] < used[some]
        np.add.at(total, owner[some], np.einsum("tln,tn->nl", labels, counted.astype("f4")))
    return total / np.maximum(sizes, 1)[:, None]


def language(text: Column, net: Network | None) -> Column:
    """Struct of lang_pred and score: the most probable language and its probability.

    Without a network texts with a letter get a null language.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in (batch[i : i + TEXTS] for batch in batches for i in range(0, len(batch) or 1, TEXTS)):
            p = probabilities(net, [(t or "").encode("utf-8") for t in texts])
            best = p.argmax(1)
            yield pd.DataFrame({
                "lang_pred": np.array(net.languages, object)[best], "score": np.minimum(p[np.arange(len(p)), best], 1.0)
            })

    known = F.lit(None).cast("struct<lang_pred:string,score:double>")
    if net is not None:
        # Marked as not deterministic so that Spark runs it once per row even where
        # a filter and a result both use it.
        known = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), known).otherwise(
        F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    )


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def even_share(counts: list[int], most: int) -> float:
    """The largest number that each may give so that all together give at most ``most``.

    Who has fewer gives all, and leaves the rest to the others.
    """
    left = most
    for i, n in enumerate(sorted(counts)):
        others = len(counts) - i
        if n * others > left:
            return left / others
        left -= n
    return float(max(counts, default=0))


def fitted(docs: DataFrame, per_language: int = 400, most: int = 20_000) -> Network | None:
    """Train on documents that are not held out and have a language and a letter.

    The sample is bounded: about ``per_language`` documents of each language,
    chosen by a hash of the id, and of each at most 2,000 characters from a
    place that the hash chooses. Where that would be more than ``most`` in all,
    every language gives fewer. A table of more than ``MOST_LANGUAGES`` gives a
    warning, and the rarest are not learned. Without any such document there is
    no network.
    """
    usable = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n_docs")).orderBy(F.desc("n_docs"), "lang")
    found = counts.limit(MOST_LANGUAGES + 1).collect()
    if not found:
        return None
    if len(found) > MOST_LANGUAGES:
        found.pop()
        warnings.warn(f"more than {MOST_LANGUAGES} languages; the rarest are not learned", stacklevel=2)
    share = min(per_language, even_share([min(r.n_docs, per_language) for r in found], most))
    counts = docs.sparkSession.createDataFrame(found, counts.schema)
    draw = F.xxhash64(F.lit("sample"), "doc_id").bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)
    place = (F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - 2000, F.lit(1))) + 1).cast("int")
    # The limit only bounds memory where many rows have the same id, and so the same draw.
    sample = (
        usable.join(F.broadcast(counts), "lang").where(draw < share / F.col("n_docs"))
        .select("lang", F.substring("text", place, F.lit(2000)).alias("part")).limit(2 * most).collect()
    )
    rows = sorted((r.lang, r.part.encode("utf-8")) for r in sample if r.part)
    return train([t for _, t in rows], [la for la, _ in rows]) if rows else None


def identified(docs: DataFrame, net: Network | None = None) -> DataFrame:
    """``docs`` with the predicted language ``lang_pred`` and its probability ``score``.

    The prediction uses the text alone. Null texts and texts without a letter
    get ``und`` with score 0. Without ``net`` one is trained on ``docs``; if
    these have no labelled text, other texts get a null language with score 0.
    Input columns of the two names are replaced. An empty table gives an empty
    result.
    """
    net = net or fitted(docs)
    found = spare_name(docs, "found")
    return docs.withColumn(found, language(F.col("text"), net)).withColumns(
        {"lang_pred": F.col(found).lang_pred, "score": F.coalesce(F.col(found).score, F.lit(0.0))}
    ).drop(found)


def identified_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with a network trained on four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return identified(docs).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
