"""Byte-level BPE: texts to token ids and back, through a SentencePiece model.

The vocabulary is a ``.tiktoken`` rank file: one byte string per line, in
base64, with its rank. It is serialised as a SentencePiece BPE model without
any training: every byte becomes one character, a piece's score is its
negative rank (so the piece of lowest rank is merged first), and nothing is
normalised. Texts are cut into pre-tokens, each of which is encoded on its own.
Decoding maps each id to its piece and the piece's characters back to bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterable
from contextlib import suppress
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicount.llm.common import spare_name
from epicount.sources.tables import read_table

# What the vocabulary treats as one pre-token: English contractions, letters,
# digits, other characters, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRE_TOKENS = regex.compile(PRE_TOKEN)
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How a byte is written as a character: letters without any special meaning to
# SentencePiece.
CHARACTERS = [chr(0x4E00 + byte) for byte in range(256)]
REMEMBERED = 100_000  # pre-tokens whose ids a worker keeps
LONGEST = 64  # characters of a pre-token worth keeping
# Field values of the SentencePiece model format.
PIECE_NORMAL, PIECE_UNKNOWN, MODEL_BPE = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank; ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks of {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _characters(piece: bytes) -> str:
    return "".join(map(CHARACTERS.__getitem__, piece))


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a float or a length with its bytes."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes(out) + bytes([n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(ranks: list[bytes]) -> bytes:
    """The vocabulary as a serialised SentencePiece BPE model; ids equal ranks.

    The format asks for a piece that stands for the unknown; it comes last and
    is never produced if all 256 bytes are in the vocabulary, as they must be.
    """
    if len({p for p in ranks if len(p) == 1}) != 256:
        raise ValueError("the vocabulary lacks single bytes")
    pieces = [
        _field(1, _field(1, _characters(p).encode()) + _field(2, float(-rank)) + _field(3, PIECE_NORMAL))
        for rank, p in enumerate(ranks)
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, PIECE_UNKNOWN)))
    trainer = _field(3, MODEL_BPE) + _field(4, len(pieces)) + _field(40, len(ranks))
    # Identity normalisation: no dummy prefix, blanks kept and not escaped.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encoder and decoder of one vocabulary; pickles as the rank list alone."""

    def __init__(self, ranks: list[bytes]):
        self.ranks = ranks
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        # A pre-token that is itself in the vocabulary is one token, whether or
        # not merges would lead to it.
        self.whole = {}
        for rank, piece in enumerate(ranks):
            with suppress(UnicodeDecodeError):
                self.whole[piece.decode("utf-8")] = array("i", [rank]).tobytes()
        self.known = dict(self.whole)

    def __reduce__(self):
        return _codec, (tuple(self.ranks),)

    def _ids(self, token: str) -> bytes:
        ids = self.known.get(token)
        if ids is None:
            ids = array("i", self.model.EncodeAsIds(_characters(token.encode("utf-8")))).tobytes()
            if len(token) <= LONGEST:
                self.known[token] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as packed 32-bit numbers; null and the empty text have none.

        The ids of frequent pre-tokens are remembered.
        """
        tokens = PRE_TOKENS.findall(text or "")
        found = list(map(self.known.get, tokens))
        if None in found:
            if len(self.known) > REMEMBERED:
                self.known = dict(self.whole)
            found = [ids or self._ids(token) for token, ids in zip(tokens, found)]
        return b"".join(found)

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.ranks.__getitem__, ids))


@cache
def _codec(ranks: tuple[bytes, ...]) -> Codec:
    return Codec(list(ranks))


def coded(text: Column, codec: Codec) -> Column:
    """Struct of the token ids of a text and, decoded from them, the bytes they stand for."""

    def both(texts: pa.Array) -> pa.Array:
        packed, ends, decoded = bytearray(), [0], []
        for text in texts:
            ids = codec.encode(text.as_py())
            packed += ids
            ends.append(len(packed) // 4)
            decoded.append(codec.decode(array("i", ids)))
        ids = pa.ListArray.from_arrays(np.array(ends, np.int32), np.frombuffer(packed, np.int32))
        return pa.StructArray.from_arrays([ids, pa.array(decoded, pa.binary())], ["token_ids", "decoded"])

    # Marked as not deterministic so that Spark runs it once per row, and in one
    # Python worker, although both fields are used.
    return F.arrow_udf(both, "token_ids array<int>, decoded binary").asNondeterministic()(text)


def tokenized(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``token_ids`` and, decoded from them, ``decoded`` (BINARY).

    ``vocabulary`` is the path of a rank file on the driver; tasks get its
    content with the code (about a megabyte), so executors need no copy. Null
    and empty texts have no ids. Repeated rows are encoded alike. Input columns
    of the two names are replaced.
    """
    codec = _codec(tuple(read_ranks(vocabulary)))
    both = spare_name(docs, "both")
    return docs.withColumn(both, coded(F.col("text"), codec)).withColumns(
        {"token_ids": F.col(both).token_ids, "decoded": F.col(both).decoded}
    ).drop(both)


def tokenized_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of the token ids of every document, and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokenized(docs, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
