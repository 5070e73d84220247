"""Encoding whole texts into pieces of a merge-type vocabulary, and decoding them again.

Every prefix of a text has one possible last piece.  The encoder matches pieces
with an automaton, takes for each end the match that is compatible with the
last piece before its start, and notes it in a table; the ids are then read off
the table from the end backwards.  The automaton's states remember the outcome
of matches and tests.  The time is linear in the text, whatever the order of
the merges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matterlens.llm.pieces import BLANK, START, PieceRules, Vocabulary, default_model, words
from matterlens.llm.storage import read_table

_KEPT_CHUNKS = 600_000
_KEPT_STATES = 300_000
_LONGEST_KEPT = 64


class PieceCodec:
    """Encode and decode with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.rules = PieceRules(vocabulary)
        self._names = [f"{i} " for i in range(len(vocabulary.pieces))]
        self._texts = [p and p.replace(BLANK, " ") for p in vocabulary.pieces]
        self._bytes = {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        self._bytes |= {i: p.encode("utf-8") for i, p in enumerate(self._texts) if p}
        self._sizes = [len(p or "") for p in vocabulary.pieces]
        self.forget_states()
        self._chunks = _Chunks(self)

    def forget_states(self) -> None:
        """Start the matching automaton anew; its states are found again as texts need them."""
        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple[str, tuple[tuple[int, int], ...]]] = []
        self._moves: list[dict[str, tuple[int, int | None]]] = []
        self._state("", ((0, START),))

    def _state(self, window: str, places: tuple[tuple[int, int], ...]) -> int:
        """The number of a state: the recent text, and the last piece before each place where one may yet begin."""
        number = self._numbers.setdefault((window, places), len(self._states))
        if number == len(self._states):
            self._states.append((window, places))
            self._moves.append({})
        return number

    def _match(self, state: int, char: str) -> tuple[int, int | None]:
        """The state after one more character, and the last piece of the prefix that ends with it.

        Of the pieces that match up to here, just one is compatible with the
        last piece before its start; None if the character is no piece.
        """
        window, places = self._states[state]
        window += char
        ids = self.rules.ids
        if char not in ids:
            move = (self._state("", ((0, START),)), None)
        else:
            last = next(
                piece
                for at, before in places
                if (piece := ids.get(window[at:])) is not None and self.rules.compatible(before, piece)
            )
            still = [(at, before) for at, before in places if window[at:] in self.rules.openings]
            cut = still[0][0] if still else len(window)
            places = (*((at - cut, before) for at, before in still), (len(window) - cut, last))
            move = (self._state(window[cut:], places), last)
        self._moves[state][char] = move
        return move

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a chunk that begins a text or a word."""
        moves, sizes, state, table = self._moves, self._sizes, 0, []
        for char in chunk:
            state, piece = moves[state].get(char) or self._match(state, char)
            table.append(piece)
        ids: list[int] = []
        end = len(table)
        while end:
            piece = table[end - 1]
            if piece is None:
                ids.extend(reversed(self.rules.byte_fallback(chunk[end - 1])))
                end -= 1
            else:
                ids.append(piece)
                end -= sizes[piece]
        ids.reverse()
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without a begin or end id."""
        return [i for word in words(text) for i in self.encode_chunk(BLANK + word)]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; control ids stand for nothing, and the blank put before each text is taken off."""
        texts = self._texts
        if None in (parts := [texts[i] for i in ids]):
            return b"".join([self._bytes.get(i, b"") for i in ids]).decode("utf-8", "replace").removeprefix(" ")
        return "".join(parts).removeprefix(" ")

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of ids with the end id, and SHA-256 of the ids and of the text decoded from them.

        Chunks are encoded, decoded and remembered one by one; what they decode
        to, put together again, is the decoded text.
        """
        self._chunks.trim()
        coded = [*map(self._chunks.__getitem__, words(text))]
        ids = "".join([ids for ids, _ in coded]) + str(self.rules.vocabulary.end_id)
        return (
            ids.count(" ") + 1,
            hashlib.sha256(ids.encode("ascii")).hexdigest(),
            hashlib.sha256(" ".join([decoded for _, decoded in coded]).encode("utf-8")).hexdigest(),
        )


class _Chunks(dict):
    """The ids of the chunks met so far as text, a blank after each, and the text decoded from them.

    Long chunks hardly come again and are not kept.
    """

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def trim(self) -> None:
        """Forget all chunks, or all states, once there are too many."""
        if len(self) > _KEPT_CHUNKS:
            self.clear()
        if len(self.codec._states) > _KEPT_STATES:
            self.codec.forget_states()

    def __missing__(self, word: str) -> tuple[str, str]:
        ids, names = self.codec.encode_chunk(BLANK + word), self.codec._names
        coded = "".join([names[i] for i in ids]), self.codec.decode(ids)
        if len(word) <= _LONGEST_KEPT:
            self[word] = coded
        return coded


_WORKER: dict[Vocabulary, PieceCodec] = {}


def _codec(vocabulary: Vocabulary) -> PieceCodec:
    """The codec of this worker process, kept from task to task."""
    if vocabulary not in _WORKER:
        _WORKER.clear()
        _WORKER[vocabulary] = PieceCodec(vocabulary)
    return _WORKER[vocabulary]


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """``documents`` with the ids of every whole text, an end id last (``token_ids array<int>``).

    A null text encodes as an empty one.  An input column named ``token_ids``
    is replaced.
    """
    tables = documents.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    @F.pandas_udf("array<int>")
    def ids(texts):
        codec = _codec(tables.value)
        return texts.map(lambda text: [*codec.encode(text or ""), codec.rules.vocabulary.end_id])

    return documents.withColumn("token_ids", ids("text"))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded_text``, the text of its ``token_ids``; null ids give a null text."""
    tables = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    @F.pandas_udf("string")
    def texts(ids):
        codec = _codec(tables.value)
        return ids.map(lambda row: None if row is None else codec.decode(list(row)))

    return encoded.withColumn("decoded_text", texts("token_ids"))


DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def codec_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Per document the number of ids and the SHA-256 of its ids and of the text decoded from them.

    One row per row of ``documents`` (``doc_id``, ``text``; other columns are
    ignored, repeated rows stay).  A null text counts as empty, a null id stays
    null, an empty table gives an empty result.  Ids and texts are encoded,
    decoded and hashed chunk by chunk, so a very long text costs its own length.
    """
    tables = documents.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tables.value)
        for batch in batches:
            rows = [codec.digest(text.as_py()) for text in batch.column(1)]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string())))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(digest, DIGEST_SCHEMA)


def document_codec_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encoded and decoded digests of all documents under the 32,000-piece model in ``TOKENIZER_DIR``."""
    return codec_digests(read_table(spark, source_dir, "documents"), default_model())
