"""Token counts of whole texts through a transducer compiled from a merge-type vocabulary.

The transducer reads characters and emits, with every transition, by how much
the number of tokens of the text so far changes.  A state keeps what later
characters can still touch: the places where a piece may yet have begun, with
the piece that ends there and the token count at that place.  States and
transitions are compiled when a text first needs them.

Texts are cut into chunks at word starts.  Reading a blank that follows another
character forgets everything before it, so the state map of a chunk sends every
entry state to the same exit state and the same count; composing two maps adds
their counts, and the parallel prefix scan over all chunks of a batch is a
running sum, read off at the end of each text.

Long chunks, such as texts without blanks, are cut into blocks.  What a block
emits does depend on the state it is entered in, so its state map has an exit
state and a count per entry state, worked out for the entry states that texts
bring.  The count of the chunk comes from composing the maps of its blocks, and
a block that comes again in a known state is not read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matterlens.llm.pieces import BLANK, START, PieceRules, Vocabulary, default_model, words
from matterlens.llm.storage import read_table

_KEPT_CHUNKS = 400_000
_KEPT_STATES = 300_000
_KEPT_MAPS = 100_000
_LONGEST_KEPT = 64


class TokenTransducer:
    """Deterministic transducer from characters to changes of the token count."""

    def __init__(self, vocabulary: Vocabulary):
        self.rules = PieceRules(vocabulary)
        self._reset()

    def _reset(self) -> None:
        self.windows: list[tuple[str, tuple[tuple[int, int, int], ...]]] = []
        self.numbers: dict[tuple, int] = {}
        self.moves: list[dict[str, tuple[int, int]]] = []
        self.maps: dict[tuple[str, int], tuple[int, int]] = {}
        self.start = self._state("", ((0, START, 0),))

    def _state(self, window: str, places: tuple[tuple[int, int, int], ...]) -> int:
        """The number of a state: the recent text and, per open place in it, its last piece and relative count."""
        key = (window, places)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.windows)
            self.windows.append(key)
            self.moves.append({})
        return number

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """Add the transition of a state on a character."""
        window, places = self.windows[state]
        window += char
        if char not in self.rules.ids:
            move = (self._state("", ((0, START, 0),)), len(char.encode("utf-8")))
        else:
            last, emitted = next(
                (piece, count + 1)
                for at, before, count in places
                if (piece := self.rules.ids.get(window[at:])) is not None and self.rules.compatible(before, piece)
            )
            still = [(at, before, count - emitted) for at, before, count in places if window[at:] in self.rules.openings]
            cut = still[0][0] if still else len(window)
            open_places = tuple((at - cut, before, count) for at, before, count in still)
            move = (self._state(window[cut:], (*open_places, (len(window) - cut, last, 0))), emitted)
        self.moves[state][char] = move
        return move

    def read(self, text: str, state: int) -> tuple[int, int]:
        """The state after a text that is entered in ``state``, and the tokens emitted on the way."""
        total, moves = 0, self.moves
        for char in text:
            move = moves[state].get(char) or self._compile(state, char)
            state = move[0]
            total += move[1]
        return state, total

    def pass_block(self, block: str, entry: int) -> tuple[int, int]:
        """The state map of a block at one entry state: its exit state and token count."""
        passed = self.maps.get((block, entry))
        if passed is None:
            if len(self.maps) >= _KEPT_MAPS:
                self.maps.clear()
            passed = self.maps[block, entry] = self.read(block, entry)
        return passed

    def count(self, chunk: str) -> int:
        """Tokens of a chunk that begins a text or a word."""
        if len(self.windows) > _KEPT_STATES:
            self._reset()
        if len(chunk) <= _LONGEST_KEPT:
            return self.read(chunk, self.start)[1]
        state, total = self.start, 0
        for at in range(0, len(chunk), _LONGEST_KEPT):
            state, emitted = self.pass_block(chunk[at:at + _LONGEST_KEPT], state)
            total += emitted
        return total


class _ChunkCounts(dict):
    """State maps of chunks by chunk: only the count differs, and only it is kept."""

    def __init__(self, transducer: TokenTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, word: str) -> int:
        count = self.transducer.count(BLANK + word)
        if len(word) <= _LONGEST_KEPT:
            if len(self) >= _KEPT_CHUNKS:
                self.clear()
            self[word] = count
        return count


COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it is over ``limit`` tokens.

    One row per row of ``documents`` (``doc_id``, ``text``; other columns are
    ignored, repeated rows stay).  A null text counts as empty, a null id stays
    null, an empty table gives an empty result.
    """
    tables = documents.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _shared(tables.value)
        for batch in batches:
            counts, ends, sizes = [], [0], []
            for text in batch.column(1):
                text = text.as_py()
                sizes.append(len(text.encode("utf-8")))
                counts.extend(map(chunks.__getitem__, words(text)))
                ends.append(len(counts))
            scan = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))])
            n_tokens = np.diff(scan[ends])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(n_tokens), pa.array(n_tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, COUNT_SCHEMA)


_WORKER: dict[Vocabulary, _ChunkCounts] = {}


def _shared(vocabulary: Vocabulary) -> _ChunkCounts:
    """The chunk counts of this worker process, kept from task to task."""
    if vocabulary not in _WORKER:
        _WORKER.clear()
        _WORKER[vocabulary] = _ChunkCounts(TokenTransducer(vocabulary))
    return _WORKER[vocabulary]


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents under the 32,000-piece model in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, source_dir, "documents"), default_model())
