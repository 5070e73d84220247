"""Merge-type subword vocabularies: pieces, merge order and which pieces may stand side by side.

A merge-type (BPE) model starts from single characters and repeatedly joins the
neighbouring pair whose joined text is the best-scored piece, leftmost on ties.
Two facts make its result computable piece by piece:

* a sequence of pieces is the encoding of its text exactly when every two
  neighbours are the encoding of their own joined text (``compatible``);
* therefore every prefix of a text has exactly one possible last piece.

Blanks are written as ``BLANK``.  Texts may be cut before every blank that
follows another character, since no piece crosses such a place; a vocabulary
in which one does is refused.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import sentencepiece

BLANK = "▁"
_RUNS = re.compile(f"{BLANK}+[^{BLANK}]*")
_START = -1
_KEPT_PAIRS = 1_000_000


def default_model() -> str:
    """The 32,000-piece model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Vocabulary:
    """The tables of one model file; its size is fixed by the model, so it can be broadcast."""

    pieces: tuple[str | None, ...]  # None for bytes and control ids
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    end_id: int

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        """Read a merge-type model with byte fallback, no text normalisation and a blank put before each text."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        pieces = tuple(None if special[i] else model.id_to_piece(i) for i in ids)
        byte_ids = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
        known = {p for p in pieces if p}
        if not all(model.is_byte(i) for i in byte_ids) or model.encode("a  b") != model.encode("a" + BLANK * 2 + "b"):
            raise ValueError(f"{model_file}: a model with byte fallback and kept blanks is needed")
        if any(BLANK in p.lstrip(BLANK) or not known.issuperset(p) for p in known):
            raise ValueError(f"{model_file}: a piece crosses a word start or holds a character that is no piece")
        return Vocabulary(pieces, tuple(model.get_score(i) for i in ids), byte_ids, model.eos_id())


class PieceRules:
    """Merging and pair tests over a vocabulary, with the answers kept for reuse."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids = {p: i for i, p in enumerate(vocabulary.pieces) if p}
        self.openings = {p[:k] for p in self.ids for k in range(1, len(p))}
        self._pairs: dict[tuple[int, int], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Encode a short text by carrying out its merges one after the other."""
        parts, ids, scores = list(text), self.ids, self.vocabulary.scores
        while True:
            best = None
            for k in range(len(parts) - 1):
                joined = ids.get(parts[k] + parts[k + 1])
                if joined is not None and (best is None or scores[joined] > best[0]):
                    best = (scores[joined], k)
            if best is None:
                return parts
            parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` (``START``: begin a chunk) in an encoding."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= _KEPT_PAIRS:
                self._pairs.clear()
            pieces = self.vocabulary.pieces
            want = [pieces[right]] if left == _START else [pieces[left], pieces[right]]
            known = self._pairs[(left, right)] = self.merge("".join(want)) == want
        return known

    def byte_fallback(self, char: str) -> list[int]:
        """The ids of a character that is no piece."""
        return [self.vocabulary.byte_ids[b] for b in char.encode("utf-8")]


START = _START


def words(text: str) -> list[str]:
    """Cut a text into the chunks that encode independently, each without the one blank that begins it."""
    if not text:
        return []
    if text[0] == " " or "  " in text or BLANK in text:
        return [chunk[1:] for chunk in _RUNS.findall(BLANK + text.replace(" ", BLANK))]
    return text.split(" ")
