"""SentencePiece BPE vocabulary parsing and exact encoding by backtracking.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece. The result is the only
sequence of pieces in which every adjacent pair is *compatible*: running BPE on their concatenation
returns the same two pieces. A left-to-right search can thus find it without merging the whole text.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from itertools import groupby

import ahocorasick
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from wordprior.errors import UnusableModelError

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_MAX_CACHED_PAIRS = 1 << 19


@dataclass(frozen=True)
class PieceModel:
    """Model data for encoding and decoding. Pieces contain literal spaces, not `SPACE_MARK`."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    adds_space: bool


def parse_model(content: bytes) -> PieceModel:
    """Parse a BPE model with byte fallback and no normalization, rejecting unsupported models."""
    proto = ModelProto.FromString(content)
    kind = proto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    unsupported = {
        "another type than BPE": trainer.model_type != trainer.BPE,
        "no byte fallback": not trainer.byte_fallback,
        "spaces as suffixes": trainer.treat_whitespace_as_suffix,
        "a normalizer": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "reserved pieces": {p.type for p in proto.pieces}
        & {kind.USER_DEFINED, kind.UNUSED},
    }
    if errors := [name for name, present in unsupported.items() if present]:
        raise UnusableModelError(f"the tokenizer model has {' and '.join(errors)}")

    model = PieceModel({}, {}, [0] * 256, [], normalizer.add_dummy_prefix)
    for piece_id, piece in enumerate(proto.pieces):
        text = piece.piece.replace(SPACE_MARK, " ")
        if piece.type == kind.NORMAL:
            model.ids[text], model.scores[text], surface = (
                piece_id,
                piece.score,
                text.encode(),
            )
        elif piece.type == kind.BYTE:
            surface = bytes([int(text.strip("<>"), 16)])
            model.byte_ids[surface[0]] = piece_id
        else:
            surface = (
                trainer.unk_surface.encode() if piece.type == kind.UNKNOWN else b""
            )
        model.surfaces.append(surface)
    return model


class BacktrackingEncoder:
    """Encode text, without preprocessing, to the same token ids as standard BPE."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._alphabet = {char for piece in model.ids for char in piece}
        self._matcher = ahocorasick.Automaton()
        for piece in model.ids.keys() | self._alphabet:
            self._matcher.add_word(piece, piece)
        self._matcher.make_automaton()
        self._compatible: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> array:
        """Return the token ids of a text, using byte fallback for out-of-vocabulary characters."""
        if self._alphabet.issuperset(text):
            pieces = self._search(text)
        else:
            pieces = []
            for in_alphabet, run in groupby(text, self._alphabet.__contains__):
                pieces += self._search("".join(run)) if in_alphabet else run
        ids, vocab = array("i"), self._model.ids
        for piece in pieces:
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids.extend(self._model.byte_ids[byte] for byte in piece.encode())
        return ids

    def _search(self, text: str) -> list[str]:
        """Tokenize by longest compatible match, backtracking one piece when there is none.

        Failed positions are recorded in a bitset and never revisited, which keeps the search
        linear.
        """
        candidates: list[list[str]] = [[] for _ in text]
        for last_idx, piece in self._matcher.iter(text):
            candidates[last_idx + 1 - len(piece)].append(piece)
        failed = bytearray(len(text) // 8 + 1)
        pair_cache = self._compatible
        pieces, pos = [""], 0
        while pos < len(text):
            if not candidates[pos]:
                failed[pos >> 3] |= 1 << (pos & 7)
                pos -= len(pieces.pop())
                continue
            pair = pieces[-1], candidates[pos].pop()
            end = pos + len(pair[1])
            if failed[end >> 3] >> (end & 7) & 1:
                continue
            if (is_compatible := pair_cache.get(pair)) is None:
                if len(pair_cache) >= _MAX_CACHED_PAIRS:
                    pair_cache.clear()
                is_compatible = pair_cache[pair] = self._merge("".join(pair)) == [
                    p for p in pair if p
                ]
            if is_compatible:
                pieces.append(pair[1])
                pos = end
        return pieces[1:]

    def _merge(self, text: str) -> list[str]:
        """Run naive BPE on a short text, merging the highest-scoring pair first (leftmost on ties)."""
        parts, scores = list(text), self._model.scores
        while True:
            best_score, best_idx = float("-inf"), None
            for i in range(len(parts) - 1):
                if (
                    score := scores.get(parts[i] + parts[i + 1], best_score)
                ) > best_score:
                    best_score, best_idx = score, i
            if best_idx is None:
                return parts
            parts[best_idx] += parts.pop(best_idx + 1)
