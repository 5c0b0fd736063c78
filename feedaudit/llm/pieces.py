"""Load a SentencePiece BPE model and split text into chunks that it tokenizes independently."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

# SentencePiece's whitespace marker.
SPACE_MARKER = "▁"

_CHUNK_PATTERN = re.compile(rb" *[^ ]+| +")


@dataclass(frozen=True, repr=False)
class PieceModel:
    """The bytes of a ``.model`` file, shipped with tasks so executors need no access to the file."""

    serialized: bytes

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a model, raising ``ValueError`` if per-chunk tokenization could change its output."""
        serialized = Path(path).read_bytes()
        if unsupported := _find_unsupported_features(
            proto.ModelProto.FromString(serialized)
        ):
            raise ValueError(f"Cannot use {path}: {'; '.join(unsupported)}")
        return cls(serialized)

    def processor(self) -> SentencePieceProcessor:
        """Create a ``SentencePieceProcessor`` for this model."""
        return SentencePieceProcessor(model_proto=self.serialized)

    def chunker(self) -> Callable[[bytes], list[bytes]]:
        """Return a function that normalizes text and splits it before each run of markers.

        A chunk is a word with its leading whitespace markers, or the text's trailing markers.
        Markers are replaced with spaces.
        """
        normalize = self.processor().normalize
        marker = SPACE_MARKER.encode()
        return lambda text: _CHUNK_PATTERN.findall(
            normalize(text).replace(marker, b" ")
        )

    def for_chunks(self) -> PieceModel:
        """Return a copy with normalization disabled, since chunks are already normalized."""
        model = proto.ModelProto.FromString(self.serialized)
        model.normalizer_spec.precompiled_charsmap = b""
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        return PieceModel(model.SerializeToString())

    def merge_ranks(self) -> dict[str, int]:
        """Return each piece's merge rank, with markers as spaces. Equal scores share a rank."""
        pieces = _normal_piece_scores(proto.ModelProto.FromString(self.serialized))
        scores = sorted(set(pieces.values()), reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores)}
        return {
            piece.replace(SPACE_MARKER, " "): ranks[score]
            for piece, score in pieces.items()
        }


def _normal_piece_scores(model: proto.ModelProto) -> dict[str, float]:
    return {
        entry.piece: entry.score for entry in model.pieces if entry.type == entry.NORMAL
    }


def _find_unsupported_features(model: proto.ModelProto) -> list[str]:
    pieces = _normal_piece_scores(model)
    checks = {
        "it is not a BPE model": model.trainer_spec.model_type != proto.TrainerSpec.BPE,
        "it has no byte fallback": not model.trainer_spec.byte_fallback,
        "it does not mark spaces": not model.normalizer_spec.escape_whitespaces,
        "its pieces cross whitespace markers": any(
            SPACE_MARKER in p.lstrip(SPACE_MARKER) for p in pieces
        ),
        "its pieces hold characters that it lacks": not set("".join(pieces))
        <= pieces.keys(),
        "it has user-defined or unused pieces": any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
        ),
    }
    return [reason for reason, failed in checks.items() if failed]
