"""A SentencePiece vocabulary and the byte representation of its pieces."""

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.vocabulary import TOKENIZER_DIR_ENV_VAR

DEFAULT_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceVocabulary:
    """A vocabulary backed by a serialized SentencePiece model."""

    model: bytes

    @classmethod
    def read(cls, path: str | None = None) -> "PieceVocabulary":
        """Read a local model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
            ).read_bytes()
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of each piece, indexed by id."""

        def piece_to_bytes(piece_id: int) -> bytes:
            piece = self._processor.id_to_piece(piece_id)
            if self._processor.is_byte(piece_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARK, " ").encode()

        return [piece_to_bytes(piece_id) for piece_id in range(len(self._processor))]

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. The model prepends a space to the input."""
        return np.array(self._processor.encode(text), np.int32)

    def __reduce__(self):
        return PieceVocabulary, (self.model,)
