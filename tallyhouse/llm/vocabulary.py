"""A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken

from tallyhouse.llm.arrays import binary_array, flat_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex for byte-level tokenizers. The repeated group does not affect matches; it
# prevents a stack overflow in the regex engine on very long runs of whitespace.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{512}(?=\s\s))*\s+(?!\S)|\s+"
)
# Vocabulary files store these bytes as is and map all others to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=256)
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by token id, plus the ids of the special tokens."""

    tokens: list[bytes]
    special: dict[str, int]

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load a local tokenizer file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

        Only plain byte-level BPE with token ids in merge order is supported.
        """
        path = path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        if (
            (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merged_ids != sorted(merged_ids):
            raise ValueError(f"The ids in {path} do not follow its merges")
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        tokens = {
            token_id: text.translate(_BYTE_OF_CHARACTER).encode("latin-1")
            for text, token_id in model["vocab"].items()
            if text not in special_tokens
        }
        tokens |= {token_id: text.encode() for text, token_id in special_tokens.items()}
        return cls(
            [tokens[token_id] for token_id in range(len(tokens))], special_tokens
        )

    def encoder(self, pattern: str) -> tiktoken.Encoding:
        """Build an encoder that applies the BPE merges within each match of ``pattern``."""
        special_ids = set(self.special.values())
        ranks = {
            token: rank
            for rank, token in enumerate(self.tokens)
            if rank not in special_ids
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _text_encoder(self) -> tiktoken.Encoding:
        return self.encoder(_SPLIT_PATTERN)

    @cached_property
    def _table(self) -> pa.Array:
        return pa.array(self.tokens, pa.binary())

    @cached_property
    def sizes(self) -> np.ndarray:
        """The byte length of each token."""
        return np.array([len(token) for token in self.tokens])

    def encode(self, text: str) -> np.ndarray:
        """Encode a whole text to token ids, mapping special token strings to their ids."""
        return self._text_encoder.encode_to_numpy(text, allowed_special="all").view(
            np.int32
        )

    def encode_plain(self, text: str) -> np.ndarray:
        """Like ``encode``, but treat special token strings as ordinary text."""
        return self._text_encoder.encode_to_numpy(text, disallowed_special=()).view(
            np.int32
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, byte_offsets = flat_bytes(self._table.take(ids))
        return binary_array(data, byte_offsets[offsets])

    def __reduce__(self):
        return Vocabulary, (self.tokens, self.special)
