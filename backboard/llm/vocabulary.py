"""Byte-level BPE vocabularies, loaded from tokenizer JSON or tiktoken rank files."""

import base64
import json
import os
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

from tokenizers import Tokenizer, models, pre_tokenizers

# Vocabularies encode these bytes as their Latin-1 characters, and all others as U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}


@dataclass(frozen=True)
class Vocabulary:
    """A definition for the ``tokenizers`` library. It is serialized with the job, so executors need no file."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``.json`` tokenizer or a ``.tiktoken`` rank file from ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix == ".tiktoken":
            entries = map(bytes.split, path.read_bytes().splitlines())
            return cls.from_ranks(
                {base64.b64decode(token): int(rank) for token, rank in entries}
            )
        return cls.from_json(path.read_text(encoding="utf-8"))

    @classmethod
    def from_json(cls, definition: str) -> "Vocabulary":
        """Load a tokenizer definition, which must use the default byte-level regex and leave the text unchanged."""
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        uses_default_split = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        changes_text = (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or config["model"].get("dropout")
        )
        if (
            changes_text
            or not uses_default_split
            or not all(token["special"] for token in config.get("added_tokens", ()))
        ):
            raise ValueError(
                "Expected a plain byte-level BPE tokenizer, without normalizer or prefix space."
            )
        return cls(definition)

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a BPE tokenizer that always merges the adjacent pair whose concatenation has the lowest rank."""
        merges = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        model = models.BPE(
            {bytes_to_token(token): rank for token, rank in ranks.items()},
            [
                (bytes_to_token(pair[0]), bytes_to_token(pair[1]))
                for pair in merges
                if len(pair) == 2
            ],
            ignore_merges=True,
        )
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())


def token_to_bytes(token: str) -> bytes:
    """Decode a vocabulary token to its raw bytes."""
    return token.translate(CHARACTER_TO_BYTE).encode("latin-1")


def bytes_to_token(token_bytes: bytes) -> str:
    """Encode raw bytes as a vocabulary token."""
    return token_bytes.decode("latin-1").translate(BYTE_TO_CHARACTER)


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge a token's bytes until two parts remain. This is the only pair that can produce the token in any text."""
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        merged_pairs = (left + right for left, right in pairwise(parts))
        candidates = [
            (ranks[merged], index, merged)
            for index, merged in enumerate(merged_pairs)
            if merged in ranks
        ]
        if not candidates:
            break
        _, index, merged = min(candidates)
        parts[index : index + 2] = [merged]
    return parts
