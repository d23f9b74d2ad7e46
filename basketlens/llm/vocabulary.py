"""Load pretrained BPE vocabularies in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

# Byte-level vocabularies map these bytes to the same code point, and the rest to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A word-level or byte-level BPE vocabulary. Tokens never cross word boundaries.

    A word-level vocabulary marks word ends, drops whitespace and decodes to space-separated
    tokens. A ``byte_level`` vocabulary preserves every byte and decodes to the original text.
    """

    definition: str
    byte_level: bool

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Read the vocabulary file on the driver; its contents are sent to the executors."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        decoder = config["decoder"] or {}
        word_level = (
            pre_tokenizer and not decoder and config["model"].get("end_of_word_suffix")
        )
        byte_level = (
            pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        if not (word_level or byte_level):
            raise ValueError(
                f"{path} is neither a word-level nor a byte-level BPE vocabulary"
            )
        return cls(definition, byte_level)

    @property
    def separator(self) -> bytes:
        """The separator inserted between tokens when decoding."""
        return b"" if self.byte_level else b" "

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the word cache: it is thread-local and would outlive the tokenizer.
        tokenizer.model._resize_cache(0)
        return tokenizer

    def pieces(self) -> pa.Table:
        """Return a table mapping each token ``id`` to its decoded bytes (``piece``)."""
        vocab = self.tokenizer().get_vocab(with_added_tokens=True)
        char_to_byte = _byte_alphabet() if self.byte_level else {}
        pieces = [
            b"".join(char_to_byte.get(c) or c.encode() for c in token)
            for token in vocab
        ]
        return pa.table({"id": pa.array(vocab.values(), pa.int32()), "piece": pieces})


def _byte_alphabet() -> dict[str, bytes]:
    non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    remapped = {chr(0x100 + i): bytes([byte]) for i, byte in enumerate(non_printable)}
    return remapped | {chr(byte): bytes([byte]) for byte in PRINTABLE_BYTES}
