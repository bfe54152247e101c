"""A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

# Characters with the Unicode White_Space property, for use inside a regex character class.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Splits text only where the byte-level pre-tokenizer also does, regardless of the Unicode versions
# Java and the tokenizer support: before whitespace, and between leading letters and an ASCII
# non-letter. Under (?U), Java's \s is White_Space, and is much faster than an explicit list.
WORD_PATTERN = r"(?U) ?\p{L}++(?![^\x00-\x7f])|\s*+\S++|\s++"

# Matches up to 512 characters, then extends to the start of the next whitespace run. That is always
# a word boundary, so splitting a text into passages does not change its words.
PASSAGE_PATTERN = r"(?sU).{1,512}+\s*+\S*+"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, validated so per-word and whole-text encoding give the same ids."""

    definition: str

    def __post_init__(self):
        spec = json.loads(self.definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        model = spec["model"]
        if not (
            model["type"] == "BPE"
            and not model.get("dropout")
            and spec["normalizer"] is None
            and pre_tokenizer.get("type")
            == (spec["decoder"] or {}).get("type")
            == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError("only plain byte-level BPE can be encoded word by word")
        for token in spec["added_tokens"]:
            within_word = re.fullmatch(
                rf"[!-@\[-`{{-~][^{_WHITESPACE_CHARS}]*", token["content"]
            )
            if (
                not within_word
                or token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
            ):
                raise ValueError(
                    f"the added token {token['content']!r} may reach across words"
                )

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from a local folder, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def pieces(self) -> dict[int, bytes]:
        """Return a mapping from token id to token bytes."""
        spec = json.loads(self.definition)
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        alphabet = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            values = [alphabet.get(char) for char in token]
            return token.encode() if None in values else bytes(values)

        return {token_id: to_bytes(token) for token_id, token in id_to_token.items()}


def _byte_alphabet() -> dict[str, int]:
    """Map BPE characters to bytes. Visible bytes represent themselves; the rest start at U+0100."""
    printable = {chr(byte): byte for byte in range(33, 256) if chr(byte).isprintable()}
    non_printable = (byte for byte in range(256) if chr(byte) not in printable)
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
