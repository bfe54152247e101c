"""Vectorized tokenization of text batches into single-script words."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskstream.llm.arrays import flatten_binary, lengths_to_offsets

# Unicode blocks of the major scripts. Letters in any other block share one fallback script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

N_SCRIPTS = len(SCRIPT_RANGES) + 1

_NO_LETTER, _MARK = -1, -2


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, in order, and their vocabulary."""

    text: np.ndarray  # per word: index of its source text
    start: np.ndarray  # per word: its half-open code point range in that text
    end: np.ndarray
    script: np.ndarray  # per word: script id
    spelling: np.ndarray  # per word: vocabulary index
    letters: np.ndarray  # concatenated lowercase code points of all vocabulary entries
    letter_offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split UTF-8 texts into runs of same-script letters, including their combining marks."""
    decoded = [(raw or b"").decode(errors="replace") for raw in texts.to_pylist()]
    code_points = np.frombuffer(
        "\n".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    script_ids, lowercase = _lookup_code_points(code_points)
    if (is_mark := script_ids == _MARK).any():
        script_ids = script_ids[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(script_ids))))
        ]

    run_offsets = np.concatenate(
        [[0], np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1]
    )
    is_word = script_ids[run_offsets[:-1]] != _NO_LETTER
    buffers = [None, pa.py_buffer(4 * run_offsets), pa.py_buffer(lowercase)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(is_word), buffers)
    encoded_words = runs.filter(pa.array(is_word)).dictionary_encode()
    letter_bytes, byte_offsets = flatten_binary(encoded_words.dictionary)

    start = run_offsets[:-1][is_word]
    end = run_offsets[1:][is_word]
    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in decoded])) + 1
    text_indices = np.searchsorted(text_starts, start, side="right") - 1
    return TokenizedTexts(
        text=text_indices,
        start=start - text_starts[text_indices],
        end=end - text_starts[text_indices],
        script=script_ids[start],
        spelling=encoded_words.indices.to_numpy(),
        letters=letter_bytes.view(np.uint32),
        letter_offsets=byte_offsets // 4,
    )


def _lookup_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each code point's script id and lowercase form, computed once per distinct value."""
    distinct_points = np.flatnonzero(np.bincount(code_points)).tolist()
    script_lookup = np.empty(distinct_points[-1] + 1, np.int8)
    lowercase_lookup = np.empty(distinct_points[-1] + 1, np.uint32)
    script_lookup[distinct_points] = [
        _get_script_id(point) for point in distinct_points
    ]
    lowercase_lookup[distinct_points] = [
        ord(chr(point).lower()[0]) for point in distinct_points
    ]
    return script_lookup[code_points], lowercase_lookup[code_points]


def _get_script_id(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))[0]
    if category != "L":
        return _MARK if category == "M" else _NO_LETTER
    for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
        if any(low <= code_point <= high for low, high in ranges):
            return script_id
    return N_SCRIPTS - 1
