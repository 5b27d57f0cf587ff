"""Word shape features for a sequence tagger, encoded as 64-bit values."""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.words import Texts, Words, mix64

# Each of these characters has its own class. All other punctuation shares one class.
MARKS = "@.-+(/:,_["


def _build_lookup_table(convert) -> np.ndarray:
    return np.array([convert(chr(code)) for code in range(256)])


def _char_shape(char: str) -> int:
    if not char.isascii() or char.islower():
        return ord("x")
    return ord("X" if char.isupper() else "d" if char.isdigit() else char)


_SHAPE = _build_lookup_table(_char_shape).astype(np.uint8)
_CLASS = _build_lookup_table(lambda shape: ("xXd" + MARKS).find(shape) + 1).astype(
    np.uint64
)
_CLASS_BIT = (
    _build_lookup_table(lambda shape: shape not in " \t\n\v\f\r") << _CLASS.astype(int)
).astype(np.uint16)


@dataclass(frozen=True)
class ShapedWords:
    """Tokenized words with their shape features and line boundaries.

    `features` has one column per word. Line i contains the words in `lines[i]:lines[i + 1]`.
    """

    words: Words
    features: np.ndarray
    lines: np.ndarray


def extract_word_shapes(texts: Texts) -> ShapedWords:
    """Extract four features per whitespace-delimited word. For "Dr." and "555-0100" they are:

    - the lowercased word: "dr." and "555-0100"
    - its shape, with runs of letters collapsed: "Xx." and "ddd-dddd"
    - the set of character classes it contains
    - the classes of its first and last characters, plus its digit count
    """
    word_mask = ~texts.is_space()
    words = texts.lower().words(word_mask)
    shapes = _SHAPE.take(texts.data)
    # Latin-1 uppercase letters are the two-byte UTF-8 sequences C3 80 to C3 9E.
    lead_offsets = np.flatnonzero(texts.data[:-1] == 0xC3)
    capitals = lead_offsets[texts.data[lead_offsets + 1] <= 0x9E]
    shapes[capitals] = shapes[capitals + 1] = ord("X")

    keep_mask = word_mask.copy()
    keep_mask[1:] &= (shapes[1:] != shapes[:-1]) | (shapes[1:] == ord("d"))
    keep_mask[words.starts] = True
    is_start = np.zeros(len(shapes), bool)
    is_start[words.starts] = True
    keep_indices = np.flatnonzero(keep_mask)
    bounds = np.append(np.flatnonzero(is_start[keep_indices]), len(keep_indices))
    collapsed = Texts(shapes[keep_indices], bounds)

    classes = np.bitwise_or.reduceat(
        _CLASS_BIT.take(collapsed.data), bounds[:-1]
    ).astype(np.uint64)
    digit_word_ids = (
        np.searchsorted(words.starts, np.flatnonzero(shapes == ord("d")), "right") - 1
    )
    n_digits = np.minimum(
        np.bincount(digit_word_ids, minlength=len(classes)), 31
    ).astype(np.uint64)
    edges = (
        _CLASS[shapes[words.starts]] << 9
        | _CLASS[shapes[words.ends - 1]] << 5
        | n_digits
    )
    shape_hashes = mix64(collapsed.hash(bounds[:-1], bounds[1:]))
    line_breaks = np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
    features = np.array(
        [words.hashes, shape_hashes, classes, edges | np.uint64(1 << 16)]
    )
    return ShapedWords(words, features, np.union1d(line_breaks, words.bounds))
