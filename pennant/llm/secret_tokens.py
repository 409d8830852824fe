"""Vectorised tokenisation and feature extraction for the secret tagger.

A token is a run of ASCII letters and digits, a run of non-ASCII characters, or one punctuation character.
A chain is a run of adjacent tokens that could form one credential, such as `key_live-4f9a`.
"""

import string
from typing import NamedTuple

import numpy as np

# Number of possible values per feature template.
TEMPLATE_SIZE = 1 << 16
N_TEMPLATES = 12

_SPACE, _PLAIN, _WIDE, _SIGN = range(4)
_LOWER, _UPPER, _DIGIT, _NOT_HEX = (1 << bit for bit in range(4))
_LENGTH_CLASS = np.searchsorted(
    [1, 2, 3, 4, 7, 11, 15, 19, 20, 23, 31, 36, 63], np.arange(65)
)
_TRANSITION_CLASS = np.searchsorted([0, 1, 2, 4, 7, 12, 20], np.arange(65))
_N_SHAPES = 4096


def _table(default: int, *entries: tuple[str, int]) -> np.ndarray:
    """Build a lookup table indexed by byte value. Later entries override earlier ones."""
    table = np.full(256, default, np.uint8)
    for characters, value in entries:
        table[list(characters.encode())] = value
    return table


_BYTE_CLASS = _table(
    _WIDE,
    ("".join(map(chr, range(128))), _SPACE),
    (string.punctuation, _SIGN),
    (string.ascii_letters + string.digits, _PLAIN),
)
_BYTE_FLAGS = _table(
    0,
    (string.ascii_lowercase, _LOWER | _NOT_HEX),
    (string.ascii_uppercase, _UPPER | _NOT_HEX),
    ("abcdef", _LOWER),
    ("ABCDEF", _UPPER),
    (string.digits, _DIGIT),
)
_IS_CHAIN_BYTE = _table(0, (string.ascii_letters + string.digits + "+/_.-", 1)).astype(
    bool
)
_IS_ASSIGNMENT_BYTE = _table(0, ("=:", 1))


class Tokens(NamedTuple):
    """Each token's byte offsets, each text's token offsets (`bounds`), and a (templates, tokens) feature matrix."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    features: np.ndarray


def tokenise(content: np.ndarray, text_offsets: np.ndarray) -> Tokens:
    """Tokenise a buffer of concatenated UTF-8 texts. Features never cross text boundaries."""
    byte_classes = _BYTE_CLASS.take(content)
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] != byte_classes[:-1]) | (
        byte_classes[1:] == _SIGN
    )
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & (byte_classes != _SPACE))
    ends = np.flatnonzero(is_boundary[1:] & (byte_classes != _SPACE)) + 1
    bounds = np.searchsorted(starts, text_offsets)
    features = np.empty((N_TEMPLATES, len(starts)), np.int32)
    if len(starts):
        for template_index, values in enumerate(
            _extract_features(content, starts, ends, bounds)
        ):
            np.add(values, template_index * TEMPLATE_SIZE, out=features[template_index])
    return Tokens(starts, ends, bounds, features)


def _extract_features(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> list[np.ndarray]:
    bounds = np.unique(bounds)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[bounds[:-1]] = 0
        return shifted

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[bounds[1:] - 1] = 0
        return shifted

    first_bytes = content[starts]
    lengths = ends - starts
    byte_flags = _BYTE_FLAGS.take(content)
    char_classes = byte_flags & (_LOWER | _UPPER | _DIGIT)
    transition_offsets = (
        np.flatnonzero(
            (char_classes[1:] != char_classes[:-1])
            & (char_classes[1:] > 0)
            & (char_classes[:-1] > 0)
        )
        + 1
    )
    transition_tokens = np.searchsorted(starts, transition_offsets, "right") - 1
    n_transitions = np.bincount(
        transition_tokens[starts[transition_tokens] != transition_offsets],
        minlength=len(starts),
    )
    token_flags = np.bitwise_or.reduceat(byte_flags, starts)
    is_adjacent = lag(ends + 1) == starts + 1
    shape = (
        2
        * np.where(
            token_flags > 0,
            _token_shape(token_flags, lengths, n_transitions),
            np.minimum(first_bytes, 127),
        )
        + is_adjacent
    )

    continues_chain = (
        is_adjacent & _IS_CHAIN_BYTE[first_bytes] & lag(_IS_CHAIN_BYTE[first_bytes])
    )
    chain_starts = np.flatnonzero(~continues_chain)
    chain_ids = np.cumsum(~continues_chain) - 1
    chain_totals = (
        np.add.reduceat(values, chain_starts) for values in (lengths, n_transitions)
    )
    chain_shape = (
        2
        * _token_shape(
            np.bitwise_or.reduceat(token_flags, chain_starts), *chain_totals
        )[chain_ids]
        + continues_chain
    )

    suffix_hash = _suffix_hashes(content, ends, lengths)
    previous_hashes = [lag(suffix_hash)]
    previous_hashes += [lag(previous_hashes[0]), lag(lag(previous_hashes[0]))]
    coarse_shape = (token_flags & 7) + 8 * is_adjacent + 16 * continues_chain
    file_kind = np.repeat(
        _file_kinds(first_bytes, token_flags, bounds), np.diff(bounds)
    )
    return [
        shape,
        lag(shape),
        lead(shape),
        chain_shape,
        (lag(coarse_shape) * 32 + coarse_shape) * 32 + lead(coarse_shape),
        suffix_hash,
        *previous_hashes,
        lead(suffix_hash),
        np.where(
            continues_chain | lead(continues_chain),
            suffix_hash[chain_starts][chain_ids],
            0,
        ),
        file_kind * _N_SHAPES + chain_shape,
    ]


def _token_shape(
    flags: np.ndarray, lengths: np.ndarray, n_transitions: np.ndarray
) -> np.ndarray:
    """Encode a token's or chain's character classes, length and number of class transitions as one integer."""
    length_class = _LENGTH_CLASS.take(lengths, mode="clip")
    transition_class = _TRANSITION_CLASS.take(n_transitions, mode="clip")
    return flags.astype(np.int32) * 128 + length_class * 8 + transition_class


def _suffix_hashes(
    content: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each token's last five bytes case-insensitively, so that `dbPassword` matches `password`."""
    padded = np.concatenate([np.zeros(8, np.uint8), content | 0x20])
    last_eight_bytes = np.ndarray(len(content) + 1, "<u8", padded, strides=1)[ends]
    suffix = last_eight_bytes >> (8 * (8 - np.minimum(lengths, 5))).astype(np.uint64)
    return (suffix * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int32)


def _file_kinds(
    first_bytes: np.ndarray, token_flags: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Bucket each text by its fractions of assignment tokens and tokens with digits, which indicate config or code."""
    masks = (_IS_ASSIGNMENT_BYTE[first_bytes], token_flags & _DIGIT > 0)
    fractions = (
        np.add.reduceat(mask, bounds[:-1], dtype=np.int32) / np.diff(bounds)
        for mask in masks
    )
    assignment_bucket, digit_bucket = (
        np.searchsorted([0.02, 0.1], fraction) for fraction in fractions
    )
    return 3 * assignment_bucket + digit_bucket
