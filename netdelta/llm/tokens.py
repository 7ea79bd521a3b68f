"""Fast token ids of whole texts under a byte-level vocabulary file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER_SPACE = r" ([\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]|\z)"
_BYTES_AT_ONCE = 1 << 22


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a ``tokenizers`` JSON file; token ids grow in merge order."""
    alphabet = _byte_alphabet()
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): i
             for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def token_widths(path: str) -> np.ndarray:
    """Bytes of each token."""
    model = encoding(path)
    return np.array([len(model.decode_single_token_bytes(i)) for i in range(model.n_vocab)])


def word_ids(words: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the words, each after a space, and where each word's ids end."""
    ids = encoding(path).encode_to_numpy(" " + " ".join(words.to_pylist()), disallowed_special=())
    ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
    return ids, np.searchsorted(np.cumsum(token_widths(path)[ids]), ends) + 1


def stretches(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Starts and ends of runs of texts with about ``size`` bytes each, one text at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // size
    return pairwise([*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(texts)])


def encode_texts(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The ids of each text (none for null), equal to those of the ``tokenizers`` library.

    A token never spans a space that a visible character follows, so texts are
    encoded word by word, and each distinct word of a stretch of texts only once.  A
    text where a space is last or precedes another space character is encoded whole, and so is one
    that holds a special token's string, which becomes that token.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    for start, end in stretches(texts, _BYTES_AT_ONCE):
        yield from _encode_stretch(texts.slice(start, end - start), path)


def _encode_stretch(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    whole = pc.match_substring_regex(texts, OTHER_SPACE)
    for token in encoding(path).special_tokens_set:
        whole = pc.or_(whole, pc.match_substring(texts, token))
    words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
    at_first = np.zeros(bounds[-1], bool)
    at_first[bounds[:-1]] = True
    words = words.flatten()
    first = pc.if_else(whole, texts, words.filter(pa.array(at_first))).to_pylist()
    later = words.filter(pa.array(~at_first)).dictionary_encode()

    plain = [encoding(path).encode_to_numpy(t, allowed_special="all") for t in first]
    ids, ends = word_ids(later.dictionary, path) if len(later) else (np.zeros(0, np.uint32), [])
    pool = np.concatenate([ids, *plain])
    ends = np.concatenate([[0], ends, len(ids) + np.cumsum([len(p) for p in plain])]).astype(np.int64)
    part = np.empty(len(at_first), np.int32)
    part[~at_first] = later.indices.to_numpy()
    part[at_first] = len(later.dictionary) + np.arange(len(first))
    length = np.diff(ends)[part].astype(np.int32)
    to = np.cumsum(length, dtype=np.int64)
    found = pool[np.arange(to[-1], dtype=np.int32) + np.repeat((ends[part] - (to - length)).astype(np.int32), length)]
    yield from np.split(found, to[bounds[1:-1] - 1])
