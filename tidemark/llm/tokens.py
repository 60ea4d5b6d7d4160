"""Token ids of whole texts, made inside tasks from a vocabulary file that every executor can read."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Closes every document.
SEPARATOR = 1


def default_vocabulary() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The ids of a text and the separator; NULL counts as empty."""
    ids = encoding.encode_to_numpy(text, allowed_special="all") if text else ()
    return np.append(np.asarray(ids, "<u4"), np.uint32(SEPARATOR))


@lru_cache(maxsize=1)
def sentence_marks(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """For each id: whether it can end a sentence, and whether it can begin one."""
    encoding = load_encoding(vocabulary)
    tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    ends = np.array([t.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n") for t in tokens])
    begins = np.array([t[:1] in (b" ", b"\n", b"\t", b"\r") for t in tokens])
    begins[SEPARATOR] = True
    return ends, begins
