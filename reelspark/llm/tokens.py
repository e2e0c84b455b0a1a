"""Token ids of texts under the 50k byte-level vocabulary, for use inside Spark tasks."""

from __future__ import annotations

import base64
import os

#: How the vocabulary cuts a text before it joins bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def encoding(folder: str):
    """The encoder of ``<folder>/byte_bpe_50k.tiktoken``, built once per worker process.

    The file lists the vocabulary of ``byte_bpe_50k.json`` as ranks; this encoder gives the
    same ids about five times as fast. It is kept in the encoder library's own registry.
    """
    import tiktoken

    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    known = tiktoken.registry.ENCODINGS
    if path not in known:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        known[path] = tiktoken.Encoding("byte_bpe_50k", pat_str=PIECES, mergeable_ranks=ranks,
                                        special_tokens={END_OF_TEXT: len(ranks)})
    return known[path]


def token_ids(folder: str, text: str | None) -> list[int]:
    """The ids of one text, without added tokens; none for a null text."""
    if not text:
        return []
    try:
        return encoding(folder).encode(text, allowed_special={END_OF_TEXT})
    except ValueError:  # the fast encoder gives up on very long runs of white space
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
