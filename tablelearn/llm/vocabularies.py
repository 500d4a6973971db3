"""Tokenizers read from files: fast encoding of whole texts, and the bytes behind each id."""

from __future__ import annotations

import json
from functools import cache

import tiktoken
from sentencepiece import SentencePieceProcessor

# How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(definition: str) -> dict[bytes, int]:
    """Bytes and id of every ordinary token in the JSON file of a byte-level tokenizer."""
    letters = byte_letters()
    parts = json.loads(definition)
    special = {token["content"] for token in parts["added_tokens"]}
    return {bytes(letters[c] for c in token): number for token, number in parts["model"]["vocab"].items() if token not in special}


@cache
def byte_level_encoder(definition: str) -> tiktoken.Encoding:
    """An encoder that gives the ids of a byte-level tokenizer's JSON file.

    Raises ``ValueError`` unless the file cuts texts by the byte-level rule
    alone and numbers its tokens in the order of its merges.
    """
    parts = json.loads(definition)
    cut, model = parts["pre_tokenizer"] or {}, parts["model"]
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    merged = [model["vocab"]["".join(pair)] for pair in pairs]
    if parts["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or merged != sorted(merged):
        raise ValueError("not a plain byte-level tokenizer")
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=byte_level_tokens(definition),
                             special_tokens={token["content"]: token["id"] for token in parts["added_tokens"]})


@cache
def piece_encoder(model: bytes) -> SentencePieceProcessor:
    """The encoder of a sentence-piece model file."""
    return SentencePieceProcessor(model_proto=model)


def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of every id of a sentence-piece model, with a space for its space mark."""
    encoder = piece_encoder(model)
    return [bytes([int(encoder.id_to_piece(i)[3:-1], 16)]) if encoder.is_byte(i) else encoder.id_to_piece(i).replace("▁", " ").encode()
            for i in range(encoder.get_piece_size())]
