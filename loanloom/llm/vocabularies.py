"""Readers for public tokenizer files. The files are only opened on the driver."""

import base64
import json
import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"


def read_pieces(path: str | Path | None = None) -> list[bytes]:
    """Read the tokens from a tiktoken rank file, by default ``MULTILINGUAL_PIECES`` in ``$TOKENIZER_DIR``."""
    lines = _resolve_path(path, MULTILINGUAL_PIECES).read_bytes().splitlines()
    return [base64.b64decode(line.split()[0]) for line in lines if line]


def read_byte_bpe(path: str | Path | None = None) -> str:
    """Read the JSON definition of a byte-level BPE tokenizer, by default ``BYTE_BPE`` in ``$TOKENIZER_DIR``.

    Truncation and padding are disabled. Raises ``ValueError`` if the tokenizer does anything beyond matching added
    tokens, splitting text into words and merging bytes, because words could then not be encoded independently.
    """
    tokenizer = json.loads(_resolve_path(path, BYTE_BPE).read_text("utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    is_byte_bpe = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_bpe or any(unsupported_options):
        raise ValueError(f"{path or BYTE_BPE} is not a plain byte-level BPE tokenizer")
    return json.dumps(tokenizer | {"truncation": None, "padding": None})


def _resolve_path(path: str | Path | None, default_name: str) -> Path:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name the file, or set TOKENIZER_DIR to the folder that holds {default_name}"
        )
    return (
        Path(os.environ["TOKENIZER_DIR"], default_name) if path is None else Path(path)
    )
