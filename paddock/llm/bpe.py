"""Byte-level BPE encoding and decoding of whole texts with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.batches import add_columns

#: The pattern that the rank files were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No match of SPLIT holds a blank after another character, or a letter and a digit.
_SAFE = re.compile(r"(?<=[A-Za-z0-9.,;:!?])(?=[ \n])|(?<=[A-Za-z])(?=[0-9])")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


#: White space runs too long for SPLIT, which looks at each of their places again.
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=4)
def encoding_of(rank_file: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("local", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = 20_000) -> Iterator[str]:
    """Cut a long text where the split pattern starts a new match anyway.

    Encoding the pieces one by one gives the ids of the whole text.  A stretch
    without a safe boundary stays in one piece, however long it is.
    """
    start = 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encoder(rank_file: bytes):
    """A function from text to its ids, as a little-endian unsigned 32-bit array."""
    encoding, unsplit = encoding_of(rank_file), encoding_of(rank_file, "(?s:.+)")

    def encode(text: str | None) -> np.ndarray:
        text, done, parts = text or "", 0, []
        for blanks in _BLANKS.finditer(text) if len(text) >= 10_000 else ():
            # The pattern takes all of a run at the end of the text, and all but its last character elsewhere.
            end = blanks.end() - (blanks.end() < len(text))
            parts += [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in safe_pieces(text[done:blanks.start()])]
            parts.append(unsplit.encode_to_numpy(text[blanks.start():end], disallowed_special=()))
            done = end
        parts += [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in safe_pieces(text[done:])]
        return np.concatenate(parts).astype("<u4", copy=False)

    return encode


def encode(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    Whole texts are encoded, without special tokens: their strings are ordinary
    text.  NULL and empty texts have no tokens.  Repeated rows are encoded each.
    Input columns named like the two added ones are replaced.
    """
    with open(rank_path, "rb") as file:
        ranks = file.read()

    def start():
        to_ids = encoder(ranks)

        def row(value):
            ids = to_ids(value)
            return ids.tobytes(), len(ids)
        return row

    return add_columns(docs, [text], "token_ids binary, n_tokens bigint", start)


def decode(tokens: DataFrame, rank_path: str, token_ids: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``: the raw bytes of its packed ids, valid UTF-8 or not.

    NULL ids decode to no bytes.
    """
    with open(rank_path, "rb") as file:
        ranks = file.read()

    def start():
        encoding = encoding_of(ranks)
        return lambda packed: (encoding.decode_bytes(np.frombuffer(packed or b"", "<u4").tolist()),)

    return add_columns(tokens, [token_ids], "decoded binary", start)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    ids = encode(docs, default_ranks()).select("doc_id", "n_tokens", "token_ids")
    return decode(ids, default_ranks()).select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
