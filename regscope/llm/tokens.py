"""Token ids of a byte-level BPE vocabulary, inside Spark tasks."""

from __future__ import annotations

import base64
import os

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
_loaded: dict[int, tiktoken.Encoding] = {}


def share_vocabulary(spark: SparkSession, ranks_path: str | None = None) -> Broadcast:
    """The rank file (under 1 MB) for all tasks; by default the one in the folder TOKENIZER_DIR names."""
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content, built once per process."""
    key = hash(vocabulary)
    if key not in _loaded:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        _loaded[key] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _loaded[key]
