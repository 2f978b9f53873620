"""Published tokenizers inside Spark tasks.

The driver reads a vocabulary file once and sends its bytes, a few megabytes,
to every executor, so only the driver needs the folder.
"""

from __future__ import annotations

import base64
import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from .tokens import PATTERN


def sent_vocabulary(spark: SparkSession, file: str, folder: str | None = None) -> Broadcast:
    """The bytes of ``file`` in ``folder``, by default that in the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as found:
        return spark.sparkContext.broadcast(found.read())


def read_ranks(ranks: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the lines of a rank file."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}


def byte_encoding(ranks: dict[bytes, int], marks: dict[str, int] | None = None):
    """A byte-level BPE encoding; ``marks`` are strings that stand for one id each."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=marks or {})
