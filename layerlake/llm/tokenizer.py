"""Token ids and token counts from a public byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization regex that these vocabularies were trained with.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokenizer:
    """BPE tokenizer that reads a rank file once and broadcasts it to the executors.

    `path` defaults to the multilingual vocabulary in the `TOKENIZER_DIR` directory. Null text
    has no tokens, and special-token strings are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike | None = None):
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.end_of_text = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)

    def ids(self, text: Column) -> Column:
        """Return the token ids of a text, with `end_of_text` appended unless the text has no tokens."""
        eot_id = self.end_of_text
        return self._encoded(
            text,
            lambda ids: np.append(ids, eot_id) if len(ids) else [],
            pa.list_(pa.int32()),
        )

    def count(self, text: Column) -> Column:
        """Count the tokens that `ids` would return, without transferring them to the JVM."""
        return self._encoded(text, lambda ids: len(ids) + bool(len(ids)), pa.int64())

    def _encoded(
        self,
        text: Column,
        postprocess: Callable[[np.ndarray], object],
        return_type: pa.DataType,
    ) -> Column:
        ranks = self._ranks

        @arrow_udf(from_arrow_type(return_type))
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = tiktoken.Encoding(
                "corpus",
                pat_str=PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks.value,
                special_tokens={},
            )
            for batch in batches:
                yield pa.array(
                    [
                        postprocess(_token_ids(encoding, value.as_py() or ""))
                        for value in batch
                    ],
                    return_type,
                )

        return encode(make_valid_utf8(text))


def _token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.concatenate(
        [
            encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in _split_for_encoding(text)
        ]
    )


def _split_for_encoding(text: str, max_chars: int = 1 << 15) -> Iterator[str]:
    """Split text before spaces, which are already pre-token boundaries, or inside a run too long for the encoder."""
    start = 0
    while len(text) - start > max_chars:
        chunk = text[start : start + max_chars]
        length = len(chunk[: max(chunk.rfind(" "), 0)].rstrip()) or max_chars
        yield chunk[:length]
        start += length
    yield text[start:]
