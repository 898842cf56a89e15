"""Count tokens per section of a document from one encoding of the whole text.

Encoding sections one by one gives other tokens at their edges than training
sees. Here the whole document is encoded once; each token covers a span of the
text, spans are joined to the sections they start in, and a token that crosses
a boundary belongs to the section that holds its first byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymood.llm.byte_tokens import byte_encoder
from skymood.llm.storage import tokenizer_file


def tokens_by_section(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens that start in each section, from the tokens' byte lengths in order
    and the sections' first bytes (ascending, the first 0)."""
    begins = np.cumsum(lengths) - lengths
    return np.bincount(np.searchsorted(starts, begins, side="right") - 1, minlength=len(starts))


def count_section_tokens(docs: DataFrame, tokenizer_dir: str | None = None, key: str = "doc_id",
                         text: str = "text", separator: str = "\n") -> DataFrame:
    """Tokens in every section of every document; a section ends with ``separator``.

    Returns one row per section: the key, ``section`` (from 0), ``start_char``,
    ``n_chars`` (code points, with the separator) and ``n_tokens``. The counts
    of a document add up to those of its whole text. A null or empty text is
    one empty section without tokens; repeated rows are counted each.
    """
    rank_file = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    frame = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    columns = ["section", "start_char", "n_chars", "n_tokens"]
    schema = T.StructType([T.StructField(key, frame.schema["key"].dataType)]
                          + [T.StructField(name, T.LongType()) for name in columns])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(rank_file)
        token_bytes = np.zeros(max(encoder.ranks.values()) + 1, np.int64)
        for token, rank in encoder.ranks.items():
            token_bytes[rank] = len(token)
        for batch in batches:
            keys, parts = [], [np.zeros((4, 0), np.int64)]
            for row, body in enumerate(batch.column(1).to_pylist()):
                sections = (body or "").split(separator)
                sections = [s + separator for s in sections[:-1]] + sections[-1:] * (sections[-1] != "" or len(sections) == 1)
                chars = np.array([len(s) for s in sections])
                sizes = np.array([len(s.encode()) for s in sections])
                ids = np.frombuffer(encoder.encode(body or ""), np.uint32)
                tokens = tokens_by_section(token_bytes[ids], np.cumsum(sizes) - sizes)
                parts.append(np.stack([np.arange(len(sections)), np.cumsum(chars) - chars, chars, tokens]))
                keys.append(np.full(len(sections), row))
            numbers = np.concatenate(parts, axis=1)
            rows = pa.array(np.concatenate(keys) if keys else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), *map(pa.array, numbers)],
                                             names=[key, *columns])

    return frame.mapInArrow(count, schema)
