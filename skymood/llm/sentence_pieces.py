"""Encode and decode texts with a merge-type (byte-pair) sentence-piece vocabulary.

Merging the best pair again and again takes many passes over a text. But every
prefix of a word has one encoding, and so one last token. A table of these last
tokens is filled from left to right: an automaton lists the tokens that end at
a position, and the right one is that which may stand beside the last token of
the prefix before it. The ids are then read off the table backwards.

Words repeat, so the ids of short ones are remembered within a Python worker.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymood.llm.remembered import Remembered

GAP = "▁"  # stands for a space inside pieces
LONGEST_REMEMBERED = 48

codecs.register_error("each-byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceCodec:
    """Encoder and decoder for the vocabulary in ``model_file``."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = model.id_to_piece(list(range(size)))
        special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        self.end_id = model.eos_id()
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.ids = {name: i for i, name in enumerate(names) if not special[i] and not model.is_byte(i)}
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        self.names = names
        if any(GAP in name.lstrip(GAP) for name in self.ids):
            raise ValueError("this vocabulary has pieces that reach over a space")
        # Pieces as bytes, for decoding. Control pieces have no text.
        self._bytes = [b"" if model.is_control(i) else " ⁇ ".encode() if special[i] else
                       bytes([int(names[i][3:5], 16)]) if model.is_byte(i) else names[i].replace(GAP, " ").encode()
                       for i in range(size)]
        line_end = "" if any("\n" in name for name in self.ids) else "\n"
        self._segments = re.compile(f"{GAP}+[^{GAP}{line_end}]*|[^{GAP}{line_end}]+" + "|\n+" * bool(line_end))
        self._automaton = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self._automaton.add_word(name, (i, len(name)))
        self._automaton.make_automaton()
        self._compatible = Remembered(self._stay_apart, 1_000_000)
        self._remembered = Remembered(self._segment_ids, 300_000)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging: best score first, then leftmost."""
        parts: list[str | None] = list(text)
        after = [*range(1, len(parts)), -1]
        before = [-1, *range(len(parts) - 1)]
        heap: list[tuple] = []

        def propose(left: int) -> None:
            right = after[left] if left >= 0 else -1
            if right >= 0 and (joined := parts[left] + parts[right]) in self.scores:
                heapq.heappush(heap, (-self.scores[joined], left, right, joined))

        for i in range(len(parts)):
            propose(i)
        while heap:
            _, left, right, joined = heapq.heappop(heap)
            if parts[left] is None or parts[right] is None or after[left] != right or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            propose(before[left])
            propose(left)
        return [part for part in parts if part is not None]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens side by side are what merging makes of their text.

        A first token of -1 (the start, or a character without a piece) joins
        nothing.
        """
        first, second = pair
        names = [self.names[i] for i in pair if i >= 0]
        return self.merge("".join(names)) == names

    def _segment_ids(self, segment: str) -> bytes:
        if segment.startswith(GAP * 2):
            # Pieces of gaps share one score, so their merges depend on the position.
            out = []
            for name in self.merge(segment):
                out.extend([self.ids[name]] if name in self.ids else self._spelled(name))
            return array("i", out).tobytes()
        compatible = self._compatible
        last = [-1] * (len(segment) + 1)  # last token of the prefix that ends here
        size = [1] * (len(segment) + 1)
        done = -1
        for end, (token, length) in self._automaton.iter(segment):
            if end != done and compatible[last[end + 1 - length], token]:
                last[end + 1], size[end + 1] = token, length
                done = end
        out, at = [], len(segment)
        while at:
            if last[at] >= 0:
                out.append(last[at])
            else:
                out.extend(reversed(self._spelled(segment[at - 1])))
            at -= size[at]
        out.reverse()
        return array("i", out).tobytes()

    def _spelled(self, character: str) -> list[int]:
        """Byte pieces of a character that has no piece of its own."""
        return [self.byte_ids[byte] for byte in character.encode()]

    def encode(self, text: str) -> bytes:
        """Ids of the whole text with an end id, as 32-bit integers."""
        found = self._segments.findall(GAP + text.replace(" ", GAP)) if text else []
        remembered, fresh = self._remembered, self._segment_ids
        parts = [remembered[s] if len(s) <= LONGEST_REMEMBERED else fresh(s) for s in found]
        parts.append(array("i", [self.end_id]).tobytes())
        return b"".join(parts)

    def decode(self, ids) -> str:
        """The text of ids; bytes that are no valid UTF-8 give one replacement character each."""
        text = b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "each-byte")
        first = next((i for i in ids if self._bytes[i]), None)
        return text[1:] if first is not None and self.names[first].startswith(GAP) else text


@functools.lru_cache(maxsize=1)
def piece_codec(model_file: str) -> PieceCodec:
    """One codec per Python worker, kept between tasks."""
    return PieceCodec(model_file)


def encode_and_decode(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every whole text, ending with the end id, and the text decoded from them.

    Returns the key, ``ids`` (array of int) and ``decoded``. A null or empty
    text has only the end id and decodes to an empty text. Repeated rows are
    encoded each and other columns are ignored.
    """
    frame = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([T.StructField(key, frame.schema["key"].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                encoded = [codec.encode(body or "") for body in batch.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                decoded = [codec.decode(memoryview(ids).cast("i")) for ids in encoded]
                yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(decoded, pa.string())],
                                                 names=[key, "ids", "decoded"])

    return frame.mapInArrow(convert, schema)
