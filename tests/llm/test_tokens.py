"""Tokens: exact agreement with the public libraries, and lossless packing."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import sentencepiece

from pyspark.sql import functions as F

from skymood.llm.packing import difference, fill_windows, pack_documents
from skymood.llm.sentence_pieces import PieceCodec, encode_and_decode
from skymood.llm.byte_tokens import byte_encoder
from skymood.llm.storage import tokenizer_file
from skymood.llm.token_counts import count_section_tokens

PARTS = [" ", "  ", "    ", "\n", "\t", "a", "b", "é", "日", "'s", "ll", "1", "23", "!", "\x1c", "\U0001F600", "\r\n",
         "The", "</s>", "<|endoftext|>", "́", "▁", "the", "tion", "\0"]


def odd_texts(count):
    rng = random.Random(5)
    return ["", " ", " " * 100, "a" * 3000] + ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(count)]


def test_pieces_equal_the_library():
    path = tokenizer_file("piece_bpe_32k.model")
    codec, library = PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in odd_texts(3000):
        ids = memoryview(codec.encode(text)).cast("i").tolist()
        assert ids == library.encode(text) + [library.eos_id()]
        assert codec.decode(ids) == library.decode(ids)


def test_byte_ids_equal_the_library(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    encoder = byte_encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    for text in odd_texts(3000):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_round_trip_of_a_table(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (2, "a b\nc"), (None, "x")], "doc_id long, text string")
    got = encode_and_decode(rows, tokenizer_file("piece_bpe_32k.model")).collect()
    assert [r.decoded for r in got] == ["", "", "a b\nc", "x"] and got[0].ids == [2]
    assert encode_and_decode(rows.limit(0), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_differencing_is_near_equal_and_complete():
    sizes = [random.Random(i).randint(1, 500) for i in range(200)]
    lots = difference(sizes, 8)
    sums = [sum(sizes[i] for i in lot) for lot in lots]
    assert sorted(i for lot in lots for i in lot) == list(range(200)) and max(sums) - min(sums) < 50
    windows = fill_windows(sizes, 2048)
    assert sorted(i for lot in windows for i in lot) == list(range(200))
    assert all(sum(sizes[i] for i in lot) <= 2048 for lot in windows) and len(windows) <= 1.05 * sum(sizes) / 2048 + 1
    assert len(fill_windows([600] * 7, 1000)) == 7 and fill_windows([], 700) == []  # two never fit, so the number rises


def test_packing_places_every_token_once(spark):
    rng = random.Random(6)
    texts = [None, "", *(" ".join(rng.choices(["ka", "lore", "mi"], k=rng.choice([1, 50, 5000]))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("start", F.lit("other")).withColumn("key", F.lit(0))
    encoder = byte_encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = {i: np.array([*encoder.encode(t or ""), 1], "<u4") for i, t in enumerate(texts)}
    pieces = pack_documents(docs).collect()
    windows, covered = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
        covered.setdefault(p.doc_id, []).append((p.start, p.length))
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()) and p.doc_tokens == len(ids[p.doc_id])
    for i, spans in covered.items():
        assert sum(n for _, n in spans) == len(ids[i])
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(spans), sorted(spans)[1:]))
        assert len(spans) == -(-len(ids[i]) // 2048)  # only documents longer than a window are cut
    assert len(covered) == len(texts) and max(windows.values()) <= 2048
    assert pack_documents(docs.limit(0)).count() == 0


def test_section_counts_add_up(spark):
    texts = [None, "", "\n", "one line", "a\n\nb c d\n", "é\U0001F600\nx"]
    encoder = byte_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    got = count_section_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, text in enumerate(texts):
        own = [r for r in got if r.doc_id == i]
        assert sum(r.n_tokens for r in own) == len(encoder.encode(text or ""))
        assert sum(r.n_chars for r in own) == len(text or "") and own


def test_section_counts_equal_a_walk_over_the_tokens(spark):
    texts = [t.replace("\t", "\n\n") for t in odd_texts(200)] + ["\n" * 50, "word\n\n\n  word\r\n\r\n" * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"key": F.lit(1), "n_tokens": F.lit("other")})
    encoder = byte_encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    token = {rank: data for data, rank in encoder.ranks.items()}
    want = {}
    for i, text in enumerate(texts):
        data, at = text.encode(), 0
        line = [0, *np.cumsum(np.frombuffer(data, np.uint8) == 10).tolist()]  # line ends before each byte
        for rank in np.frombuffer(encoder.encode(text), np.uint32).tolist():
            want[i, line[at]] = want.get((i, line[at]), 0) + 1
            at += len(token[rank])
    rows = count_section_tokens(docs).collect()
    assert {(r.doc_id, r.section): r.n_tokens for r in rows if r.n_tokens} == want
    assert all(texts[r.doc_id][r.start_char:r.start_char + r.n_chars].count("\n") <= 1 for r in rows)
    assert count_section_tokens(docs.limit(0)).count() == 0
