import os
import random

import pyspark.sql.functions as F
import sentencepiece
import tokenizers

from livebeat.llm import packing, piece_codec, token_counts
from livebeat.llm.common import vocabulary_file
from tests.llm.corpus import SCHEMA, TEXTS, rows

MODEL = vocabulary_file("piece_bpe_32k.model")
RANKS = vocabulary_file("byte_bpe_50k.tiktoken")


def odd_texts(count):
    source = random.Random(3)
    letters = " ▁\n\tabtheinoERSéß漢字|%0<>\x00　"
    return ["".join(source.choice(letters) for _ in range(source.randrange(50))) for _ in range(count)]


def test_codec_equals_the_library():
    library, codec = sentencepiece.SentencePieceProcessor(model_file=MODEL), piece_codec.PieceCodec(MODEL)
    for text in [text or "" for text in TEXTS] + odd_texts(2000):
        ids = codec.encode(text)
        assert ids == library.encode(text)
        assert codec.decode(ids) == library.decode(ids)


def test_codec_columns(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    found = df.select("text", piece_codec.encode_pieces(F.col("text"), MODEL).alias("ids")) \
        .withColumn("back", piece_codec.decode_pieces(F.col("ids"), MODEL)).collect()
    assert all(row["back"] == (row["text"] or "").replace("▁", " ") for row in found)


def test_counts_do_not_depend_on_the_cuts():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = TEXTS + odd_texts(500)
    counts = [0] * len(texts)
    for owners, parts in token_counts.balanced_batches(texts, part_chars=5, batch_bytes=64):
        for owner, ids in zip(owners, library.encode(parts)):
            counts[owner] += len(ids)
    assert counts == [len(library.encode(text or "")) for text in texts]


def test_byte_ids_equal_the_other_library():
    other = tokenizers.Tokenizer.from_file(os.path.join(os.path.dirname(RANKS), "byte_bpe_50k.json"))
    blanks = ["one" + " " * 2_000_000 + "two", "\n" * 30_000, "a\t" + "\u3000" * 20_000 + " b" + "\x1c" * 20_000]
    for text in [text or "" for text in TEXTS] + odd_texts(500) + blanks:
        assert packing.token_ids(text, RANKS).tolist() == other.encode(text, add_special_tokens=False).ids + [0]


def test_cut_leaves_only_the_first_piece_short():
    assert list(packing.cut(5, 4)) == [(0, 1), (1, 4)]
    assert list(packing.cut(8, 4)) == [(0, 4), (4, 4)]
    assert list(packing.cut(1, 4)) == [(0, 1)]


def test_best_fit_takes_the_tightest_bin_and_closes_the_fullest():
    bins = packing.OpenBins(capacity=10, limit=2)
    assert bins.place(7) == (0, 0)
    assert bins.place(5) == (1, 0)
    assert bins.place(3) == (0, 7)      # exactly fills bin 0
    assert bins.place(6) == (2, 0)
    assert bins.place(9) == (3, 0)      # bin 2 had the least room and closed
    assert bins.place(4) == (1, 5)


def test_packing_is_gapless_and_whole(spark):
    df = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    pieces = packing.pack(df, RANKS, capacity=64).collect()
    sequences = {}
    for piece in pieces:
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(piece["length"] for piece in pieces) == sum(len(packing.token_ids(row[1], RANKS)) for row in rows())
    assert packing.pack(df.limit(0), RANKS).count() == 0


def test_short_pieces_fill_what_many_long_ones_leave(spark):
    texts = ["a" + " a" * 38] * 1500 + ["a" + " a" * 22] * 1500
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    pieces = packing.pack(df, RANKS, capacity=64)
    assert pieces.agg(F.sum("length")).first()[0] == 1500 * 64
    assert pieces.select("sequence_id").distinct().count() == 1500
