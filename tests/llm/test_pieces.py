import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm.pieces import PieceSampler, decode_pieces, encode_pieces
from pitwall.llm.queries import document_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "\n\n  \n", "The  cat\tsat.", "▁ ▁▁", "naïve Übergröße 漢字 😀\r\n", "a" * 3000, "x y " * 2000, "The  cat\tsat."]


@pytest.fixture(scope="module")
def sampler():
    return PieceSampler(MODEL)


def test_round_trip_and_reproducible(spark):
    rows = [(i if i else None, t, "x") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    coded = encode_pieces(df, MODEL)
    got = coded.withColumn("back", decode_pieces(coded, MODEL)).collect()
    assert all(r.back == r.text for r in got) and len(got) == len(rows)
    assert next(r.pieces for r in got if r.text is None) is None and next(r.pieces for r in got if r.text == "") == []
    same = [r.pieces for r in got if r.doc_id == 4]
    assert len(same) == 2 and same[0] == same[1]
    assert encode_pieces(df.limit(0), MODEL).collect() == []
    assert encode_pieces(df, MODEL, keep_text=False).filter(F.col("doc_id") == 4).first().pieces == same[0]


def test_documents_are_decoded_again(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.restored for r in document_pieces(spark, str(tmp_path)).collect()} == {i: None if t is None else True for i, t in rows}


def _all_ways(text, weights):
    """Every segmentation with its weight, by brute force."""
    if not text:
        return {(): 1.0}
    return {
        (i, *rest): w * more
        for piece, (i, w) in weights.items() if text.startswith(piece)
        for rest, more in _all_ways(text[len(piece):], weights).items()
    }


def test_draws_follow_the_weights(sampler):
    text = "there"
    order = sorted((-s, i) for i, s in sampler_scores(sampler))
    weights = {sampler.texts[i].decode(): (i, 1 / (r + 1)) for r, (_, i) in enumerate(order) if sampler.texts[i].decode() in text}
    ways = _all_ways(text, weights)
    total, draws = sum(ways.values()), 40000
    drawn = Counter(tuple(p.tolist()) for p in sampler.encode([text] * draws, np.arange(draws)))
    assert set(drawn) <= set(ways)
    for way, weight in ways.items():
        share = weight / total
        assert abs(drawn[way] / draws - share) < 5 * math.sqrt(share / draws) + 1e-4


def sampler_scores(sampler):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=MODEL)
    return [(i, model.get_score(i)) for i in sampler.texts if not model.is_byte(i)]


def test_copies_get_segmentations_of_their_own(spark):
    text = "several copies of one document are worth more if each is cut into other pieces " * 9
    df = spark.createDataFrame([(5, text)] * 4 + [(6, text)], "doc_id long, text string").coalesce(1)
    alike = [tuple(r.pieces) for r in encode_pieces(df, MODEL).collect()]
    varied = encode_pieces(df, MODEL, decode=True, vary_copies=True).collect()
    assert len(set(alike[:4])) == 1 and len({tuple(r.pieces) for r in varied}) == 5
    assert all(r.restored for r in varied) and (tuple(varied[0].pieces), tuple(varied[4].pieces)) == (alike[0], alike[4])
