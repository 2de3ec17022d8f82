"""SentencePiece encoding and decoding give what the library gives, for any text and any ids."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from layerline.llm.sentencepieces import PieceCodec, decode_texts, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: runs of spaces, the space mark itself, letters without a piece, names of special pieces.
ODD_TEXTS = [None, "", " ", "▁", "\x00a", " " * 15 + "a", " " * 1000, "er" * 5000, "<s> <0x41> </s>", "日本語のテキスト😀", "2024 ñandú\n\t", "a▁b ▁ c"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    with open(MODEL, "rb") as file:
        return PieceCodec(file.read())


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("aehinorstT  ▁\n12éñ日本😀.,") | st.characters(exclude_categories=["Cs"]), max_size=60))
def test_any_text_gets_the_library_ids(library, codec, text):
    assert numbers(codec.encode(text)) == library.encode(text)


@settings(max_examples=400, deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12))
def test_any_ids_decode_as_in_the_library(library, codec, ids):
    assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_whole_table_round_trip(spark, documents, library):
    rows = [(i, text, "en", "a") for i, text in enumerate(ODD_TEXTS)]
    encoded = encode_texts(documents(rows + rows[:1] + [(None, "no id", None, None)]), MODEL)
    got = {r.doc_id: r for r in decode_texts(encoded.selectExpr("*", "ids as copy"), MODEL).collect()}
    assert encoded.count() == len(rows) + 2
    for i, text in enumerate(ODD_TEXTS):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert numbers(got[i].copy) == expected
        assert got[i].decoded == library.decode(expected) == (text or "").replace("▁", " ")
    assert encode_texts(documents([]), MODEL).count() == 0


def test_models_that_change_texts_are_refused():
    parsed = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(MODEL, "rb") as file:
        parsed.ParseFromString(file.read())
    parsed.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="texts left as they are"):
        PieceCodec(parsed.SerializeToString())
