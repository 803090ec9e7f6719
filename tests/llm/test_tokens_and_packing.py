"""Token ids equal the tokenizer library's; packing places every token once and wastes little."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changeflow.llm import packing, token_files
from changeflow.llm.tokens import WordwiseEncoder

from .rows import docs, prose

FILES = {"word_bpe_49k.json": False, "byte_bpe_50k.json": True}
ODD_TEXTS = ["", " ", "\n", "a  b\n\n c\x1c!\x1d! it's  ", "Ä.ö,, ß? ÿ!ªb . . ,", "x\ny", " a\xa0b ć ",
             "<|endoftext|> x<|endoftext|>y", "1,234.5 don't!!\r\nWE'LL", "éa \U0001f600‍!", "long" * 3000]


@pytest.fixture(scope="module", params=FILES)
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return WordwiseEncoder(path, FILES[request.param]), Tokenizer.from_file(path)


def ids(encoder, text):
    return np.frombuffer(encoder.encode([text])[0], "<u4").tolist()


def test_ids_equal_whole_text_encoding(both):
    encoder, library = both
    for text in ODD_TEXTS:
        assert ids(encoder, text) == library.encode(text, add_special_tokens=False).ids, text


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("aBé ß.,!?'\n\t\r\x1c\xa0 3²s_-́İ"), max_size=30))
def test_ids_of_random_texts(both, text):
    encoder, library = both
    assert ids(encoder, text) == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), max_size=30))
def test_layout_places_every_piece_once(histogram):
    runs = packing.plan_layout(histogram, capacity=64, classes=16)
    spans, seen = {}, {}
    for length, rank, count, first, offset in runs.tolist():
        for i in range(count):
            assert (length, rank + i) not in seen
            seen[length, rank + i] = True
            spans.setdefault(first + i, []).append((offset, length))
    assert len(seen) == sum(histogram.values())
    for members in spans.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 64


def test_layout_is_nearly_full():
    r = np.random.default_rng(1)
    lengths, counts = np.unique(np.clip(r.lognormal(6.3, 1, 20_000).astype(int), 1, 4096), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    runs = packing.plan_layout(histogram)
    least = -(-sum(n * c for n, c in histogram.items()) // 4096)
    assert (runs[:, 3] + runs[:, 2]).max() <= 1.005 * least + 1


def test_packed_documents_hold_all_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {1: prose(1, 900), 2: "", 3: None, 4: "a b", 5: "a b", 6: prose(2, 4000), None: "no number"}
    pieces = packing.staged(packing.token_pieces(docs(spark, texts), path, capacity=256))
    library = Tokenizer.from_file(path)
    expected = {d: [*library.encode(t or "", add_special_tokens=False).ids, 1] for d, t in texts.items()}
    whole = {}
    for r in packing.packed_sequences(pieces.where("doc_id is not null"), capacity=256).collect():
        data, at = np.frombuffer(r.ids, "<u4").tolist(), 0
        assert len(data) == sum(r.lengths) <= 256
        for d, n in zip(r.doc_ids, r.lengths, strict=True):
            whole.setdefault(d, []).append(tuple(data[at:at + n]))
            at += n
    for d, found in whole.items():
        want = [tuple(expected[d][i:i + 256]) for i in range(0, len(expected[d]), 256)]
        assert sorted(found) == sorted(want)
    placed = packing.pack(pieces.drop("ids"), 256).collect()
    assert {r.doc_id for r in placed} == set(texts)


def test_packing_nothing(spark):
    assert packing.pack_layout(docs(spark, {})).collect() == []


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {5: prose(3, 700), 1: "", 2: None, 9: "Same text", 7: "Same text", -3: "x\n\ny  z"}
    token_files.write_tokens(docs(spark, texts), f"{tmp_path}/t", path, block_ids=100)
    got = {r.doc_id: r for r in token_files.document_checksums(token_files.read_fragments(spark, f"{tmp_path}/t")).collect()}
    library, start = Tokenizer.from_file(path), 0
    assert set(got) == set(texts)
    for d in sorted(texts):
        want = np.array([*library.encode(texts[d] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[d].start, got[d].n_tokens, got[d].ids_crc32) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_token_files_of_nothing(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs(spark, {}), f"{tmp_path}/t", path)
    assert token_files.read_fragments(spark, f"{tmp_path}/t").collect() == []


def test_byte_planes_round_trip():
    ids = np.array([0, 1, 255, 256, 65_536, 2**32 - 1], "<u4")
    assert token_files.from_planes(token_files.to_planes(ids), len(ids)).tolist() == ids.tolist()
