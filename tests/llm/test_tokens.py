"""Token encoding, token-id files and sequence packing."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import encoding, packing, shards, token_files
from tessera.llm.encoding import default_tokenizer, encoder

LONG = "many words in a row, " * 5000
TEXTS = ["Hello  world", "", None, "tabs\tand \n lines\n\n  end ", "it's 123,456 élan … 漢字", LONG, "same", "same",
         "<|endoftext|> inside", " lead", "   ", "a  b   c"]


PLAIN, CONTROL = Tokenizer.from_file(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
PLAIN.encode_special_tokens = True


def plain_ids(text, end, tokenizer=PLAIN):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab'sé1.,! \n\t  \x1c漢<|>"), max_size=30))
def test_pieces_give_the_ids_of_the_whole_text(text):
    got = np.frombuffer(encoder(default_tokenizer()).encode([text])[0], "<u4").tolist()
    assert got == plain_ids(text, 0)[:-1]


def test_ids_stay_right_when_the_cache_overflows(monkeypatch):
    monkeypatch.setattr(encoding, "PIECES_KEPT", 20)
    monkeypatch.setattr(encoding, "STRINGS_PER_CALL", 7)
    small = encoding.TextEncoder(default_tokenizer())
    for first in range(0, 60, 6):
        texts = [" ".join(["the", *(f"w{n}" for n in range(first, first + 12)), "the"]), "the the the " * 40 * (first % 4 == 0), None]
        got = [np.frombuffer(ids, "<u4").tolist() for ids in small.encode(texts)]
        assert got == [plain_ids(t, 0)[:-1] for t in texts]


def docs(spark, texts=TEXTS):
    rows = [(None if i == 3 else i * 7 % 11, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string")


def test_token_files_round_trip(spark):
    table = docs(spark)
    files = token_files.write_token_files(table, shards.new_folder(spark, "token-test"), default_tokenizer())
    got = [(r["key"], r["n_ids"], np.frombuffer(r["ids"], "<u4").tolist()) for r in
           token_files.read_token_files(files).orderBy("start").collect()]
    want = [(r["doc_id"], plain_ids(r["text"], 2)) for r in table.collect()]
    assert sorted(map(repr, got)) == sorted(repr((k, len(i), i)) for k, i in want)
    keys = [-1 if k is None else k for k, _, _ in got]
    assert keys == sorted(keys)
    starts = [r["start"] for r in token_files.read_token_files(files, wanted={4}).collect()]
    assert starts == [sum(n for _, n, _ in got[:[k for k, _, _ in got].index(4)])]


def test_damaged_frame_is_refused(spark):
    files = token_files.write_token_files(docs(spark, ["one two three"]), shards.new_folder(spark, "token-test"), default_tokenizer())
    path = files.first()["path"].removeprefix("file:")
    with open(path, "r+b") as f:
        f.seek(-12, os.SEEK_END)  # last byte of the only checksum
        last = f.read(1)
        f.seek(-12, os.SEEK_END)
        f.write(bytes([last[0] ^ 1]))
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_token_file(files.first()["path"]))


def test_empty_table(spark):
    none = docs(spark).limit(0)
    files = token_files.write_token_files(none, shards.new_folder(spark, "token-test"), default_tokenizer())
    assert token_files.read_token_files(files).count() == 0
    assert packing.pack_documents(none, default_tokenizer()).count() == 0


def check_pieces(pieces, sizes, limits):
    spans, sequences = defaultdict(list), defaultdict(list)
    for example, start, n, sequence, offset in pieces:
        spans[example].append((start, n))
        sequences[sequence].append((offset, n))
    assert {e: sum(n for _, n in s) for e, s in spans.items()} == {e: n for e, n in enumerate(sizes) if n}
    for s in [*spans.values(), *sequences.values()]:
        at = 0
        for start, n in sorted(s):
            assert start == at and n > 0
            at += n
    assert all(sum(n for _, n in s) <= limits.tokens and len(s) <= limits.segments for s in sequences.values())
    return sequences


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), max_size=60), st.integers(1, 9), st.integers(1, 16))
def test_packer_keeps_every_limit(examples, segments, loss_limit):
    limits = packing.Limits(16, segments, loss_limit)
    sizes = np.array([n for n, _ in examples], np.int64)
    loss = np.minimum(np.array([x for _, x in examples], np.int64), sizes)
    packer = packing.Packer(limits, pool=8)
    pieces = [*packer.add(np.arange(len(sizes)), sizes, loss), *packer.finish()]
    check_pieces(pieces, sizes, limits)
    bears = defaultdict(int)
    for e, start, n, sequence, _ in pieces:
        bears[sequence] += max(0, start + n - max(start, sizes[e] - loss[e]))
    assert all(x <= loss_limit for x in bears.values())


def test_packed_documents_cover_every_id_with_little_padding(spark):
    texts = TEXTS + [f"text number {i} " * (i % 90) for i in range(600)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(table, default_tokenizer()).collect()
    ids = [plain_ids(t, 0) for t in texts]
    for r in rows:
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(piece, "<u4").tobytes()) and r["doc_tokens"] == len(ids[r["doc_id"]])
    sequences = check_pieces([(r["doc_id"], r["start"], r["length"], r["sequence_id"], r["offset"]) for r in rows],
                             [len(x) for x in ids], packing.Limits())
    short = [sum(n for _, n in s) for s in sequences.values() if sum(n for _, n in s) < 1024]
    assert len(short) <= 1
