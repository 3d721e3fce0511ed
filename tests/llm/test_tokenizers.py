"""Token ids, counts and packed sequences agree with the tokenizers' own libraries."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rentscope.llm import bpe, packing, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def odd_texts(count=3000, seed=5):
    """Made-up texts that mix scripts, white space, control strings and runs of one character."""
    pieces = [*"abETh's019 ..\n\t\x1c\x85\xa0éÉΣςİẞñ中字😀²Ⅷ▁", "the", " and", "aaaa", "        ", "<|endoftext|>", "</s>", "<0x0A>"]
    choose = random.Random(seed)
    return ["", " ", "x" * 3000, *("".join(choose.choices(pieces, k=choose.randint(0, 30))) for _ in range(count))]


def test_ids_and_decoded_text_match_the_library():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        own = bpe.WordBpe(file.read())
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<i4").tolist() == ids, text
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("chunk", [7, 65_536])
def test_counts_match_the_library_however_texts_are_cut(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        own = token_counts.Transducer(file.read())
    for text in odd_texts():
        assert own.count(text) == len(library.encode(text)), text


def test_long_words_are_joined_once_a_chunk(monkeypatch):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    with open(path, "rb") as file:
        own = token_counts.Transducer(file.read())
    word = "".join(random.Random(4).choices("etaoinshrdlu中é7", k=40_000))
    joined, follow = [], own.follow
    monkeypatch.setattr(token_counts, "CHUNK", 500)
    monkeypatch.setattr(own, "follow", lambda state, stretch: joined.append(stretch) or follow(state, stretch))
    assert own.count(word) == len(SentencePieceProcessor(model_file=path).encode(word))
    assert len(joined) == 80  # one fewer than there are chunks


def test_encoding_keeps_every_row_and_ignores_other_columns(spark):
    rows = [(1, "the cat", 9), (1, "the cat", 9), (None, None, 9), (2, "", 9)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    encoded = bpe.encode_texts(texts, "doc_id", "text", path)
    decoded = bpe.decode_ids(encoded, "doc_id", "ids", path).collect()
    assert sorted((r.doc_id or 0, len(r.ids), r.decoded) for r in decoded) == [
        (0, 0, ""), (1, 2, "the</w> cat</w>"), (1, 2, "the</w> cat</w>"), (2, 0, "")
    ]
    assert bpe.encode_texts(texts.limit(0), "doc_id", "text", path).count() == 0


def test_sequences_hold_every_token_once_and_are_full(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = dict(enumerate([*odd_texts(300), "word " * 5000, " " * 500_000]))
    given = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(given, "doc_id", "text", path).collect()
    documents, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r.start, r.offset)):
        documents.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for key, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(bytes(row.ids) for row in documents[key]) == ids
        assert {row.doc_tokens for row in documents[key]} == {len(ids) // 4}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([row.length for row in pieces]).tolist()
        assert [row.offset for row in pieces] == [0, *ends[:-1]]
        assert ends[-1] == pieces[0].window <= 1024 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(given.limit(0), "doc_id", "text", path).count() == 0
