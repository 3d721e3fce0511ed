"""Collocations, whitening and token files against direct versions."""

import os
import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentscope.llm import collocations, packing, token_files, whitening
from rentscope.session import work_root


def best_phrases(rows, limit, longest, least):
    """Every language's best phrases, from counts of all word sequences."""
    counts, sizes, best = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        folded = re.sub("[A-Z]+", lambda match: match.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[at : at + size]) for at in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = [words for words in found if len(words) > 1 and found[words] >= least]
        covered = {
            words[start:stop]
            for words in frequent
            for start in range(len(words))
            for stop in range(start + 2, len(words) + 1)
            if stop - start < len(words) and found[words] >= found[words[start:stop]]
        }
        scored = []
        for words in set(frequent) - covered:
            a, n = found[words], sizes[lang]
            score, cut = min((1000 * a * n // (found[words[:k]] * found[words[k:]]), k) for k in range(1, len(words)))
            scored.append((-score, -a, " ".join(words).encode(), found[words[:cut]], found[words[cut:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(scored)[:limit], 1):
            best.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(best)


@pytest.mark.parametrize("limit", [5, 10_000])
def test_collocations_equal_those_from_all_counts(spark, monkeypatch, limit):
    monkeypatch.setattr(collocations, "OPEN_SHARE", 30)  # so that common words wait for the second round
    chance = random.Random(5)
    words = [f"w{n}" for n in range(60)] + ["Été", "it's", "a\x1fb"]
    weights = [1 / (n + 1) for n in range(len(words))]
    rows = [(None, None), ("en", ""), ("en", " \t"), ("de", "Nur ein Satz.")]
    for number in range(300):
        told = chance.choices(words, weights, k=40)
        told[10:10] = chance.choice([["fixed", "Phrase", "of", "five", "words"], ["w0", "w50", "w0"], ["New", "York,"]])
        rows.append((chance.choice(["en", "en", None]), "".join(word + chance.choice([" ", " ", "\t", ". "]) for word in told)))
    rows += rows[:20]  # repeated rows count again
    texts = spark.createDataFrame([(*row, "x") for row in rows], "lang string, body string, phrase string")
    found = collocations.top_collocations(texts, "lang", "body", work_root(spark), limit=limit, least=4)
    assert sorted(tuple(row)[:8] for row in found.collect()) == best_phrases(rows, limit, 5, 4)


def test_no_texts_have_no_collocations(spark):
    texts = spark.createDataFrame([], "lang string, text string")
    assert collocations.top_collocations(texts, "lang", "text", work_root(spark)).collect() == []


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitened_vectors_equal_those_of_one_matrix(spark, by_copies):
    chance = np.random.default_rng(3)
    distinct = (chance.normal(size=(80, 6)) * [900, 700, 500, 300, 200, 100]).astype(int)
    vectors = np.concatenate([distinct, np.repeat(distinct[:1], 300, axis=0), distinct[5:9]])
    rows = [(n, row.tolist(), 0.5) for n, row in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, (-1, None, 0.5)], "id long, vector array<long>, weight double").repartition(5)
    found = whitening.whiten(frame, "id", "vector", work_root(spark), by_copies=by_copies).toPandas()

    fit = vectors if by_copies else np.unique(vectors, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (vectors - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert whitened.shape == (len(vectors), 4)
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert (found.n == n).all() and found.identity_error.max() < 1e-9
    firsts = found[found.component == 1].sort_values("id")
    assert firsts.deviation.astype(int).tolist() == ((n * vectors - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(firsts.explained, values[-1] / values.sum())


def test_vectors_without_variance_or_of_several_lengths(spark):
    equal = spark.createDataFrame([(1, [3, 4]), (1, [3, 4]), (None, [3, 4])], "id long, vector array<long>")
    rows = whitening.whiten(equal, "id", "vector", work_root(spark)).collect()
    assert len(rows) == 6 and {(row.n, row.deviation, row.whitened, row.identity_error) for row in rows} == {(1, 0, None, None)}
    uneven = spark.createDataFrame([(1, [3]), (2, [3, 0]), (3, [-3, 0])], "id long, vector array<long>")
    rows = whitening.whiten(uneven, "id", "vector", work_root(spark)).where("component = 1").orderBy("id").collect()
    assert [abs(round(row.whitened, 9)) for row in rows] == [1, 1, 1] and rows[0].whitened == rows[1].whitened
    assert rows[0].n == 2
    assert whitening.whiten(equal.limit(0), "id", "vector", work_root(spark)).collect() == []


@pytest.mark.parametrize("top", [0, 1, 300, 50_000, 2**32 - 1])
def test_any_token_can_be_read_from_a_file(monkeypatch, tmp_path, top):
    monkeypatch.setattr(token_files, "SEGMENT", 1500)
    ids = (np.random.default_rng(top).random(4000) ** 6 * top).astype("<u4")
    ids[17] = top
    path = str(tmp_path / "ids")
    writer = token_files.TokenWriter(pa.OSFile(path, "wb"))
    for part in np.array_split(ids, 7):
        writer.add(part.tobytes())
    writer.close()
    file = token_files.TokenFile(pa.OSFile(path))
    assert file.tokens == 4000 and len(file.places) == 3
    assert [file[at] for at in range(0, 4000, 7)] == ids[::7].tolist()
    for start, stop in [(0, 4000), (1499, 1501), (511, 513), (2999, 3000), (10, 10)]:
        assert file.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        file.read(3999, 4001)


def test_chunk_widths_are_the_cheapest():
    ids = np.array([1] * 100 + [200] * 10 + [50_000], np.uint32)

    def bits(widths):
        total, left = 0, ids
        for level, width in enumerate(widths):
            last = level == len(widths) - 1
            total += len(left) * (width + (not last))
            left = (left >> width)[(left >> width) > 0]
        return total

    def splits(bits_left):
        yield [bits_left]
        for first in range(1, bits_left):
            for rest in splits(bits_left - first):
                yield [first, *rest]

    assert bits(token_files.level_widths(ids)) == min(map(bits, splits(16)))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_documents_are_read_back_in_order_of_their_ids(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Some words", None, "", "Ünïcode <|endoftext|> text " * 3000, "Some words"]
    rows = [(7 * n % 11 - 3, text, "x") for n, text in enumerate(texts)] + [(None, "no id", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, part string")
    folder = work_root(spark)
    token_files.write_tokens(documents, "doc_id", "text", tokenizer, folder, end=2)
    found = token_files.read_tokens(spark, folder).orderBy(F.asc_nulls_first("doc_id")).collect()
    with open(tokenizer, encoding="utf-8") as file:
        encoder = packing.text_encoder(file.read(), 2)
    start = 0
    for row, (key, text, _) in zip(found, sorted(rows, key=lambda row: -99 if row[0] is None else row[0]), strict=True):
        ids = encoder.encode(text or "")
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (key, start, len(ids) // 4, ids)
        start += row.n_tokens
    empty = f"{folder}-{uuid.uuid4().hex}"
    token_files.write_tokens(documents.limit(0), "doc_id", "text", tokenizer, empty, end=2)
    assert token_files.read_tokens(spark, empty).collect() == []
