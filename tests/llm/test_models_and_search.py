"""The language model, near copies and nearest vectors against brute-force versions."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rentscope.llm import metric_search, near_duplicates, ngram_model


def brute_force_model(texts, order):
    """Interpolated modified Kneser-Ney over sequences of `order` words, from its definition."""
    counts = {order: Counter()}
    for text in texts:
        words = [*["<start>"] * (order - 1), *text.lower().split(), "<end>"]
        counts[order].update(tuple(words[at : at + order]) for at in range(len(words) - order + 1))
    occurrences = counts[order]
    for length in range(order - 1, 0, -1):
        distinct, shorter = Counter(words[1:] for words in counts[length + 1]), Counter()
        for words, count in occurrences.items():
            shorter[words[1:]] += count
        occurrences = shorter
        counts[length] = {words: occurrences[words] if length > 1 and words[0] == "<start>" else distinct[words] for words in distinct}

    off, followers = {}, defaultdict(list)
    for length, found in counts.items():
        n = Counter(found.values())
        off[length] = [0.0, *ngram_model.discounts(n[1], n[2], n[3], n[4])]
        for words, count in found.items():
            followers[words[:-1], length].append(count)

    def chance(words):
        length = len(words)
        if not length:
            return 1 / (len(counts[1]) + 1)
        seen = followers.get((words[:-1], length))
        if not seen:
            return chance(words[1:])
        count = counts[length].get(words, 0)
        left = sum(off[length][min(other, 3)] for other in seen)
        return (count - off[length][min(count, 3)] + left * chance(words[1:])) / sum(seen)

    def score(text):
        words = [*["<start>"] * (order - 1), *text.lower().split(), "<end>"]
        return sum(math.log10(chance(tuple(words[at : at + order]))) for at in range(len(words) - order + 1))

    return score


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_a_model_counted_in_memory(spark, tmp_path, order):
    choose = random.Random(3)
    words = [f"w{n}" for n in range(40)]
    texts = [" ".join(choose.choices(words, range(1, 41), k=choose.randint(0, 60))) for _ in range(80)] + [None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    model = ngram_model.train(frame.where("id % 4 > 0"), "text", str(tmp_path / "model"), 5, order)
    expected = brute_force_model([text or "" for n, text in enumerate(texts) if n % 4], order)
    for row in ngram_model.score(frame, "id", "text", model).collect():
        assert math.isclose(row.score, expected(texts[row.id] or ""), rel_tol=1e-9)
    empty = ngram_model.train(frame.limit(0), "text", str(tmp_path / "none"), 5, order)
    assert ngram_model.score(frame, "id", "text", empty).where("isnan(score) or score > 0").count() == 0


def test_keys_group_as_a_full_sort_would_also_when_only_their_low_bits_differ():
    near = np.uint64(7 << 50) + np.arange(40, dtype=np.uint64)[::-1] % np.uint64(9)
    for keys in (near, near[:1], near[:0], np.concatenate([near, near * np.uint64(0x9E3779B97F4A7C15)])):
        distinct, place, number = ngram_model.grouped(keys)
        expected, inverse = np.unique(keys, return_inverse=True)
        assert distinct.tolist() == expected.tolist() == keys[place].tolist()
        assert number.tolist() == inverse.tolist()



def test_scores_look_at_more_than_one_word_before(spark, tmp_path):
    texts = ["a b c", "d b e"] * 5
    model = ngram_model.train(spark.createDataFrame([(text,) for text in texts], "text string"), "text", str(tmp_path / "model"), 3)
    told = ngram_model.score(spark.createDataFrame([(1, "a b c"), (2, "a b e")], "id long, text string"), "id", "text", model)
    scores = {row.id: row.score for row in told.collect()}
    assert scores[1] > scores[2] + 0.3


def test_a_lost_model_file_is_an_error(spark, tmp_path):
    texts = spark.createDataFrame([(1, "a b c a b"), (2, None)], "id long, text string")
    model = ngram_model.train(texts, "text", str(tmp_path), 20)  # most of the ranges are empty
    assert ngram_model.score(texts, "id", "text", model).where("n_known = n_tokens").count() == 2
    moved = model._replace(folder=str(tmp_path / "elsewhere"))
    with pytest.raises(Exception, match="No such file"):
        ngram_model.score(texts, "id", "text", moved).collect()


def near_copies():
    """Made-up texts: a chain of ever more altered copies, exact copies, short and empty ones."""
    choose = random.Random(1)
    texts = []
    for _ in range(12):
        words = [f"w{choose.randint(0, 400)}" for _ in range(choose.randint(3, 120))]
        for _ in range(choose.randint(1, 9)):
            texts.append(" ".join(words))
            if choose.random() < 0.6:
                words[choose.randrange(len(words))] = f"x{choose.randint(0, 400)}"
    return [*texts, None, "", "one two", "one two"]


def test_groups_and_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    texts = near_copies()
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    links, group = Counter(), list(range(len(texts)))
    for one in range(len(texts)):
        for other in range(one):
            if sets[one] and len(sets[one] & sets[other]) >= 0.8 * len(sets[one] | sets[other]):
                links.update([one, other])
                low, high = sorted((group[one], group[other]))
                group = [low if at == high else at for at in group]
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("*", "1 as class", "2 as key")
    found = near_duplicates.near_duplicates(frame, "id", "text", recall=0.99999, hashes=200).collect()
    assert sorted(tuple(row) for row in found) == [(at, group[at], links[at]) for at in range(len(texts))]
    assert near_duplicates.first_of_each_group(frame, "id", "text").count() == len(set(group))


def test_top_products_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "TREE", 150)
    numbers = np.random.default_rng(2)
    vectors = numbers.integers(-9, 9, (500, 6))
    vectors[100:250] = vectors[100]  # a page's worth of equal vectors, and ties
    rows = [(at, vector) for at, vector in enumerate(vectors.tolist())]
    frame = spark.createDataFrame([*rows, (None, [1] * 6), (900, None)], "id long, vector array<long>")
    found = metric_search.top_products(frame, frame.where("id % 20 = 0"), 5).collect()
    expected = []
    for query in range(0, 500, 20):
        scores = vectors @ vectors[query]
        order = [at for at in np.lexsort((np.arange(500), -scores)).tolist() if at != query][:5]
        expected += [(query, rank, at, int(scores[at])) for rank, at in enumerate(order, 1)]
    assert sorted(tuple(row) for row in found) == expected
    assert metric_search.top_products(frame.limit(0), frame, 5).count() == 0
