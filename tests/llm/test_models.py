"""The models' arithmetic against brute force on small rows made up for these tests."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from padron.llm import language, language_model, near_duplicates, quality, toxicity


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(2)
    shapes = (2, 257, 12), (2, 4, 12), (2, 4, 3), (3,)
    net = language.ByteNetwork(["a", "b", "c"], *(rng.normal(0, 0.5, s).astype(np.float32) for s in shapes))
    x = rng.integers(97, 103, (9, 5))
    there = np.arange(9)[:, None] < np.array([9, 4, 1, 7, 9])
    return net, np.where(there, x, 256), there


@pytest.mark.parametrize("name", ["enter", "keep", "read", "bias"])
def test_slopes_of_the_byte_network_equal_finite_differences(network, name):
    net, x, there = network
    truth, whole = np.array([0, 1, 2, 1, 0]), getattr(net, name)

    def loss(values):
        setattr(net, name, values.astype(np.float32))
        chance = net.chances(net.states(x))[:, np.arange(5), truth]
        return -np.log(chance.astype(float))[there].mean()

    slopes = language._slopes(net, x, there, truth)[name]
    for seed in range(5):
        way = np.random.default_rng(seed).normal(size=whole.shape)
        change = (loss(whole + 0.005 * way) - loss(whole - 0.005 * way)) / 0.01
        assert (slopes * way).sum() == pytest.approx(change, rel=0.02, abs=1e-3)
    setattr(net, name, whole)


def test_summed_chances_equal_those_of_the_states(network):
    net, x, there = network
    expected = (net.chances(net.states(x)) * there[..., None]).sum(0)
    assert net.sums(x, there) == pytest.approx(expected, rel=1e-4)


def test_marginals_equal_a_sum_over_all_labelings():
    rng = np.random.default_rng(5)
    bounds, score, move = np.array([0, 3, 3, 4, 9]), rng.normal(size=9), rng.normal(size=(2, 2))
    found, pairs = quality.LineField(np.zeros((0, 0)), np.zeros(0), move).marginals(score, bounds)
    good, together = np.zeros(9), np.zeros((2, 2))
    for a, b in itertools.pairwise(bounds):
        labelings = [np.array(y, int) for y in itertools.product((0, 1), repeat=b - a)]
        weight = np.exp([score[a:b] @ y + move[y[:-1], y[1:]].sum() for y in labelings])
        for y, share in zip(labelings, weight / weight.sum()):
            good[a:b] += share * y
            np.add.at(together, (y[:-1], y[1:]), share)
    assert found == pytest.approx(good) and pairs == pytest.approx(together)


def test_margin_equals_a_sum_over_pairs():
    rng = np.random.default_rng(7)
    model = toxicity.FactorizationMachine(0.3, np.zeros(0, int), rng.normal(size=6), rng.normal(size=(6, 3)))
    texts = [[0, 2, 5], [], [4], [0, 1, 2, 3, 4, 5]]
    expected = [0.3 + model.weights[t].sum() + sum(model.factors[i] @ model.factors[j] for i, j in itertools.combinations(t, 2))
                for t in texts]
    text, row = np.repeat(np.arange(4), [len(t) for t in texts]), np.array(sum(texts, []))
    assert model.margin(text, row, 4) == pytest.approx(expected)


def test_followers_of_repeated_words_are_counted_within_each_text():
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcd") for _ in range(n)) for n in (0, 1, 40, 90)]
    again, seen = [], []
    for text in texts:
        followers = defaultdict(list)
        for before, word in itertools.pairwise(["", *text.split(), "\n"]):
            again.append(followers[before].count(word))
            seen.append(len(followers[before]))
            followers[before].append(word)
    tokens = language_model.Tokens(pa.array(texts))
    assert tokens.again.tolist() == again and tokens.seen.tolist() == seen


def test_similarities_that_the_bands_may_miss_are_refused(spark):
    with pytest.raises(ValueError, match="80"):
        near_duplicates.near_duplicate_groups(spark.createDataFrame([(1, "a")], "doc_id long, text string"), percent=70)
