from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from credrisk.llm import likelihood, recurrent


def words_of(text):
    return (text or "").encode().lower().split() + [b""]


@pytest.mark.parametrize("lookup", [1 << 20, 64])
def test_base_scores_follow_from_counts(docs, rows, monkeypatch, lookup):
    monkeypatch.setattr(likelihood, "LOOKUP", lookup)
    found = {r.doc_id: r for r in likelihood.score(docs, F.col("doc_id") % 3 != 0).collect()}
    counts = Counter(word for r in rows if r[0] % 3 for word in words_of(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    for doc_id, text, *_ in rows:
        own = words_of(text)
        assert found[doc_id].n_tokens == len(own)
        assert found[doc_id].n_known == sum(word in counts for word in own)
        assert found[doc_id].base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert found[doc_id].score < 0


def test_the_network_learns_to_predict():
    words = np.tile(np.arange(8), 3000)  # every word follows from the last
    sizes = np.full(600, 40)
    network = recurrent.Network.start(np.append(np.full(64, 10), 10))
    before = network.score(words, sizes).mean()
    for _ in range(3):
        network.train(words, sizes)
    assert network.score(words, sizes).mean() > before / 2


def test_scores_equal_a_plain_pass_word_by_word():
    network = recurrent.Network.start(np.append(np.arange(30, 0, -1), 10))
    w = network.weights = {k: v * 3 if k in ("input", "state") else v for k, v in network.weights.items()}
    words, width = np.random.default_rng(4).integers(0, 31, 70), w["word"].shape[2]
    state, expected, size = np.zeros(recurrent.HIDDEN), [], recurrent.HIDDEN
    for word in words:
        scores = state @ w["class"] + w["class_bias"][0]
        group = word // width if word < 30 else len(w["word"])
        logp = scores[group] - np.log(np.exp(scores).sum())
        if word < 30:
            inside = state @ w["word"][group] + w["word_bias"][group][0]
            logp += inside[word % width] - np.log(np.exp(inside).sum())
        expected.append(logp)
        put, kept = w["input"][word], state @ w["state"]
        keep, reset = np.split(1 / (1 + np.exp(-(put + kept)[:2 * size])), 2)
        state = keep * state + (1 - keep) * np.tanh(put[2 * size:] + reset * kept[2 * size:])
    assert network.score(words, np.array([70])) == pytest.approx(np.array(expected), abs=1e-4)


def test_state_is_carried_over_windows_and_not_over_texts():
    network = recurrent.Network.start(np.append(np.full(64, 10), 10))
    network.weights = {k: v * 5 if k != "word_bias" else v for k, v in network.weights.items()}
    rng = np.random.default_rng(0)
    sizes = np.array([1, 200, 3, 70, 1])
    words = rng.integers(0, 65, sizes.sum())
    together = network.score(words, sizes, count=2)
    apart = np.concatenate([network.score(w, np.array([len(w)]), count=1) for w in np.split(words, np.cumsum(sizes)[:-1])])
    assert together == pytest.approx(apart, abs=1e-4)


def test_probabilities_add_up_to_one():
    network = recurrent.Network.start(np.append(np.arange(64, 0, -1), 30))
    state = np.random.default_rng(1).normal(size=(1, recurrent.HIDDEN)).astype(np.float32)
    every = network.likelihoods(np.arange(65), np.repeat(state, 65, 0))[0]
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-5)


def test_no_rows(no_docs, docs):
    assert likelihood.score(no_docs, F.lit(True)).count() == 0
    assert likelihood.score(docs.where("doc_id < 9"), F.lit(False)).where("n_known > 0").count() == 0
