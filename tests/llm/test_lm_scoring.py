"""Word frequencies against plain Python; the attention model against frequencies and finite differences."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from careledger.llm import attention, lm_scoring
from careledger.llm.bpe import byte_level_tokenizer, load_tokenizer


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_scores(documents, monkeypatch):
    monkeypatch.setattr(lm_scoring, "HELD_WORDS", 7)
    pick = random.Random(8)
    follows = {i: [f"w{(i * 3 + k) % 40}" for k in range(2)] for i in range(40)}
    rows = []
    for i in range(260):  # made-up texts where each word allows two next ones
        text = ["w0"]
        for _ in range(pick.randrange(5, 80)):
            text.append(pick.choice(follows[int(text[-1][1:])]))
        rows.append((i, " ".join(text)))
    rows += [(900, None), (901, ""), (902, "W1 Ä ä <|endoftext|> a\x1cb\t\n"), (None, "w1 w2"), (5, rows[5][1]), (903, "new " * 9000)]
    found = lm_scoring.score_documents(documents(rows), byte_level_tokenizer()).collect()
    held = {i for i, _ in rows if i is not None and zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, text in rows if i not in held for w in words(text))
    total, distinct = sum(counts.values()), len(counts)
    texts = dict(rows)
    assert len(found) == len(rows)
    model = base = plain = 0
    encoder = lm_scoring.WordEncoder(load_tokenizer(documents([]), byte_level_tokenizer()).value)
    ids = {i: np.frombuffer(encoder.encode([(text or "").encode()])[0], np.uint16) for i, text in rows}
    tokens = np.bincount(np.concatenate([ids[i] for i, _ in rows if i not in held]), minlength=lm_scoring.END + 1) + 1.0
    for r in found:
        own = words(texts[r.doc_id])
        expected = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own) and math.isclose(r.base_score, expected, rel_tol=1e-9)
        assert r.score < 0
        if r.held_out and r.doc_id < 900:
            model, base = model + r.score, base + r.base_score
            plain += np.log10(tokens[ids[r.doc_id]] / tokens.sum()).sum()
    assert model > 0.8 * base and model > 0.8 * plain  # closer to zero: likelier
    assert lm_scoring.score_documents(documents([]), byte_level_tokenizer()).count() == 0


def model_of(texts, size):
    """A model of texts of token ids, counted pair by pair."""
    counts, beside = np.bincount(np.concatenate(texts), minlength=size), np.zeros((size, 2 * attention.NEIGHBOURS))
    for text in texts:
        for a, b in zip(text, text[1:]):
            beside[b, a % attention.NEIGHBOURS] += 1
            beside[a, attention.NEIGHBOURS + b % attention.NEIGHBOURS] += 1
    classes = attention.group_tokens(beside, counts)
    follows = np.zeros((attention.CLASSES + 1, size))
    for text in texts:
        for a, b in zip([None, *text], text):
            follows[attention.CLASSES if a is None else classes[a], b] += 1
    return attention.start_model(classes, follows)


def test_each_token_is_scored_once_in_its_window():
    pick = np.random.default_rng(3)
    texts = [pick.integers(0, 50, n) for n in (1, 7, 8, 9, 40, 200)]
    model = model_of(texts, 60)
    learner = attention.Learner(model.weights)
    learner.learn([model.classes[text] for text in texts], phase=5)
    # One window of each text, and one more at every 16 tokens.
    assert len(attention.training_windows([model.classes[text] for text in texts], 5)[0]) == 4 + 3 + 13
    model.weights = learner.weights
    together = model.score(np.concatenate(texts), np.array([len(t) for t in texts]))
    for text, score in zip(texts, together):
        total = 0.0
        for at in range(len(text)):
            first = at // attention.STEP * attention.STEP
            places = np.arange(first - attention.STEP, first + attention.STEP) - 1
            context = np.array([model.classes[text[p]] if 0 <= p < len(text) else attention.CLASSES for p in places])
            logits, _ = attention.forward(model.weights, context[None], (places < -1)[None])
            row = logits[0, at - first].astype(float)
            total += row[model.classes[text[at]]] - np.log(np.exp(row).sum()) + model.share[context[attention.STEP + at - first], text[at]]
        assert math.isclose(score, total, rel_tol=1e-4)
        assert math.isclose(model.score(text, np.array([len(text)]))[0], score, rel_tol=1e-4)


def test_shares_and_learning():
    pick = np.random.default_rng(4)
    texts = []
    for _ in range(400):  # a token tells the one two places on
        text = pick.integers(0, 20, 2).tolist()
        while len(text) < 60:
            text.append((text[-2] * 7 + 3) % 20 if pick.random() < 0.9 else int(pick.integers(0, 20)))
        texts.append(np.array(text))
    model = model_of(texts, 30)
    for row in np.exp(model.share.astype(float)):
        assert np.allclose(np.bincount(model.classes, row)[np.unique(model.classes)], 1, atol=1e-4)
    held, lengths = np.concatenate(texts[:50]), np.full(50, 60)
    before = model.score(held, lengths).sum()
    learner = attention.Learner(model.weights)
    for phase in range(60):
        learner.learn([model.classes[text] for text in texts[50:]], phase)
    model.weights = learner.weights
    assert model.score(held, lengths).sum() > 0.97 * before


def test_all_passes_together_learn_every_token():
    for length in [*range(1, 40), 200]:
        row = np.arange(length)  # more classes than there are, so that each token is told apart
        row[row >= attention.CLASSES] += 1
        passes = [attention.training_windows([row], number * attention.STEP)[2] for number in range(attention.PASSES)]
        assert set(row) <= set(np.concatenate(passes).ravel()), length


def test_gradients():
    pick = np.random.default_rng(0)
    model = attention.start_model(np.arange(70) % attention.CLASSES, np.ones((attention.CLASSES + 1, 70)))
    w = {name: x.astype(np.float64) for name, x in model.weights.items()}
    context = pick.integers(0, attention.CLASSES + 1, (4, attention.CONTEXT))
    hidden = np.zeros(context.shape, bool)
    hidden[:, :3] = True
    targets = pick.integers(-1, attention.CLASSES, (4, attention.STEP))
    _, found = attention.gradients(w, context, hidden, targets)
    for name, x in w.items():
        at = (context[0, -2], 3) if name in ("embed", "pair") else (1, 2)
        losses = []
        for change in (1e-5, -2e-5):
            x[at] += change
            losses.append(attention.gradients(w, context, hidden, targets)[0])
        assert math.isclose(found[name][at], (losses[0] - losses[1]) / 2e-5, rel_tol=1e-3, abs_tol=1e-8)
