"""Naive Bayes in plain Python, to compare results with."""

import hashlib
import math
import re
from collections import Counter

STOP_WORDS = {"http", "https", "amp", "rt", "t", "c", "the"}


def words(body):
    return [w for w in re.findall("[A-Za-z0-9_]+", body.lower()) if w not in STOP_WORDS]


def bucket(file, seed=100):
    return int(hashlib.md5(f"{seed}:{file}".encode()).hexdigest()[:8], 16)


def is_train(file):
    return bucket(file) % 100 < 70


class PlainBayes:
    """Fitted on ``(tag, body)`` pairs."""

    def __init__(self, rows, size=500, smoothing=1.0):
        total = Counter(w for _, body in rows for w in words(body))
        self.terms = sorted(total, key=lambda w: (-total[w], w))[:size]
        number = Counter(tag for tag, _ in rows)
        self.labels = sorted(number, key=lambda tag: (-number[tag], tag))
        known, width = set(self.terms), max(len(self.terms), 1)
        self.prior, self.weight = {}, {}
        for tag in self.labels:
            counts = Counter(w for t, body in rows if t == tag for w in words(body) if w in known)
            seen = sum(counts.values())
            self.prior[tag] = math.log((number[tag] + smoothing) / (len(rows) + smoothing * len(self.labels)))
            self.weight[tag] = {w: math.log((counts[w] + smoothing) / (seen + smoothing * width)) for w in self.terms}

    def scores(self, body):
        counts = Counter(w for w in words(body) if w in self.weight[self.labels[0]])
        return {tag: self.prior[tag] + sum(n * self.weight[tag][w] for w, n in counts.items()) for tag in self.labels}

    def predict(self, body):
        scores = self.scores(body)
        return max(self.labels, key=lambda tag: (scores[tag], -self.labels.index(tag)))

    def probabilities(self, body):
        scores = self.scores(body)
        top = max(scores.values())
        shares = {tag: math.exp(s - top) for tag, s in scores.items()}
        return {tag: s / sum(shares.values()) for tag, s in shares.items()}
