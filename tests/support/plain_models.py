"""Reference classifiers: naive Bayes (exact fractions) and logistic regression (dense Newton).

``examples`` are (label, terms) pairs. Each fit returns a function mapping terms to P(positive).
"""

import math
from collections import Counter
from fractions import Fraction

import numpy as np


def naive_bayes(examples):
    term_counts = [Counter(), Counter()]
    class_counts = Counter(label for label, _ in examples)
    for label, terms in examples:
        term_counts[label].update(terms)
    vocabulary = term_counts[0].keys() | term_counts[1].keys()
    denominators = [counts.total() + len(vocabulary) for counts in term_counts]

    def p_positive(terms):
        known_terms = Counter(term for term in terms if term in vocabulary)
        # Scale both scores by both denominators so they remain integers.
        negative, positive = (
            (class_counts[label] + 1)
            * math.prod(
                (term_counts[label][term] + 1) ** n for term, n in known_terms.items()
            )
            * denominators[1 - label] ** known_terms.total()
            for label in (0, 1)
        )
        return Fraction(positive, negative + positive)

    return p_positive


def fit_logistic_regression(examples, penalty):
    vocabulary = sorted({term for _, terms in examples for term in terms})
    term_index = {term: idx for idx, term in enumerate(vocabulary, 1)}

    def vectorize(terms):
        features = np.zeros(len(term_index) + 1)
        features[[0, *(term_index[term] for term in terms if term in term_index)]] = 1
        return features

    x = np.array([vectorize(terms) for _, terms in examples])
    y = np.array([label for label, _ in examples])
    l2_penalties = np.array([0.0] + [penalty] * len(term_index))
    weights = np.zeros(x.shape[1])
    while True:
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(y) + l2_penalties * weights
        if np.linalg.norm(gradient) < 1e-10:
            return lambda terms: float(1 / (1 + np.exp(-vectorize(terms) @ weights)))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(l2_penalties)
        weights -= np.linalg.solve(hessian, gradient)
