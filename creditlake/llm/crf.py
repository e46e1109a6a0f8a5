"""A two-state linear-chain conditional random field over tokens.

State 1 marks a toxic token.  A token's emission is a bias plus the weights of its
features; transitions have one weight per pair of states.  Features that carry no weight
are left out, so a token is a list of feature numbers, mostly empty.
"""

from __future__ import annotations

import math

import numpy as np


def train(tokens: list[list[list[int]]], tags: list[list[int]], n_features: int, steps: int = 200, ridge: float = 0.01):
    """Weights that maximise the penalised likelihood of tagged sequences.

    Returns (feature weights, bias, 2 x 2 transitions).  Sequences are padded to one length
    and all run through forward-backward together, one vector operation per position.
    """
    n, length = len(tokens), max(map(len, tokens))
    inside = np.zeros((n, length), bool)
    gold = np.zeros((n, length), int)
    where, feature = [], []
    for i, (sequence, own) in enumerate(zip(tokens, tags, strict=True)):
        inside[i, : len(own)] = True
        gold[i, : len(own)] = own
        for j, numbers in enumerate(sequence):
            where += [i * length + j] * len(numbers)
            feature += numbers
    where, feature = np.array(where, int), np.array(feature, int)
    pairs = inside[:, 1:]
    gold_pairs = np.zeros((2, 2))
    np.add.at(gold_pairs, (gold[:, :-1][pairs], gold[:, 1:][pairs]), 1)

    weights = np.zeros(n_features + 5)  # features, bias, transitions
    weights[n_features] = -2.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        emit = np.full(n * length, weights[n_features])
        np.add.at(emit, where, weights[feature])
        node, edge = _expected(emit.reshape(n, length), weights[-4:].reshape(2, 2), inside)
        off = np.where(inside, gold - node, 0.0)
        gradient = np.concatenate(
            [np.bincount(feature, off.ravel()[where], n_features), [off.sum()], (gold_pairs - edge).ravel()]
        )
        gradient = gradient / n - ridge * weights / n
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights = weights + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:n_features], float(weights[n_features]), weights[-4:].reshape(2, 2)


def _expected(emit: np.ndarray, move: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal of state 1 per position, and expected transition counts, over padded sequences."""
    n, length = emit.shape
    local = np.stack([np.zeros_like(emit), emit], axis=2)
    ahead, back = np.zeros((n, length, 2)), np.zeros((n, length, 2))
    ahead[:, 0] = local[:, 0]
    for t in range(1, length):
        ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + move[0], ahead[:, t - 1, 1:] + move[1]) + local[:, t]
    for t in range(length - 2, -1, -1):
        rest = np.logaddexp(
            move[:, 0] + (local[:, t + 1, 0] + back[:, t + 1, 0])[:, None],
            move[:, 1] + (local[:, t + 1, 1] + back[:, t + 1, 1])[:, None],
        )
        back[:, t] = np.where(inside[:, t + 1, None], rest, 0.0)
    both = ahead + back
    total = np.logaddexp(both[..., 0], both[..., 1])
    edge = np.zeros((2, 2))
    pairs = inside[:, 1:]
    for a in (0, 1):
        for b in (0, 1):
            log = ahead[:, :-1, a] + move[a, b] + local[:, 1:, b] + back[:, 1:, b] - total[:, 1:]
            edge[a, b] = np.exp(log[pairs]).sum()
    return np.exp(both[..., 1] - total), edge


def marginals(emit: list[float], move: list[list[float]]) -> list[float]:
    """Probability of state 1 at each token of one sequence, by scaled forward-backward."""
    (oo, ot), (to, tt) = [[math.exp(x) for x in row] for row in move]
    lift = [math.exp(min(e, 50.0)) for e in emit]
    ahead = []
    p, q = 0.5, 0.5
    first = True
    for e in lift:
        p, q = (1.0, e) if first else (p * oo + q * to, (p * ot + q * tt) * e)
        first = False
        total = p + q
        p, q = p / total, q / total
        ahead.append(q)
    out = [0.0] * len(emit)
    p = q = 1.0
    for i in range(len(emit) - 1, -1, -1):
        on, off = ahead[i] * q, (1.0 - ahead[i]) * p
        out[i] = on / (on + off)
        e = lift[i]
        p, q = oo * p + ot * e * q, to * p + tt * e * q
        total = p + q
        p, q = p / total, q / total
    return out
