"""Slow but exact reference implementations of feature hashing and logistic regression for validating fitted models."""

import struct

import numpy as np

from tests.helpers import reference_tokens

_UINT32_MASK = 0xFFFFFFFF


def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute the signed 32-bit MurmurHash3 (x86 variant) using the algorithm's published constants."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) & _UINT32_MASK

    def mix_block(block: int) -> int:
        return (
            rotate_left(block * 0xCC9E2D51 & _UINT32_MASK, 15) * 0x1B873593
            & _UINT32_MASK
        )

    aligned_length, state = len(data) // 4 * 4, seed
    for (block,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = (
            rotate_left(state ^ mix_block(block), 13) * 5 + 0xE6546B64
        ) & _UINT32_MASK
    state ^= mix_block(int.from_bytes(data[aligned_length:], "little")) ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _UINT32_MASK
    return state - (state >> 31 << 32)


def hashed_counts(texts: list[str], num_buckets: int) -> np.ndarray:
    counts = np.zeros((len(texts), num_buckets))
    for row, text in zip(counts, texts):
        for token in reference_tokens(text):
            row[murmur3(token.encode()) % num_buckets] += 1
    return counts


class LogisticProblem:
    """Mean log-loss plus ``l1 * sum(|b|) + l2 * sum(b^2)`` over standardised coefficients b; the intercept is unpenalised."""

    def __init__(self, features: np.ndarray, targets: np.ndarray, l1: float, l2: float):
        self.features = features
        self.targets = targets
        self.l1 = l1
        self.l2 = l2
        self.spread = features.std(axis=0, ddof=1)

    def objective(self, intercept: float, coefficients: np.ndarray) -> float:
        margins = intercept + self.features @ coefficients
        standardised = coefficients * self.spread
        loss = np.mean(np.logaddexp(0, margins) - self.targets * margins)
        return (
            loss
            + self.l1 * np.abs(standardised).sum()
            + self.l2 * (standardised**2).sum()
        )

    def minimiser(self, num_iterations: int = 3_000) -> tuple[float, np.ndarray]:
        """Solve for the intercept and coefficients using accelerated proximal gradient descent."""
        scale = np.divide(
            1, self.spread, out=np.zeros_like(self.spread), where=self.spread > 0
        )
        means = self.features.mean(axis=0)
        design = np.column_stack(
            [np.ones(len(self.targets)), (self.features - means) * scale]
        )
        penalty_mask = np.arange(design.shape[1]) > 0
        step_size = 1 / (np.linalg.norm(design, 2) ** 2 / 4 / len(design) + 2 * self.l2)
        weights = lookahead = np.zeros(design.shape[1])
        for iteration in range(num_iterations):
            residuals = sigmoid(design @ lookahead) - self.targets
            updated = lookahead - step_size * (
                design.T @ residuals / len(design)
                + 2 * self.l2 * lookahead * penalty_mask
            )
            thresholded = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * self.l1 * penalty_mask, 0
            )
            weights, lookahead = thresholded, thresholded + iteration / (
                iteration + 3
            ) * (thresholded - weights)
        coefficients = weights[1:] * scale
        return weights[0] - means @ coefficients, coefficients

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        intercept, coefficients = self.minimiser()
        return sigmoid(intercept + features @ coefficients)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
