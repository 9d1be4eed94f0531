"""A small gated-attention network for multiple-instance learning (Ilse, Tomczak and Welling, ICML 2018).

Each bag occupies consecutive rows of a feature matrix. `sizes` holds the row count per bag, which must be at least 1.
"""

import numpy as np

from strandline.llm.words import expand_counts

HIDDEN_UNITS = 24
ATTENTION_UNITS = 12
TRAINING_STEPS = 800
BAGS_PER_BATCH = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3

Weights = dict[str, np.ndarray]


def initialize_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the hidden layers randomly and the output layer to zero, so every bag starts at probability 0.5."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    return {
        "encoder": init_layer(n_features, HIDDEN_UNITS),
        "encoder_bias": np.zeros(HIDDEN_UNITS),
        "content": init_layer(HIDDEN_UNITS, ATTENTION_UNITS),
        "gate": init_layer(HIDDEN_UNITS, ATTENTION_UNITS),
        "attention": init_layer(ATTENTION_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }


class ForwardPass:
    """A forward pass that computes each instance's `attention` weight within its bag and each bag's `probability`."""

    def __init__(self, weights: Weights, features: np.ndarray, sizes: np.ndarray):
        self.weights, self.features = weights, features
        self.bag = np.repeat(np.arange(len(sizes)), sizes)
        bag_starts = np.cumsum(sizes) - sizes
        self.hidden = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self.content = np.tanh(self.hidden @ weights["content"])
        self.gate = _sigmoid(self.hidden @ weights["gate"])
        scores = (self.content * self.gate) @ weights["attention"]
        exp_scores = np.exp(scores - np.maximum.reduceat(scores, bag_starts)[self.bag])
        self.attention = exp_scores / np.add.reduceat(exp_scores, bag_starts)[self.bag]
        self.pooled = np.add.reduceat(self.attention[:, None] * self.hidden, bag_starts)
        self.probability = _sigmoid(
            self.pooled @ weights["output"] + weights["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean log loss with respect to each layer."""
        weights = self.weights
        d_logit = (self.probability - labels) / len(labels)
        d_pooled = np.outer(d_logit[self.bag], weights["output"])
        d_scores = self.attention * (
            (self.hidden - self.pooled[self.bag]) * d_pooled
        ).sum(axis=1)
        d_gated = np.outer(d_scores, weights["attention"])
        d_content = d_gated * self.gate * (1 - self.content**2)
        d_gate = d_gated * self.content * self.gate * (1 - self.gate)
        d_hidden = (
            self.attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoded = d_hidden * (1 - self.hidden**2)
        return {
            "encoder": self.features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": self.hidden.T @ d_content,
            "gate": self.hidden.T @ d_gate,
            "attention": (self.content * self.gate).T @ d_scores,
            "output": self.pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }


def fit(
    features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, seed: int
) -> Weights:
    """Train all layers on binary bag labels, using Adam with random mini-batches and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = initialize_weights(features.shape[1], rng)
    if not len(sizes):
        return weights
    bag_starts = np.cumsum(sizes) - sizes
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.choice(len(sizes), min(BAGS_PER_BATCH, len(sizes)), replace=False)
        bag_index, offset = expand_counts(sizes[batch])
        forward = ForwardPass(
            weights, features[bag_starts[batch][bag_index] + offset], sizes[batch]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in forward.gradients(labels[batch]).items():
            gradient += WEIGHT_DECAY * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
