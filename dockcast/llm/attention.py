"""Gated attention for multiple instance learning (Ilse, Tomczak and Welling, 2018).

An instance ``x`` is embedded as ``h = tanh(x E)`` and gets the attention logit ``(tanh(h V) * sigmoid(h U)) w``.
The softmax of the logits within a bag weights its embeddings, and a logistic output layer scores the weighted sum.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from dockcast.llm.words import sizes_to_offsets

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and hyperparameters for Adam with decoupled weight decay (AdamW)."""

    embedding_size: int = 32
    attention_size: int = 16
    steps: int = 800
    bags_per_step: int = 64
    learning_rate: float = 0.02
    weight_decay: float = 0.1


class Pass(NamedTuple):
    """Forward pass activations. The first four fields are per instance and the last two are per bag."""

    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray) -> Pass:
    """Run the forward pass. Bag ``i`` consists of the next ``bag_sizes[i] >= 1`` rows of ``instances``."""
    offsets = sizes_to_offsets(bag_sizes)[:-1]
    embedded = np.tanh(instances @ weights["embed"] + weights["embed_bias"])
    content = np.tanh(embedded @ weights["content"])
    gate = sigmoid(embedded @ weights["gate"])
    logits = (content * gate) @ weights["attend"]
    attention = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, offsets), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
    pooled = np.add.reduceat(embedded * attention[:, None], offsets)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Pass(embedded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    embedded, content, gate, attention, pooled, scores = forward(
        weights, instances, bag_sizes
    )
    errors = (scores - labels) / len(labels)
    weighted_errors = attention * np.repeat(errors, bag_sizes)
    grad_logits = weighted_errors * (
        (embedded - np.repeat(pooled, bag_sizes, axis=0)) @ weights["output"]
    )
    grad_product = np.outer(grad_logits, weights["attend"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_embedded = (
        np.outer(weighted_errors, weights["output"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_embedded *= 1 - embedded**2
    return {
        "embed": instances.T @ grad_embedded,
        "embed_bias": grad_embedded.sum(axis=0),
        "content": embedded.T @ grad_content,
        "gate": embedded.T @ grad_gate,
        "attend": (content * gate).T @ grad_logits,
        "output": pooled.T @ errors,
        "output_bias": errors.sum(keepdims=True),
    }


def fit(
    bags: list[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    training: TrainingConfig,
    seed: int,
) -> Weights:
    """Train the model on bag-level labels. With no bags, return the initial weights, which always predict 0.5."""
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    weights = {
        "embed": init_weights(n_features, training.embedding_size),
        "embed_bias": np.zeros(training.embedding_size),
        "content": init_weights(training.embedding_size, training.attention_size),
        "gate": init_weights(training.embedding_size, training.attention_size),
        "attend": init_weights(training.attention_size),
        "output": np.zeros(training.embedding_size),
        "output_bias": np.zeros(1),
    }
    if not bags:
        return weights
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    bag_sizes = np.array([len(bag) for bag in bags])
    for step in range(1, training.steps + 1):
        batch_idx = rng.integers(len(bags), size=training.bags_per_step)
        instances = np.concatenate([bags[idx] for idx in batch_idx], dtype=np.float64)
        learning_rate = training.learning_rate * (1 - (step - 1) / training.steps)
        for name, gradient in compute_gradients(
            weights, instances, bag_sizes[batch_idx], labels[batch_idx]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-3)
            )
            weights[name] -= learning_rate * (
                update + training.weight_decay * weights[name]
            )
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)
