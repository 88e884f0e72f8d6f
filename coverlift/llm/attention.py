"""A gated-attention network for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Only bags have labels. Each instance is encoded and assigned a gated attention weight, and the bag is
scored from the attention-weighted mean of the encodings.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from coverlift.llm.words import expand_counts


@dataclass(frozen=True)
class NetworkSettings:
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 600
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = 0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class ForwardPass(NamedTuple):
    """Activations from a forward pass. ``pooled`` and ``scores`` are per bag; the rest are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class Network(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Run the forward pass. Each bag must be non-empty, with its instances stored contiguously."""
        offsets = np.cumsum(bag_sizes) - bag_sizes
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, offsets), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        return ForwardPass(
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.head + self.head_bias),
        )

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> "Network":
        """Return the gradient of the mean bag-level cross-entropy loss."""
        encoded, content, gate, attention, pooled, scores = self.forward(
            instances, bag_sizes
        )
        errors = (scores - labels) / len(labels)
        weighted_errors = np.repeat(errors, bag_sizes) * attention
        d_logits = weighted_errors * (
            encoded @ self.head - np.repeat(pooled @ self.head, bag_sizes)
        )
        d_product = np.outer(d_logits, self.attention)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            np.outer(weighted_errors, self.head)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return Network(
            encoder=instances.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=(content * gate).T @ d_logits,
            head=pooled.T @ errors,
            head_bias=errors.sum(keepdims=True),
        )


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    settings: NetworkSettings,
) -> Network:
    """Train with Adam on seeded random mini-batches of bags. With no bags, the network always predicts 0.5."""
    rng = np.random.default_rng(settings.seed)
    encoding_size = settings.encoding_size
    attention_size = settings.attention_size
    network = Network(
        encoder=rng.normal(0, 0.3, (instances.shape[1], encoding_size)),
        encoder_bias=np.zeros(encoding_size),
        content=rng.normal(0, encoding_size**-0.5, (encoding_size, attention_size)),
        gate=rng.normal(0, encoding_size**-0.5, (encoding_size, attention_size)),
        attention=rng.normal(0, attention_size**-0.5, attention_size),
        head=np.zeros(encoding_size),
        head_bias=np.zeros(1),
    )
    if not len(labels):
        return network

    offsets = np.cumsum(bag_sizes) - bag_sizes
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, settings.steps + 1):
        batch = rng.integers(len(labels), size=settings.bags_per_step)
        bag_indices, positions = expand_counts(bag_sizes[batch])
        grads = network.gradient(
            instances[offsets[batch][bag_indices] + positions],
            bag_sizes[batch],
            labels[batch],
        )
        learning_rate = settings.learning_rate * min(
            1, 2 * (1 - (step - 1) / settings.steps)
        )
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad = grad + settings.weight_decay * weights
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    return network
