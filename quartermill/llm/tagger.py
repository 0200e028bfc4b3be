"""A character-level bidirectional LSTM with CRF transitions (Lample et al. 2016), implemented in NumPy.

Arrays are time-major with the batch of windows on the last axis, so every step operates on long contiguous rows. Both
directions run as one stacked matrix product. Tag 0 is outside any span, and tag ``k + 1`` marks entity type ``k``.

Gates and cells use the activation ``x / sqrt(1 + x * x)`` (Carlile et al. 2017). It is shaped like tanh, which would
take longer to compute than the rest of the network combined.
"""

from typing import NamedTuple

import numpy as np

# ASCII characters map to themselves, except that all digits share one symbol. All non-ASCII characters share another.
SYMBOLS = np.array(
    [
        ord("0") if chr(code_point).isdigit() else code_point
        for code_point in range(129)
    ],
    np.uint8,
)
PADDING = ord("\n")

_EMBEDDING_SIZE = 7
_BATCH_WINDOWS = 32
_MAX_GRADIENT_NORM = 5.0
_MAX_ATTEMPTS = 4
_EVAL_WINDOWS = 1024
_TOLERATED_SHARE = 0.05


class Network(NamedTuple):
    embeddings: np.ndarray  # (embedding size, vocabulary size)
    gates: (
        np.ndarray
    )  # (directions, 4 * hidden size, hidden size + embedding size + bias); output, input, forget, cell
    output: np.ndarray  # (directions, tags, hidden size)
    bias: np.ndarray  # (tags, 1)
    transitions: np.ndarray  # (from tag, to tag)


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    return SYMBOLS[np.minimum(code_points, len(SYMBOLS) - 1)]


def viterbi_decode(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window using the Viterbi algorithm."""
    emissions = _emissions(network, _compute_states(network, symbols))
    transitions = network.transitions

    # Skip windows where tag 0 always leads by more than transitions could offset: their best path is all zeros.
    gains = transitions - transitions[0, 0]
    max_gain = max(gains[1:, 1:].max(), gains[0].max() + gains[:, 0].max())
    needs_decoding = (emissions[:, 0] - emissions[:, 1:].max(axis=1) <= max_gain).any(
        axis=0
    )

    scores = emissions.compress(needs_decoding, axis=2)
    tags = np.zeros(symbols.shape, np.int8)
    for position in range(1, len(scores)):
        scores[position] += (
            scores[position - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    path = [scores[-1].argmax(axis=0)]
    for prev_scores in scores[-2::-1]:
        path.append((prev_scores + transitions[:, path[-1]]).argmax(axis=0))
    tags[:, needs_decoding] = path[::-1]
    return tags


def train(
    symbols: np.ndarray,
    tags: np.ndarray,
    num_entity_types: int,
    hidden_size: int,
    steps: int,
    learning_rate: float,
    seed: int,
    padding: tuple[int, int] = (0, 0),
) -> Network:
    """Train by maximising the tag likelihood with Adam. Empty input yields a network that tags nothing.

    With some initialisations, a network this small fits the unpadded windows but confuses similar entity types once
    ``padding`` is added around them. Each fit is therefore evaluated on padded training windows. If there are too many
    errors, training restarts from new weights, up to ``_MAX_ATTEMPTS`` attempts in total. The best fit is returned.
    """
    rng, attempts = np.random.default_rng(seed), []
    if not symbols.size:
        return init_network(num_entity_types, hidden_size, rng)
    stride = -(-symbols.shape[1] // _EVAL_WINDOWS)
    eval_symbols = np.pad(
        symbols[:, ::stride], (padding, (0, 0)), constant_values=PADDING
    )
    eval_tags = np.pad(tags[:, ::stride], (padding, (0, 0)))
    for _ in range(_MAX_ATTEMPTS):
        network = _train_adam(
            init_network(num_entity_types, hidden_size, rng),
            symbols,
            tags,
            steps,
            learning_rate,
            rng,
        )
        num_errors = (
            (viterbi_decode(network, eval_symbols) != eval_tags).any(axis=0).sum()
        )
        attempts.append((num_errors, network))
        if num_errors <= _TOLERATED_SHARE * eval_tags.any(axis=0).sum():
            break
    return min(attempts, key=lambda attempt: attempt[0])[1]


def _train_adam(
    network: Network,
    symbols: np.ndarray,
    tags: np.ndarray,
    steps: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> Network:
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(symbols.shape[1], size=_BATCH_WINDOWS)
        grads = compute_gradient(network, symbols[:, batch], tags[:, batch])
        clip_divisor = max(
            1.0, np.sqrt(sum((grad**2).sum() for grad in grads)) / _MAX_GRADIENT_NORM
        )
        step_size = (
            learning_rate
            * min(1.0, 2 * (1 - step / steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def init_network(
    num_entity_types: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    """Initialise random weights with varied forget-gate biases, similar letter embeddings and a bias towards tag 0."""
    num_tags = num_entity_types + 1
    input_size = hidden_size + _EMBEDDING_SIZE + 1
    gates = rng.normal(0, 0.5 * input_size**-0.5, (2, 4 * hidden_size, input_size))
    gates[:, 2 * hidden_size : 3 * hidden_size, -1] = np.linspace(0, 1.5, hidden_size)
    embeddings = rng.normal(0, 1, (_EMBEDDING_SIZE, len(SYMBOLS)))
    embeddings[
        :,
        [
            chr(code_point).isalpha() or code_point > 127
            for code_point in range(len(SYMBOLS))
        ],
    ] *= 0.2
    params = (
        embeddings,
        gates,
        np.zeros((2, num_tags, hidden_size)),
        2 * np.eye(num_tags, 1),
        np.zeros((num_tags, num_tags)),
    )
    return Network(*(param.astype(np.float32) for param in params))


def compute_gradient(
    network: Network, symbols: np.ndarray, tags: np.ndarray
) -> Network:
    """Compute the gradient of the batch's mean negative log-likelihood using backpropagation through time."""
    hidden_size, cache = network.output.shape[2], []
    states = _compute_states(network, symbols, cache)
    d_emissions, d_transitions = _crf_gradient(
        _emissions(network, states), network.transitions, tags
    )
    d_emissions_by_direction = np.stack([d_emissions, d_emissions[::-1]], axis=1)
    d_lstm_output = network.output.swapaxes(1, 2) @ d_emissions_by_direction

    gates, cells = map(np.stack, zip(*cache))
    output_gate, input_gate, forget_gate, cell_gate = np.split(gates, 4, axis=2)
    activated_cells = _activation(cells)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    d_hidden_d_cell = output_gate * _activation_derivative(activated_cells)
    sigmoids = gates[:, :, : 3 * hidden_size]
    d_gates = np.concatenate(
        [
            activated_cells,
            cell_gate,
            prev_cells,
            input_gate * _activation_derivative(cell_gate),
        ],
        axis=2,
    )
    d_gates[:, :, : 3 * hidden_size] *= _activation_derivative(2 * sigmoids - 1) / 2
    d_per_gate = d_gates.reshape(len(symbols), 2, 4, hidden_size, -1)
    recurrent_weights = network.gates[:, :, :hidden_size].swapaxes(1, 2).copy()
    d_hidden_next = 0
    d_cell = 0
    for position in reversed(range(len(symbols))):
        d_hidden = d_lstm_output[position] + d_hidden_next
        d_cell = d_cell + d_hidden * d_hidden_d_cell[position]
        d_per_gate[position, :, 0] *= d_hidden
        d_per_gate[position, :, 1:] *= d_cell[:, None]
        d_hidden_next = recurrent_weights @ d_gates[position]
        d_cell = d_cell * forget_gate[position]

    d_features = network.gates[:, :, hidden_size:-1].swapaxes(1, 2) @ d_gates
    d_features = (d_features[:, 0] + d_features[::-1, 1]).swapaxes(0, 1)
    return Network(
        np.stack(
            [
                np.bincount(symbols.ravel(), d_feature.ravel(), len(SYMBOLS))
                for d_feature in d_features
            ]
        ),
        (d_gates @ states[:-1].swapaxes(2, 3)).sum(axis=0),
        (d_emissions_by_direction @ states[1:, :, :hidden_size].swapaxes(2, 3)).sum(
            axis=0
        ),
        d_emissions.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def _compute_states(
    network: Network, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the forward pass and return each step's input: the previous hidden state, the embedding and a bias term of 1.

    If ``cache`` is given, each step's gate activations and cell state are appended to it for backpropagation.
    """
    (seq_len, batch_size), hidden_size = symbols.shape, network.output.shape[2]
    states = np.empty(
        (seq_len + 1, 2, network.gates.shape[2], batch_size), network.gates.dtype
    )
    features = network.embeddings.take(symbols, axis=1).swapaxes(0, 1)
    states[:-1, 0, hidden_size:-1], states[:-1, 1, hidden_size:-1] = (
        features,
        features[::-1],
    )
    states[0, :, :hidden_size], states[:, :, -1] = 0, 1
    cell = np.zeros_like(states[0, :, :hidden_size])
    for position in range(seq_len):
        gates = network.gates @ states[position]
        _activation(gates, out=gates)
        sigmoids = gates[:, : 3 * hidden_size]
        sigmoids *= 0.5
        sigmoids += 0.5
        cell = cell * gates[:, 2 * hidden_size : 3 * hidden_size]
        cell += gates[:, hidden_size : 2 * hidden_size] * gates[:, 3 * hidden_size :]
        np.multiply(
            gates[:, :hidden_size],
            _activation(cell),
            out=states[position + 1, :, :hidden_size],
        )
        if cache is not None:
            cache.append((gates, cell))
    return states


def _activation(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    scale = np.square(values)
    scale += 1
    return np.divide(values, np.sqrt(scale, out=scale), out=out)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``_activation`` from its output."""
    complement = np.maximum(1 - activations**2, 0)
    return complement * np.sqrt(complement)


def _emissions(network: Network, states: np.ndarray) -> np.ndarray:
    hidden_size = network.output.shape[2]
    emissions = network.output[0] @ states[1:, 0, :hidden_size]
    emissions += network.output[1] @ states[:0:-1, 1, :hidden_size]
    emissions += network.bias
    return emissions


def _crf_gradient(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts, divided by the batch size, using forward-backward."""
    exp_emissions = np.exp(
        (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
    )
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty_like(exp_emissions[:, :1])
    for position in range(len(exp_emissions)):
        if position:
            forward[position] *= exp_transitions.T @ forward[position - 1]
        scales[position] = forward[position].sum(axis=0)
        forward[position] /= scales[position]
    exp_emissions /= scales
    for position in reversed(range(1, len(exp_emissions))):
        backward[position - 1] = exp_transitions @ (
            exp_emissions[position] * backward[position]
        )

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(
        axis=0
    )
    d_emissions = np.round(forward * backward - one_hot_tags, 12).astype(
        emissions.dtype
    )
    return (
        d_emissions / tags.shape[1],
        (expected_transitions - observed_transitions) / tags.shape[1],
    )
