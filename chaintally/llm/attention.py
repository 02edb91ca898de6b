"""A single-layer causal self-attention model in NumPy, small enough to train on a full corpus with CPUs.

Each position attends to earlier positions in its window, with a learned relative position bias (Vaswani et al.,
2017; Raffel et al., 2020), followed by a feed-forward layer. A hierarchical softmax with frequent tokens near the
root (Morin and Bengio, 2005) predicts the next token, so the cost is nearly independent of vocabulary size.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from chaintally.llm.texts import lengths_to_offsets, offsets_to_segment_ids

_BRANCHING_FACTOR = 16
# Logits are clipped to this magnitude before exponentiation, which is cheaper than subtracting the row maximum.
_MAX_SCORE = 30


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Windows of `window` tokens slide by `stride` and predict their last `stride` tokens."""

    width: int = 16
    window: int = 32
    stride: int = 24

    def __post_init__(self):
        if not 0 < self.stride <= self.window or self.width < 2 or self.width % 2:
            raise ValueError(
                f"the stride must fit the window, and the width must be even: {self}"
            )


class HuffmanTree:
    """A 16-ary Huffman tree built from token counts.

    `leaf_of` maps tokens to leaf IDs in tree order, so each subtree covers a contiguous range. Row n of
    `edges` holds the first leaf ID under each branch of node n, followed by the exclusive end of the last.
    """

    def __init__(self, counts: np.ndarray):
        num_dummies = (
            -(len(counts) - 1) % (_BRANCHING_FACTOR - 1)
            if len(counts) > 1
            else _BRANCHING_FACTOR - 1
        )
        weights = [*map(float, counts), *[0.0] * num_dummies]
        sizes = [1] * len(counts) + [0] * num_dummies
        leaves = deque(np.argsort(weights, kind="stable").tolist())
        merged = deque()
        children = []
        while leaves or len(merged) > 1:
            min_nodes = [
                min(
                    filter(None, (leaves, merged)), key=lambda queue: weights[queue[0]]
                ).popleft()
                for _ in range(_BRANCHING_FACTOR)
            ]
            children.append(min_nodes)
            merged.append(len(weights))
            weights.append(sum(weights[child] for child in min_nodes))
            sizes.append(sum(sizes[child] for child in min_nodes))

        children = np.array(children)
        first_leaf = np.zeros(len(weights), np.int64)
        self.edges = np.pad(
            np.cumsum(np.array(sizes)[children], axis=1), ((0, 0), (1, 0))
        )
        for node in range(-1, -len(children) - 1, -1):
            self.edges[node] += first_leaf[node]
            first_leaf[children[node]] = self.edges[node, :-1]
        self.leaf_of = first_leaf[: len(counts)].astype(np.min_scalar_type(len(counts)))
        branch_probs = (
            np.array(weights)[children] / np.array(weights[-len(children) :])[:, None]
        )
        self.log_shares = np.log(np.maximum(branch_probs, np.exp(-_MAX_SCORE)))


class Weights(NamedTuple):
    """Views into a flat parameter array. The last hidden unit is fixed at 1, so `branch[:, :, -1]` acts as a bias."""

    embedding: np.ndarray
    query_key: np.ndarray
    distance: np.ndarray
    value: np.ndarray
    feed_forward: np.ndarray
    branch: np.ndarray


class Windows(NamedTuple):
    """Sliding windows over texts. Targets past the end of a text are set to the model's `padding` ID."""

    inputs: np.ndarray
    targets: np.ndarray
    text: np.ndarray

    def batches(
        self, batch_size: int, indices: np.ndarray | None = None
    ) -> Iterator["Windows"]:
        """Yield all windows, or those in `indices`, in evenly sized batches of at most `batch_size`."""
        indices = np.arange(len(self.text)) if indices is None else indices
        for rows in np.array_split(indices, -(-len(indices) // batch_size)):
            yield Windows(*(array.take(rows, axis=0) for array in self))


class AttentionModel:
    """Language model over the leaves of a `HuffmanTree` with the given `edges`. Leaf `end` is both BOS and EOS."""

    def __init__(
        self,
        config: ModelConfig,
        edges: np.ndarray,
        end: int,
        parameters: np.ndarray | None = None,
    ):
        _reuse_freed_memory()
        self.shape = config
        self.edges = edges
        self.end = end
        self.padding = int(edges.max())
        proj_shape = (config.width, config.width)
        self._shapes = Weights(
            (self.padding, config.width),
            proj_shape,
            (config.window,),
            proj_shape,
            proj_shape,
            (len(edges), _BRANCHING_FACTOR, config.width),
        )
        self._bounds = lengths_to_offsets([np.prod(shape) for shape in self._shapes])
        self.parameters = (
            np.zeros(self._bounds[-1], np.float32) if parameters is None else parameters
        )
        self.weights = self._views(self.parameters)
        self._distances = np.arange(config.window - config.stride, config.window)[
            :, None
        ] - np.arange(config.window)
        self._pairs_of = np.arange(self.padding * config.width // 2).reshape(
            self.padding, -1
        )

    @classmethod
    def untrained(
        cls, config: ModelConfig, tree: HuffmanTree, end: int, seed: int
    ) -> "AttentionModel":
        """Initialise a model that predicts the unigram distribution."""
        model = cls(config, tree.edges, end)
        rng = np.random.default_rng(seed)
        model.weights.embedding[:] = rng.normal(0, 0.3, model.weights.embedding.shape)
        for matrix in (
            model.weights.query_key,
            model.weights.value,
            model.weights.feed_forward,
        ):
            matrix[:] = rng.normal(0, 0.5 / config.width**0.5, matrix.shape)
        model.weights.distance[:] = -0.5 * np.abs(np.arange(config.window) - 1)
        model.weights.branch[:, :, -1] = tree.log_shares
        return model

    def _views(self, flat: np.ndarray) -> Weights:
        return Weights(
            *map(np.reshape, np.split(flat, self._bounds[1:-1]), self._shapes)
        )

    def windows(self, leaf_ids: np.ndarray, offsets: np.ndarray) -> Windows:
        """Split texts into windows so that every token, including each text's EOS, is a target exactly once."""
        window = self.shape.window
        stride = self.shape.stride
        lengths = np.diff(offsets)
        context_len = window - stride + 1
        window_offsets = lengths_to_offsets(lengths // stride + 1)
        text_ids = offsets_to_segment_ids(window_offsets)
        # Pad each text with EOS: on the left as initial context, and on the right to a multiple of the stride.
        row_starts = window_offsets * stride + np.arange(len(offsets)) * context_len
        padded = np.full(row_starts[-1], self.end, leaf_ids.dtype)
        for row_start, start, end in zip(
            (row_starts + context_len).tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            padded[row_start : row_start + end - start] = leaf_ids[start:end]
        window_starts = np.arange(len(text_ids)) * stride + text_ids * context_len
        sequences = np.lib.stride_tricks.sliding_window_view(padded, window + 1)[
            window_starts
        ]
        targets = sequences[:, context_len:].copy()
        last_windows = window_offsets[1:] - 1
        targets[last_windows] = np.where(
            np.arange(stride) <= (lengths % stride)[:, None],
            targets[last_windows],
            self.padding,
        )
        return Windows(sequences[:, :-1].copy(), targets, text_ids)

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the total natural log probability of each window's targets."""
        hidden = self._attend(windows.inputs)[0]
        log_probs = _TreePaths(
            self, hidden, windows.targets.ravel()
        ).log_probabilities()
        return log_probs.reshape(windows.targets.shape) @ np.ones(self.shape.stride)

    def gradient(self, windows: Windows) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the targets."""
        flat_grads = np.zeros_like(self.parameters)
        grads = self._views(flat_grads)
        hidden, backward = self._attend(windows.inputs)
        paths = _TreePaths(self, hidden, windows.targets.ravel())
        backward(paths.backward(grads.branch), grads)
        return flat_grads / paths.targets

    def _attend(
        self, inputs: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray, Weights], None]]:
        """Run the forward pass, returning the hidden state before each target and a backpropagation function."""
        weights = self.weights
        width = self.shape.width
        window = self.shape.window
        stride = self.shape.stride
        batch_shape = (len(inputs), stride, -1)
        causal_bias = np.where(
            self._distances >= 0, np.exp(weights.distance[self._distances]), 0
        )

        keys = weights.embedding.take(inputs, axis=0)
        query_embeddings = weights.embedding.take(inputs[:, -stride:].ravel(), axis=0)
        queries = (query_embeddings @ weights.query_key).reshape(batch_shape)
        attention = _exp(queries @ keys.mT)
        attention *= causal_bias
        # Normalise the context vectors instead of the attention weights, as they are narrower than the window.
        scale = _repeat_column(1 / _row_sums(attention.reshape(-1, window)), width)
        context = (attention @ keys).reshape(-1, width)
        context *= scale
        residual = context @ weights.value
        residual += query_embeddings
        hidden = residual @ weights.feed_forward
        relu_mask = hidden > 0
        hidden *= relu_mask
        hidden += residual
        hidden[:, -1] = 1

        def backward(grad_residual: np.ndarray, grads: Weights) -> None:
            grad_residual[:, -1] = 0
            grad_pre_relu = grad_residual * relu_mask
            grads.feed_forward[:] = residual.T @ grad_pre_relu
            grad_residual += grad_pre_relu @ weights.feed_forward.T
            grads.value[:] = context.T @ grad_residual
            grad_context = (grad_residual @ weights.value.T).reshape(batch_shape)
            grad_context *= scale.reshape(batch_shape)
            grad_logits = grad_context @ keys.mT
            grad_logits -= _row_sums(grad_context.reshape(-1, width) * context).reshape(
                batch_shape
            )
            grad_logits *= attention
            grads.distance[:] = np.bincount(
                self._distances.ravel() % window, grad_logits.sum(axis=0).ravel()
            )
            grad_queries = (grad_logits @ keys).reshape(-1, width)
            grads.query_key[:] = query_embeddings.T @ grad_queries
            grad_residual += grad_queries @ weights.query_key.T
            grad_keys = attention.mT @ grad_context
            grad_keys += grad_logits.mT @ queries
            grad_keys[:, -stride:] += grad_residual.reshape(batch_shape)
            self._scatter(grad_keys, inputs, grads.embedding)

        return hidden, backward

    def _scatter(
        self, rows: np.ndarray, leaf_ids: np.ndarray, table: np.ndarray
    ) -> None:
        """Scatter-add `rows` into `table` at `leaf_ids`. Viewing float pairs as complex halves the update count."""
        complex_dtype = np.result_type(table.dtype, np.complex64)
        np.add.at(
            table.view(complex_dtype).ravel(),
            self._pairs_of.take(leaf_ids, axis=0).ravel(),
            rows.view(complex_dtype).ravel(),
        )


class _TreePaths:
    """Hierarchical softmax paths to each target. Targets are sorted, so each node needs one slice and one matmul."""

    def __init__(self, model: AttentionModel, hidden: np.ndarray, targets: np.ndarray):
        leaf_offsets = lengths_to_offsets(np.bincount(targets, minlength=model.padding))
        order = np.argsort(targets, kind="stable")
        self.targets = int(leaf_offsets[model.padding])
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))
        self._hidden = hidden.take(order, axis=0)

        branch_offsets = leaf_offsets[model.edges]
        logit_offsets = lengths_to_offsets(branch_offsets[:, -1] - branch_offsets[:, 0])
        logits = np.empty((logit_offsets[-1], _BRANCHING_FACTOR), hidden.dtype)
        branches = np.repeat(
            np.tile(np.arange(_BRANCHING_FACTOR), len(branch_offsets)),
            np.diff(branch_offsets).ravel(),
        )
        self._chosen = np.arange(0, logits.size, _BRANCHING_FACTOR) + branches
        self._shifts = branch_offsets[:, 0] - logit_offsets[:-1]
        self._visits = np.diff(logit_offsets)
        spans = zip(
            branch_offsets[:, 0].tolist(),
            branch_offsets[:, -1].tolist(),
            logit_offsets.tolist(),
            logit_offsets[1:].tolist(),
        )
        self._visited = [
            (node, weights, slice(start, end), slice(logit_start, logit_end))
            for node, (weights, (start, end, logit_start, logit_end)) in enumerate(
                zip(model.weights.branch, spans)
            )
            if start < end
        ]
        for _, weights, rows, logit_rows in self._visited:
            self._hidden[rows].dot(weights.T, logits[logit_rows])
        self._odds = _exp(logits)
        # Mask the dummy branches, which only the first node is padded with.
        self._odds[: logit_offsets[1]] *= np.diff(model.edges[0]) > 0

    def log_probabilities(self) -> np.ndarray:
        """Return the log probability of each target, or 0 for padding."""
        log_probs = np.log(
            self._odds.take(self._chosen) / _row_sums(self._odds).ravel()
        )
        rows = np.arange(len(log_probs)) + np.repeat(self._shifts, self._visits)
        return np.bincount(rows, log_probs, len(self._hidden)).take(self._places)

    def backward(self, grad_weights: np.ndarray) -> np.ndarray:
        """Write the branch weight gradients to `grad_weights` and return the hidden state gradients."""
        grad_logits = self._odds
        grad_logits *= _repeat_column(1 / _row_sums(grad_logits), _BRANCHING_FACTOR)
        np.subtract.at(grad_logits.ravel(), self._chosen, grad_logits.dtype.type(1))
        grad_hidden = np.zeros_like(self._hidden)
        for node, weights, rows, logit_rows in self._visited:
            node_grad_logits = grad_logits[logit_rows]
            node_grad_hidden = grad_hidden[rows]
            node_grad_logits.T.dot(self._hidden[rows], grad_weights[node])
            node_grad_hidden += node_grad_logits.dot(weights)
        return grad_hidden.take(self._places, axis=0)


def _reuse_freed_memory() -> None:
    """Avoid repeated mmap calls and page faults for NumPy temporaries, which can take a third of the runtime.

    glibc raises its mmap threshold to the largest freed block below 32 MB and reuses blocks up to that size.
    """
    np.empty(31 << 20, np.uint8)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Return row sums as a column vector. For short rows, a matmul is several times faster than `sum`."""
    return (matrix @ np.ones(matrix.shape[1], matrix.dtype))[:, None]


def _repeat_column(column: np.ndarray, width: int) -> np.ndarray:
    """Repeat a column vector `width` times. For short rows, this is faster than broadcasting."""
    return column.ravel().repeat(width).reshape(-1, width)


def _exp(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate `logits`, overwriting the input.

    For float32, approximate exp by writing directly to the float's bits (Schraudolph, 1999). The result is linear
    between powers of two and overestimates by up to 6%, but is normalised by its sum afterwards.
    """
    np.clip(logits, -_MAX_SCORE, _MAX_SCORE, out=logits)
    if logits.dtype != np.float32:
        return np.exp(logits)
    logits *= 2**23 / math.log(2)
    # NumPy casts in place, without a copy, only if the array is 1-D.
    flat = logits.ravel()
    bits = flat.view(np.int32)
    bits[:] = flat
    bits += np.float32(1).view(np.int32)
    return flat.reshape(logits.shape)
