"""A small causal self-attention language model in numpy, with its gradients.

Every subword has an embedding of its own. One attention head with learned distance biases adds what it
reads from earlier tokens to the current token's embedding. A hierarchical softmax then predicts the next
subword from that: first a group, then a *symbol* within the group. A frequent subword is a symbol by
itself. The others are the leaves of binary trees below the remaining symbols, and each *fork* on the way
has learned weights too. So the probability of every subword depends on the context in its own way, while
a token costs only the logarithm of its rank.

A text is read in windows that overlap. Each predicts its last `stride` tokens, so every token is
predicted exactly once and, past the start of the text, from more than `window - stride` others.

Arrays for arithmetic have the windows of a batch as their last axis, which keeps numpy's inner loops long.
Those that are looked up or reordered have a row per token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from tierwise.llm.texts import RaggedArray, concat_ranges

_WINDOWS_PER_BATCH = 1000
_WINDOWS_PER_SCORING_BATCH = 4000
_WARM_UP_STEPS = 5
_QUERY_RATE = 0.05
_LOGIT_LIMIT = 40


@dataclass(frozen=True)
class ModelShape:
    """The sizes of a model, apart from its vocabulary."""

    window: int = 8
    stride: int = 6
    embedding: int = 12
    head: int = 4
    branches: int = 16

    @property
    def symbols(self) -> int:
        """The number of outcomes of the first two choices."""
        return self.branches**2

    def layout(self, subwords: int) -> dict[str, tuple[int, ...]]:
        """The shape of each part of the weights. One more embedding than there are subwords pads a text's ends."""
        return {
            "query": (self.head, self.embedding),
            "key_value": (2 * self.head, self.embedding),
            "distance_bias": (self.window,),
            "output": (self.embedding, self.head),
            "group": (self.branches, self.embedding),
            "group_bias": (self.branches, 1),
            "member": (self.branches, self.branches, self.embedding),
            "member_bias": (self.branches, self.branches, 1),
            "embedding": (subwords + 1, self.embedding),
            "fork": (subwords, self.embedding),
            "fork_bias": (subwords,),
        }

    def size(self, subwords: int) -> int:
        """The number of weights."""
        return sum(map(math.prod, self.layout(subwords).values()))

    def parts(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Views of the parts of a flat vector of weights."""
        layout = self.layout(
            (len(weights) - self.size(0)) // (self.size(1) - self.size(0))
        )
        pieces = np.split(
            weights, np.cumsum([math.prod(shape) for shape in layout.values()])[:-1]
        )
        return {
            name: piece.reshape(shape)
            for (name, shape), piece in zip(layout.items(), pieces)
        }


@cache
def _build_softmax_tree(symbols: int, subwords: int) -> tuple[np.ndarray, RaggedArray]:
    """For each rank, its symbol and its turns below that: twice the fork's number, plus one towards rarer subwords.

    Three quarters of the symbols are leaves, and later ranks are dealt out to the others in turn. A path
    searches its symbol's subwords by doubling steps and then by halves. A fork has the number of the first
    rank on its rarer side. The padding, which follows the last rank, has a symbol past the last.
    """
    leaves = 3 * symbols // 4
    ranks = np.arange(subwords)
    step = symbols - leaves
    symbol = np.where(ranks < leaves, ranks, leaves + (ranks - leaves) % step)
    place = (ranks - symbol) // step
    low = np.zeros(subwords, int)
    high = np.where(ranks < leaves, 1, -((symbol - subwords) // step))
    levels = []
    while (undecided := high - low > 1).any():
        middle = np.minimum(2 * low + 1, (low + high) // 2)
        rarer = place >= middle
        levels.append(np.where(undecided, 2 * (symbol + step * middle) + rarer, -1))
        low = np.where(rarer, middle, low)
        high = np.where(rarer, high, middle)
    turns = np.array(levels, np.int32).reshape(-1, subwords).T
    return np.append(symbol, symbols), RaggedArray.of_sizes(
        turns[turns >= 0], (turns >= 0).sum(axis=1)
    )


@cache
def _build_target_lookup(branches: int, subwords: int) -> np.ndarray:
    """A column per rank: where its group and its member stand among a position's logits, and its number of turns."""
    symbols, paths = _build_softmax_tree(branches**2, subwords)
    choices = np.stack(
        [
            symbols // branches,
            symbols % branches + branches,
            np.append(paths.sizes(), 0),
        ]
    )
    return choices.astype(np.min_scalar_type(choices.max()))


@dataclass(frozen=True)
class AttentionModel:
    """Flat `weights`, and for each subword id its rank by frequency, by which the weights know it."""

    shape: ModelShape
    weights: np.ndarray
    rank_of: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, shape: ModelShape, seed: int = 0
    ) -> AttentionModel:
        """An untrained model that predicts each id by its add-one frequency, whatever came before."""
        if not 0 < shape.stride <= shape.window or shape.symbols > len(counts):
            raise ValueError(
                "the stride must fit in the window, and there must be an id for every symbol"
            )
        by_rank = np.argsort(-counts, kind="stable")
        smoothed, (symbol_of, turns) = counts[by_rank] + 1.0, _build_softmax_tree(
            shape.symbols, len(counts)
        )

        weights = np.zeros(shape.size(len(counts)), np.float32)
        parts = shape.parts(weights)
        random = np.random.default_rng(seed)
        for name in ("embedding", "key_value", "output"):
            parts[name][:] = random.normal(0, shape.embedding**-0.5, parts[name].shape)
        parts["distance_bias"][:] = -0.5 * np.abs(np.arange(shape.window) - 1)
        by_group = np.bincount(symbol_of[:-1], smoothed).reshape(
            shape.branches, shape.branches, 1
        )
        parts["group_bias"][:] = np.log(by_group.sum(axis=1) / by_group.sum())
        parts["member_bias"][:] = np.log(by_group / by_group.sum(axis=1, keepdims=True))
        by_turn = np.maximum(
            np.bincount(turns.values, smoothed[turns.rows()], 2 * len(counts)), 1
        )
        parts["fork_bias"][:] = np.log(by_turn[1::2] / by_turn[::2])
        return cls(shape, weights, np.argsort(by_rank).astype(np.int32))

    def log10_probabilities(self, ids: RaggedArray) -> np.ndarray:
        """The log10 probability of each list of ids."""
        stream, starts = self.lay_out(ids)
        parts = self.shape.parts(self.weights)
        batches = np.array_split(
            starts.values, math.ceil(len(starts.values) / _WINDOWS_PER_SCORING_BATCH)
        )
        per_window = np.concatenate(
            [
                ForwardPass(self.shape, parts, stream, batch).log_likelihoods()
                for batch in batches
            ]
        )
        return starts.holding(per_window).sums(np.float64) / math.log(10)

    def weights_after(
        self, ids: RaggedArray, learning_rate: float, seed: int
    ) -> np.ndarray:
        """The weights after Adam has passed once over every window of `ids`, in random order.

        A step moves only the embeddings and forks that its batch used, so its cost is the same for any vocabulary.
        """
        stream, starts = self.lay_out(ids)
        # An array that was pickled for a task has a copy of its data type, with which `np.add.at` is far slower.
        weights = self.weights.astype(self.weights.dtype.type)
        state = [weights, np.zeros_like(weights), np.zeros_like(weights)]
        views = [self.shape.parts(each) for each in state]
        tables = {
            name: [_view_rows_as_scalars(parts[name]) for parts in views]
            for name in ("embedding", "fork", "fork_bias")
        }
        # Queries learn slowly, or attention locks on to one position before it has found the useful ones.
        rates = np.ones_like(weights)
        self.shape.parts(rates)["query"][:] *= _QUERY_RATE
        steps = math.ceil(len(starts.values) / _WINDOWS_PER_BATCH)
        for step, batch in enumerate(
            np.array_split(
                np.random.default_rng(seed).permutation(starts.values), steps
            ),
            1,
        ):
            common, by_row = ForwardPass(
                self.shape, views[0], stream, batch
            ).sparse_gradient()
            schedule = min(step / _WARM_UP_STEPS, 1 - (step - 1) / steps)
            rate = (
                learning_rate * schedule * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            )
            _adam_step(
                *(each[: len(common)] for each in state),
                common,
                rate * rates[: len(common)],
            )
            for name, (rows, gradient) in by_row.items():
                used = [parts[name].take(rows, axis=0) for parts in views]
                _adam_step(*used, gradient, rate)
                for table, values in zip(tables[name], used):
                    table.put(rows, np.frombuffer(values, table.dtype))
        return weights

    def lay_out(self, ids: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """All texts as one stream of ranks with padding around each, and where each text's windows start."""
        stride = self.shape.stride
        lead = self.shape.window - self.shape.stride + 1
        counts = -(-ids.sizes() // stride)
        room = lead + counts * stride
        begins = np.cumsum(room) - room
        stream = np.full(
            room.sum(), len(self.rank_of), np.min_scalar_type(len(self.rank_of))
        )
        stretches = np.stack(
            [np.full(len(ids), lead), ids.sizes(), room - lead - ids.sizes()], axis=1
        )
        in_text = np.repeat(np.tile([False, True, False], len(ids)), stretches.ravel())
        stream[in_text] = self.rank_of.astype(stream.dtype)[ids.values]
        return stream, RaggedArray.of_sizes(
            np.repeat(begins, counts) + stride * concat_ranges(0, counts), counts
        )


class ForwardPass:
    """The forward pass over a batch of windows, which keeps what the backward pass needs.

    In the subscripts, h runs over the head, q over predicting positions, k over all positions and b
    over the batch.
    """

    def __init__(
        self,
        shape: ModelShape,
        parts: dict[str, np.ndarray],
        stream: np.ndarray,
        starts: np.ndarray,
    ):
        self.shape = shape
        self.parts = parts
        self.batch = len(starts)
        overlap = shape.window - shape.stride
        ranks = stream.take(np.arange(shape.window + 1)[:, None] + starts).astype(
            np.intp
        )
        self.inputs = ranks[:-1].ravel()
        targets = ranks[overlap + 1 :].ravel()
        self._route(targets)
        # Each step uses what the one before has made while that is still in the processor's cache.
        hidden = self._attend()
        self._turn(hidden)
        hidden = self._sorted_with_ones(hidden)
        self._choose(hidden)
        self.hidden = hidden[:, :-1]

    def _route(self, targets: np.ndarray) -> None:
        """Sort the positions by their target's group, padding last, and find the choices that lead to each target."""
        shape = self.shape
        subwords = len(self.parts["fork"])
        choices, (_, paths) = _build_target_lookup(
            shape.branches, subwords
        ), _build_softmax_tree(shape.symbols, subwords)
        self.order = choices[0].take(targets).argsort(kind="stable")
        self.places, positions = np.empty_like(self.order), np.arange(len(targets))
        self.places[self.order] = positions
        targets = targets.take(self.order)
        choices = choices.take(targets, axis=1)
        edges = (
            choices[0]
            .searchsorted(np.arange(shape.branches + 1, dtype=choices.dtype))
            .tolist()
        )
        self.by_group, real = [slice(*edge) for edge in pairwise(edges)], edges[-1]
        self.true_cells = (real * np.arange(2 * shape.branches)).take(
            choices[:2, :real]
        )
        self.true_cells += positions[:real]

        # The positions whose target lies below forks, and one row for each turn on their ways.
        (self.deep,) = (choices[2] > 0).nonzero()
        depths = choices[2].take(self.deep).astype(np.intp)
        self.first_turns, ways = depths.cumsum() - depths, positions[
            : len(depths)
        ].repeat(depths)
        offsets = paths.bounds.take(targets.take(self.deep)) - self.first_turns
        turns = paths.values.take(offsets.take(ways) + np.arange(len(ways)))
        self.forks, self.signs = (turns >> 1).astype(np.intp), (
            1 - 2 * (turns & 1)
        ).astype(self.parts["fork"].dtype)
        self.turning = self.deep.take(ways)

    def _attend(self) -> np.ndarray:
        """The hidden state of each predicting position."""
        shape = self.shape
        parts = self.parts
        overlap = self.shape.window - self.shape.stride
        self.embedded = parts["embedding"].take(self.inputs, axis=0)
        self.current = self.embedded[overlap * self.batch :]
        self.queries = (parts["query"] @ self.current.T).reshape(
            shape.head, shape.stride, -1
        )
        self.keys, self.values = (parts["key_value"] @ self.embedded.T).reshape(
            2, shape.head, shape.window, -1
        )
        self.distances = np.arange(overlap, shape.window)[:, None] - np.arange(
            shape.window
        )
        scores = np.einsum("hqb,hkb->qkb", self.queries, self.keys)
        scores += parts["distance_bias"][self.distances][:, :, None]
        self.attention = _softmax_numerators(scores)
        self.attention[self.distances < 0] = 0
        self.attention *= 1 / self.attention.sum(axis=1, keepdims=True)
        self.read = np.einsum("qkb,hkb->hqb", self.attention, self.values).reshape(
            shape.head, -1
        )
        hidden = self.read.T @ parts["output"].T
        hidden += self.current
        return hidden

    def _sorted_with_ones(self, hidden: np.ndarray) -> np.ndarray:
        """The states by group and without padding. A one follows each, so that a product can add a bias too."""
        extended = np.ones((len(hidden), self.shape.embedding + 1), hidden.dtype)
        _view_rows_as_scalars(extended[:, :-1])[self.places] = _view_rows_as_scalars(
            hidden
        )
        return extended[: self.by_group[-1].stop]

    def _turn(self, hidden: np.ndarray) -> None:
        """Find the chance of each turn at a fork."""
        self.at_forks = hidden.take(self.order.take(self.turning), axis=0)
        self.fork_weights = self.parts["fork"].take(self.forks, axis=0)
        to_rarer = (self.at_forks * self.fork_weights) @ np.ones(
            self.shape.embedding, hidden.dtype
        )
        to_rarer += self.parts["fork_bias"].take(self.forks)
        # The errors of the quick exponential would add up along a path.
        self.turn_chances = 1 / (
            1 + np.exp(np.minimum(self.signs * to_rarer, _LOGIT_LIMIT))
        )

    def _choose(self, extended: np.ndarray) -> None:
        """Find the odds of all groups and of the true group's members, by one product per group."""
        branches = self.shape.branches
        to_logits = np.empty((branches, 2, branches, extended.shape[1]), extended.dtype)
        for choice, name in enumerate(("group", "member")):
            to_logits[:, choice] = np.concatenate(
                [self.parts[name], self.parts[f"{name}_bias"]], axis=-1
            )
        self.to_logits = to_logits.reshape(branches, 2 * branches, -1)
        logits = np.empty((2 * branches, len(extended)), extended.dtype)
        for weights, some in zip(self.to_logits, self.by_group):
            np.matmul(weights, extended[some].T, out=logits[:, some])
        self.odds = _softmax_numerators(logits).reshape(2, branches, len(extended))
        self.totals = self.odds.sum(axis=1)

    def log_likelihoods(self) -> np.ndarray:
        """For each window, the natural log of the probability of the subwords that it predicts."""
        of_group, of_member = self.odds.take(self.true_cells) / self.totals
        chances = np.ones(len(self.order))
        np.multiply(of_group, of_member, out=chances[: len(of_group)], dtype=np.float64)
        chances[self.deep] *= np.multiply.reduceat(
            self.turn_chances.astype(np.float64), self.first_turns
        )
        logs = np.log(
            np.maximum(chances, np.finfo(np.float64).tiny, out=chances), out=chances
        )
        return logs.take(self.places).reshape(-1, self.batch).sum(axis=0)

    def gradient(self) -> np.ndarray:
        """The gradient of the summed negative log likelihood, laid out like the weights. This uses up the pass."""
        common, by_row = self.sparse_gradient()
        whole = np.zeros(self.shape.size(len(self.parts["fork"])), common.dtype)
        whole[: len(common)] = common
        for name, (rows, gradient) in by_row.items():
            self.shape.parts(whole)[name][rows] = gradient
        return whole

    def sparse_gradient(
        self,
    ) -> tuple[np.ndarray, dict[str, tuple[np.ndarray, np.ndarray]]]:
        """The `gradient` of the leading weights, which all subwords share, and that of the other parts' used rows."""
        shape, parts, d = self.shape, self.parts, {}
        d_group, d_member = np.multiply(
            self.odds, 1 / self.totals[:, None], out=self.odds
        )
        np.subtract.at(
            self.odds.ravel(), self.true_cells.ravel(), self.odds.dtype.type(1)
        )
        d_logits = self.odds.reshape(2 * shape.branches, -1)
        d_sorted = np.empty(self.current.shape, self.hidden.dtype)
        d_sorted[len(self.hidden) :] = 0
        to_logits = self.to_logits[:, :, :-1]
        d_to_logits = np.empty(to_logits.shape, to_logits.dtype)
        ones, d["member_bias"] = np.ones(
            len(self.hidden), self.hidden.dtype
        ), np.empty_like(parts["member_bias"])
        for group, some in enumerate(self.by_group):
            np.matmul(d_logits[:, some], self.hidden[some], out=d_to_logits[group])
            np.matmul(d_logits[:, some].T, to_logits[group], out=d_sorted[some])
            np.matmul(d_member[:, some], ones[some], out=d["member_bias"][group, :, 0])
        d["group"], d["member"] = (
            d_to_logits[:, : shape.branches].sum(axis=0),
            d_to_logits[:, shape.branches :],
        )
        d["group_bias"] = d_group @ ones
        # Large arrays go as soon as they are used up, so that the next ones take their place in the cache.
        del d_group, d_member, d_logits, self.odds

        d_turns = self.signs * (1 - self.turn_chances)
        by_turn = np.repeat(d_turns, shape.embedding).reshape(self.at_forks.shape)
        forks, places = _unique_rows_with_inverse(self.forks, len(parts["fork"]))
        by_row = {
            "fork": (
                forks,
                _segment_sum(
                    places,
                    np.multiply(self.at_forks, by_turn, out=self.at_forks),
                    len(forks),
                ),
            ),
            "fork_bias": (
                forks,
                _segment_sum(places, d_turns[:, None], len(forks))[:, 0],
            ),
        }
        _scatter_add(
            d_sorted, self.turning, np.multiply(self.fork_weights, by_turn, out=by_turn)
        )
        del by_turn, self.at_forks, self.fork_weights
        d_hidden = d_sorted.take(self.places, axis=0)
        del d_sorted

        d["output"] = (self.read @ d_hidden).T
        d_read = (parts["output"].T @ d_hidden.T).reshape(self.queries.shape)
        d_scores = np.einsum("hqb,hkb->qkb", d_read, self.values)
        d_scores -= np.einsum("qkb,qkb->qb", d_scores, self.attention)[:, None]
        d_scores *= self.attention
        d["distance_bias"] = np.bincount(
            np.abs(self.distances).ravel(), d_scores.sum(axis=2).ravel()
        )
        d_queries = np.einsum("qkb,hkb->hqb", d_scores, self.keys).reshape(
            shape.head, -1
        )
        d_key_value = np.empty((2, *self.keys.shape), self.keys.dtype)
        np.einsum("qkb,hqb->hkb", d_scores, self.queries, out=d_key_value[0])
        np.einsum("qkb,hqb->hkb", self.attention, d_read, out=d_key_value[1])
        d_key_value = d_key_value.reshape(2 * shape.head, -1)
        d["query"], d["key_value"] = (
            d_queries @ self.current,
            d_key_value @ self.embedded,
        )
        del d_scores, d_read, self.attention, self.queries, self.keys, self.values

        d_embedded = d_key_value.T @ parts["key_value"]
        d_hidden += d_queries.T @ parts["query"]
        d_embedded[-len(d_hidden) :] += d_hidden
        inputs, places = _unique_rows_with_inverse(self.inputs, len(parts["embedding"]))
        by_row["embedding"] = inputs, _segment_sum(places, d_embedded, len(inputs))
        return (
            np.concatenate(
                [np.ravel(d[name]) for name in parts if name in d],
                dtype=self.hidden.dtype,
            ),
            by_row,
        )


def _view_rows_as_scalars(table: np.ndarray) -> np.ndarray:
    """A view in which each row is one element, which numpy moves much faster than the row's numbers."""
    return (
        table
        if table.ndim == 1
        else table.view(f"V{table.shape[1] * table.itemsize}")[:, 0]
    )


def _unique_rows_with_inverse(
    rows: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones among `rows` of a table of that size, and the place of each row among them."""
    seen = np.zeros(size, bool)
    places = np.empty(size, np.intp)
    seen[rows] = True
    (used,) = seen.nonzero()
    places[used] = np.arange(len(used))
    return used, places.take(rows)


def _segment_sum(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` places, the sum of the `rows` that belong to it."""
    sums = np.zeros((size, rows.shape[1]), rows.dtype)
    _scatter_add(sums, places, rows)
    return sums


def _scatter_add(sums: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add `rows` to `sums` at `places`, which may repeat. Read as complex numbers, two columns take one pass."""
    if rows.shape[1] % 2 == 0:
        sums = sums.view(f"c{2 * sums.itemsize}")
        rows = rows.view(f"c{2 * rows.itemsize}")
    for column, values in zip(sums.T, rows.T):
        np.add.at(column, places, values)


def _adam_step(
    weights: np.ndarray,
    mean: np.ndarray,
    square: np.ndarray,
    gradient: np.ndarray,
    rate: float | np.ndarray,
) -> None:
    """One step in place, which also updates the running `mean` and `square` of the gradient."""
    mean += 0.1 * (gradient - mean)
    square += 0.01 * (gradient * gradient - square)
    weights -= rate * mean / (np.sqrt(square) + 1e-3)


def _softmax_numerators(logits: np.ndarray) -> np.ndarray:
    """The numerators of a softmax, in place of `logits`, which are kept from overflowing."""
    if logits.size and max(logits.max(), -logits.min()) > _LOGIT_LIMIT:
        np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    return fast_exp(logits)


def fast_exp(values: np.ndarray) -> np.ndarray:
    """e to the power of `values`, in place. In single precision it is right to about 1%, at a third of the cost.

    Adding to the bits of 1.0 scales it by roughly a power of two (Schraudolph, 1999), and the errors of
    doing so by half the power upwards and downwards nearly cancel in the quotient. A softmax divides by
    the sum of these same numbers, so its probabilities still add up to 1.
    """
    if values.dtype != np.float32:
        return np.exp(values, out=values)
    values *= 2**23 / math.log(4)
    one = np.float32(1).view(np.int32)
    half_power = values.astype(np.int32)
    np.add(one, half_power, out=values.view(np.int32))
    values /= np.subtract(one, half_power, out=half_power).view(np.float32)
    return values
