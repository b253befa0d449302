"""Toxicity of texts by a small recurrent network over overlapping windows of words.

A word enters as its own vector, if it is known from training, joined with the
mean vector of its letter trigrams. A bidirectional gated recurrent network reads
each window, attention pools its states, and a logistic unit gives the window's
probability. A text scores as its most toxic window, so length does not dilute
it. Training is plain numpy on a bounded sample of labelled texts; scoring runs in
Arrow batches over every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices, text_bytes, with_fields
from quarry.llm.rolling import RangeHasher

WINDOW_WORDS, WINDOW_STEP = 64, 48
HIDDEN, WORD_SIZE, LETTER_SIZE = 8, 8, 8
LETTER_BUCKETS = 4_096
KNOWN_WORDS = 20_000

# The training sample: at most this many texts of each class, none above this many bytes.
TRAINING_TEXTS, TRAINING_BYTES = 1_600, 8_192

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True


class Words:
    """The words of a column of texts: their hashes, the distinct ones, and where each text's words lie."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        self.data = data = np.concatenate([[32], _LOWER[data], [32]]).astype(np.uint8)
        inside = _IN_WORD[data]
        edge = np.zeros(len(data), bool)
        edge[offsets + 1] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge[1:])) + 1
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge[1:])) + 1
        self.hashes = RangeHasher(data).ranges(starts, ends)
        self.distinct, first, self.place = np.unique(self.hashes, return_index=True, return_inverse=True)
        self.starts, self.ends = starts[first], ends[first]
        self.texts = np.searchsorted(starts, offsets + 1)

    def trigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of all letter trigrams of the distinct words, with a space at both ends, and each word's first one."""
        sizes = self.ends - self.starts
        first = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts - first, sizes) + np.arange(sizes.sum())
        code = [np.where(edge, 32, self.data[at + i]).astype(np.int64) for i, edge in self._edges(at, sizes)]
        return (code[0] * 31 * 31 + code[1] * 31 + code[2]) * 40503 % 65521 % LETTER_BUCKETS, first

    def _edges(self, at: np.ndarray, sizes: np.ndarray):
        return (-1, at == np.repeat(self.starts, sizes)), (0, False), (1, at + 1 == np.repeat(self.ends, sizes))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word positions of all windows (-1 past the end of a text) and the text of each; texts without words have one."""
        counts = np.diff(self.texts)
        many = 1 + np.maximum(0, -(-(counts - WINDOW_WORDS) // WINDOW_STEP))
        text = np.repeat(np.arange(len(counts)), many)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
        at = (self.texts[text] + nth * WINDOW_STEP)[:, None] + np.arange(WINDOW_WORDS)
        return np.where(at < self.texts[text + 1][:, None], at, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(gates: np.ndarray, steps: np.ndarray, mask: np.ndarray, recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (step, window, HIDDEN) of one direction; ``gates`` are the words' input parts, ``steps`` words by step."""
    states = np.zeros((len(steps), steps.shape[1], HIDDEN), np.float32)
    state = np.zeros((steps.shape[1], HIDDEN), np.float32)
    for t, words in enumerate(steps):
        given, own = gates[words], state @ recurrent
        both = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((state, update, reset, new, own[:, 2 * HIDDEN :]))
        state = (new + update * (state - new)) * mask[t]
        states[t] = state
    return states


def _read_back(trace: list, mask: np.ndarray, recurrent: np.ndarray, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input parts, by step, and of the recurrent weights."""
    d_given = np.zeros((len(trace), d_states.shape[1], 3 * HIDDEN), np.float32)
    d_recurrent, d_state = np.zeros_like(recurrent), np.zeros_like(d_states[0])
    for t in range(len(trace) - 1, -1, -1):
        state, update, reset, new, own = trace[t]
        d = (d_states[t] + d_state) * mask[t]
        d_new = d * (1 - update) * (1 - new * new)
        d_update = d * (state - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        d_given[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
        d_own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        d_recurrent += state.T @ d_own
        d_state = d * update + d_own @ recurrent.T
    return d_given, d_recurrent


class Network:
    """The trained weights, and scoring with them."""

    def __init__(self, known: np.ndarray, weights: dict[str, np.ndarray] | None = None, seed: int = 6):
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: (random.standard_normal(shape) * scale).astype(np.float32)
        self.known = known  # sorted hashes; row 0 of the word vectors is for all other words
        self.weights = weights or {
            "words": draw(len(known) + 1, WORD_SIZE, scale=0.05),
            "letters": draw(LETTER_BUCKETS, LETTER_SIZE, scale=0.05),
            "ahead": draw(WORD_SIZE + LETTER_SIZE, 3 * HIDDEN),
            "back": draw(WORD_SIZE + LETTER_SIZE, 3 * HIDDEN),
            "ahead_bias": np.zeros(3 * HIDDEN, np.float32),
            "back_bias": np.zeros(3 * HIDDEN, np.float32),
            "ahead_state": draw(HIDDEN, 3 * HIDDEN),
            "back_state": draw(HIDDEN, 3 * HIDDEN),
            "attention": draw(2 * HIDDEN),
            "out": draw(2 * HIDDEN),
            "out_bias": np.zeros(1, np.float32),
        }

    def inputs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Vectors of the distinct words, and the word rows, letter buckets and first letters they come from."""
        at = np.searchsorted(self.known, words.distinct)
        rows = np.where(self.known[np.minimum(at, len(self.known) - 1)] == words.distinct, at + 1, 0) if len(self.known) else at * 0
        buckets, first = words.trigrams()
        sizes = (words.ends - words.starts)[:, None]
        letters = np.add.reduceat(self.weights["letters"][buckets], first, axis=0) / sizes if len(first) else np.zeros((0, LETTER_SIZE))
        return np.concatenate([self.weights["words"][rows], letters], axis=1).astype(np.float32), rows, buckets, first

    def forward(self, vectors: np.ndarray, steps: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Probabilities of windows; ``steps`` (step, window) are rows of ``vectors``, -1 past the end."""
        w = self.weights
        mask = (steps >= 0)[:, :, None].astype(np.float32)
        gates = {d: np.vstack([vectors @ w[d] + w[f"{d}_bias"], np.zeros(3 * HIDDEN, np.float32)]) for d in ("ahead", "back")}
        traces = {"ahead": None, "back": None} if trace is None else {"ahead": [], "back": []}
        ahead = _read(gates["ahead"], steps, mask, w["ahead_state"], traces["ahead"])
        back = _read(gates["back"], steps[::-1], mask[::-1], w["back_state"], traces["back"])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        weight = np.exp(np.clip(states @ w["attention"], -30, 30)) * mask[:, :, 0]
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if trace is not None:
            trace.update(traces=traces, mask=mask, states=states, weight=weight, pooled=pooled)
        return _sigmoid(pooled @ w["out"] + w["out_bias"])

    def gradients(self, vectors: np.ndarray, steps: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Gradients of the weights and of ``vectors`` for the mean cross-entropy, and its value."""
        w, t = self.weights, {}
        score = self.forward(vectors, steps, t)
        loss = -np.log(np.maximum(np.where(labels == 1, score, 1 - score), 1e-7)).mean()
        d_out = ((score - labels) / len(labels)).astype(np.float32)
        d_pooled = d_out[:, None] * w["out"]
        d_weight = (t["states"] * d_pooled).sum(axis=2)
        d_attention = t["weight"] * (d_weight - (t["weight"] * d_weight).sum(axis=0))
        d_states = t["weight"][:, :, None] * d_pooled + d_attention[:, :, None] * w["attention"]
        grads = {
            "out": t["pooled"].T @ d_out,
            "out_bias": d_out.sum(keepdims=True),
            "attention": np.einsum("tbh,tb->h", t["states"], d_attention),
        }
        d_vectors = np.zeros((len(vectors) + 1, vectors.shape[1]), np.float32)
        for name, order, part in (("ahead", 1, slice(0, HIDDEN)), ("back", -1, slice(HIDDEN, None))):
            d_given, grads[f"{name}_state"] = _read_back(t["traces"][name], t["mask"][::order], w[f"{name}_state"], d_states[::order, :, part])
            flat, rows = d_given.reshape(-1, 3 * HIDDEN), steps[::order].reshape(-1)
            per_word = np.stack([np.bincount(rows + 1, column, len(vectors) + 1)[1:] for column in flat.T], axis=1).astype(np.float32)
            grads[name] = vectors.T @ per_word
            grads[f"{name}_bias"] = per_word.sum(axis=0)
            d_vectors[:-1] += per_word @ w[name].T
        return grads, d_vectors[:-1], float(loss)

    def score(self, column: pa.Array) -> np.ndarray:
        """Per text, the largest probability of its windows."""
        words = Words(column)
        vectors = self.inputs(words)[0]
        at, text = words.windows()
        steps = np.where(at >= 0, np.append(words.place, 0)[at], -1).T
        scores = [self.forward(vectors, steps[:, i : i + 1024]) for i in range(0, steps.shape[1], 1024)]
        best = np.zeros(len(column))
        np.maximum.at(best, text, np.concatenate(scores))
        return best


def train(texts: list[str], labels: list[int], epochs: int = 12, rate: float = 0.01, seed: int = 6) -> Network:
    """Fit a network to labelled texts.

    A toxic text need not be toxic throughout, so each text is trained on its
    most toxic window: first the one whose words lean most to toxic texts, and
    every third epoch anew the one the network scores highest. Clean texts add
    one window drawn at random. Without texts of both classes the untrained
    network is returned.
    """
    labels = np.array(labels, np.int64)
    words = Words(pa.array(texts, pa.string()))
    owner = np.repeat(np.arange(len(labels)), np.diff(words.texts))
    pairs = np.unique(words.place.astype(np.int64) * len(labels) + owner) if len(labels) else np.empty(0, np.int64)
    word, toxic = pairs // max(len(labels), 1), labels[pairs % max(len(labels), 1)]
    used = np.bincount(word, minlength=len(words.distinct))
    in_toxic = np.bincount(word, toxic, len(words.distinct))
    frequent = np.sort(np.argsort(-used, kind="stable")[: min(KNOWN_WORDS, int((used >= max(5, len(labels) / 100)).sum()))])
    network = Network(words.distinct[frequent], seed=seed)
    if len(set(labels.tolist())) < 2:
        return network
    share = labels.mean()
    leaning = np.log((in_toxic + share) / (used - in_toxic + 1 - share)) - np.log(share / (1 - share))
    network.weights["words"][1:, 0] = leaning[frequent] / 4
    at, text = words.windows()
    places = np.where(at >= 0, np.append(words.place, 0)[at], -1)
    lean = np.where(places >= 0, np.maximum(np.append(leaning, 0)[places], 0), 0).sum(axis=1)
    random = np.random.default_rng(seed)
    moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in network.weights.items()}
    highest = lambda values: (order := np.lexsort((-values, text)))[np.unique(text[order], return_index=True)[1]]
    buckets, first = words.trigrams()
    rows = network.inputs(words)[1]
    step = 0
    for epoch in range(epochs):
        if epoch and epoch % 3 == 0:
            vectors = network.inputs(words)[0]
            lean = np.concatenate([network.forward(vectors, places[i : i + 1024].T) for i in range(0, len(places), 1024)])
        chosen = random.permutation(np.concatenate([highest(lean), highest(random.random(len(text)))[labels == 0]]))
        for i in range(0, len(chosen), 128):
            part = chosen[i : i + 128]
            used_words, steps = np.unique(places[part], return_inverse=True)
            steps = steps.reshape(places[part].shape) - (used_words[0] < 0)
            used_words = used_words[used_words >= 0]
            sizes = (words.ends - words.starts)[used_words]
            spread = np.repeat(first[used_words] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            letters = buckets[spread]
            begin = np.cumsum(sizes) - sizes
            w = network.weights
            vectors = np.concatenate(
                [w["words"][rows[used_words]], np.add.reduceat(w["letters"][letters], begin, axis=0) / sizes[:, None]], axis=1
            ).astype(np.float32)
            grads, d_vectors, _ = network.gradients(vectors, steps.T, labels[text[part]])
            grads["words"] = np.zeros_like(w["words"])
            np.add.at(grads["words"], rows[used_words], d_vectors[:, :WORD_SIZE])
            per_letter = np.repeat(d_vectors[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0)
            grads["letters"] = np.stack([np.bincount(letters, c, LETTER_BUCKETS) for c in per_letter.T], axis=1).astype(np.float32)
            step += 1
            for name, grad in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad * grad - square)
                if name in ("words", "letters"):
                    w[name] *= 1 - rate * 0.05
                w[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id") -> Network:
    """Train on at most TRAINING_TEXTS texts of each class, drawn by a hash of ``key``.

    ``labels`` has one row per key. Rows without a label or text, and texts
    above TRAINING_BYTES, are not drawn. Only the drawn texts leave the tasks.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    labels = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    short = docs.where(F.octet_length("text") <= TRAINING_BYTES).select("key")
    order = F.xxhash64("key")
    sample = []
    for value in (0, 1):
        able = labels.where(F.col("label") == value).join(short, "key").select("key")
        drawn = able.orderBy(order, "key").limit(TRAINING_TEXTS).distinct()
        texts = docs.join(F.broadcast(drawn), "key").where(F.octet_length("text") <= TRAINING_BYTES)
        sample += [(row["text"], value) for row in texts.select("text").limit(TRAINING_TEXTS).collect()]
    return train([text for text, _ in sample], [label for _, label in sample])


def score(docs: DataFrame, network: Network, text: str = "text", toxicity: str = "toxicity") -> DataFrame:
    """Add column ``toxicity``, from 0 to 1, to each row. A null or empty text is scored as a window without words."""
    shared = docs.sparkSession.sparkContext.broadcast((network.known, network.weights))
    docs = docs.drop(toxicity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = Network(*shared.value)
        for batch in slices(batches, text):
            scores = trained.score(batch.column(batch.schema.get_field_index(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, toxicity])

    return docs.mapInArrow(run, with_fields(docs.schema, f"`{toxicity}` double"))
