"""Toxicity scores from a small recurrent network over characters and words.

Every word enters as a learned vector of the word and the mean of learned
vectors of its three-character pieces (both hashed). Gated recurrent units read
each window of words in both directions, attention weighs their states, and a
logistic unit gives the window's score. A document scores as its worst
window; windows overlap and cover the whole text. Labels are per document, so
training finds every document's worst window with the network as it stands,
learns from those for a few rounds, and looks again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, STRIDE = 64, 48  # words in a window, words from one to the next
WORD_ROWS, PIECE_ROWS, WORD_SIZE, PIECE_SIZE, UNITS, ATTENTION = 1 << 15, 1 << 13, 8, 8, 8, 8
CHUNK_BYTES = 12_000_000
WORDS_AT_ONCE = 50_000  # of the texts counted together before training

Network = dict[str, np.ndarray]


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places starts[0], starts[0] + 1, ... (sizes[0] of them), starts[1], ..."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sums of the ``values`` that share a row number, for rows 0 to n - 1."""
    return np.stack([np.bincount(rows, v, n) for v in values.T], axis=1).astype(np.float32)


class Words:
    """The words of a batch of texts: hashed features of each distinct word, and the texts as word numbers."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        flat = split.flatten()
        encoded = flat.dictionary_encode()
        plain = pc.replace_substring_regex(pc.utf8_lower(encoded.dictionary), "[!-/:-@\\[-`{-~]+", "")
        marked = pc.binary_join_element_wise(pa.scalar("<", pa.large_string()), plain, pa.scalar(">>", pa.large_string()), pa.scalar("", pa.large_string()))
        data = np.frombuffer(b"".join([marked.buffers()[2] or b"", b"\0\0"]), np.uint8).astype(np.uint64)
        bounds = np.frombuffer(marked.buffers()[1], np.int64)[marked.offset:marked.offset + len(marked) + 1] if len(marked) else np.zeros(1, np.int64)
        self.sizes = np.diff(bounds) - 2  # three-character pieces of each word, one at least
        mixed = (data[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ data[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
                 ^ data[2:] * np.uint64(0x165667B19E3779F9)) * np.uint64(0xD6E8FEB86659FD93)
        inside = _ragged(bounds[:-1], self.sizes)
        self.pieces = (mixed[inside] >> np.uint64(64 - 13)).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        place = (np.arange(len(inside)) - np.repeat(self.starts, self.sizes)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        whole = np.add.reduceat(mixed[inside] * place, self.starts) if len(inside) else np.zeros(0, np.uint64)
        self.rows = ((whole * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)).astype(np.int64)
        numbers = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        places = split.offsets.to_numpy() - (split.offsets[0].as_py() if len(split) else 0)
        if len(numbers):  # white space at an end leaves an empty word
            real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
            places = np.concatenate([[0], np.cumsum(real)])[places]
            numbers = numbers[real]
        self.numbers, self.places = numbers, places

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and size (in words) of every window, and the number of its text."""
        sizes = np.diff(self.places)
        each = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
        text = np.repeat(np.arange(len(sizes)), each)
        at = _ragged(np.zeros(len(each), np.int64), each) * STRIDE
        return self.places[text] + at, np.minimum(sizes[text] - at, WINDOW), text

    def inputs(self, net: Network, of: np.ndarray | None = None) -> np.ndarray:
        """The network's input for the distinct words (or those with numbers ``of``)."""
        of = np.arange(len(self.rows)) if of is None else of
        found, step = np.empty((len(of), WORD_SIZE + PIECE_SIZE), np.float32), 50_000
        for k in range(0, len(of), step):
            some = of[k:k + step]
            sizes = self.sizes[some]
            vectors = net["piece"][self.pieces[_ragged(self.starts[some], sizes)]]
            found[k:k + step, WORD_SIZE:] = np.add.reduceat(vectors, np.cumsum(sizes) - sizes) / sizes[:, None]
            found[k:k + step, :WORD_SIZE] = net["word"][self.rows[some]]
        return found


def new_network(seed: int = 7) -> Network:
    draw = np.random.default_rng(seed)
    shape = {"word": (WORD_ROWS, WORD_SIZE), "piece": (PIECE_ROWS, PIECE_SIZE), "attend": (2 * UNITS, ATTENTION),
             "query": (ATTENTION,), "out": (2 * UNITS,), "bias": (1,)}
    for way in ("f", "b"):
        shape |= {f"x{way}": (WORD_SIZE + PIECE_SIZE, 3 * UNITS), f"h{way}": (UNITS, 3 * UNITS), f"c{way}": (3 * UNITS,)}
    net = {k: draw.normal(0, 0.3, s).astype(np.float32) for k, s in shape.items()}
    net["word"] *= 0.1
    for k in ("cf", "cb", "bias"):
        net[k][:] = 0
    return net


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(projected: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, hidden: np.ndarray, backwards: bool, keep: list | None):
    """States (time, window, unit) of one direction. ``projected`` holds each word's share of the gates."""
    steps, n = tokens.shape
    states, h = np.zeros((steps, n, UNITS), np.float32), np.zeros((n, UNITS), np.float32)
    for t in range(steps - 1, -1, -1) if backwards else range(steps):
        live = (t < sizes)[:, None]
        x, u = projected[tokens[t]], h @ hidden
        gates = _sigmoid(x[:, :2 * UNITS] + u[:, :2 * UNITS])
        z, r = gates[:, :UNITS], gates[:, UNITS:]
        new = np.tanh(x[:, 2 * UNITS:] + r * u[:, 2 * UNITS:])
        if keep is not None:
            keep.append((t, h, z, r, new, u[:, 2 * UNITS:], live))
        h = np.where(live, new + z * (h - new), h)
        states[t] = h
    return states


def _pool(net: Network, states: np.ndarray, sizes: np.ndarray):
    hint = np.tanh(states @ net["attend"])
    weight = np.where(np.arange(len(states))[:, None] < sizes, np.exp(hint @ net["query"]), 0)
    weight /= weight.sum(0)
    pooled = np.einsum("tn,tnu->nu", weight, states)
    return hint, weight, pooled, pooled @ net["out"] + net["bias"]


def _tokens(words: Words, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Word numbers by (time, window); places after a window's end repeat its last word and are masked."""
    steps = np.minimum(np.arange(int(sizes.max()))[:, None], sizes - 1)
    return words.numbers[starts + steps]


def window_scores(net: Network, words: Words, starts: np.ndarray, sizes: np.ndarray, block: int = 4096) -> np.ndarray:
    """The logit of every window."""
    inputs, out = words.inputs(net), np.zeros(len(starts), np.float32)
    ways = [(inputs @ net[f"x{w}"] + net[f"c{w}"], net[f"h{w}"], w == "b") for w in "fb"]
    order = np.argsort(-sizes, kind="stable")  # windows of like size together: short ones take few steps
    for k in range(0, len(order), block):
        some = order[k:k + block]
        tokens = _tokens(words, starts[some], sizes[some])
        states = np.concatenate([_run(p, tokens, sizes[some], h, b, None) for p, h, b in ways], axis=2)
        out[some] = _pool(net, states, sizes[some])[3]
    return out


def _gradients(net: Network, words: Words, starts: np.ndarray, sizes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Network:
    """Gradients of the weighted log loss; ``word`` and ``piece`` come as (rows, values)."""
    number = _tokens(words, starts, sizes)
    of, place = np.unique(number, return_inverse=True)
    tokens = place.reshape(number.shape)
    inputs, runs, states = words.inputs(net, of), {}, []
    for w in "fb":
        runs[w] = []
        states.append(_run(inputs @ net[f"x{w}"] + net[f"c{w}"], tokens, sizes, net[f"h{w}"], w == "b", runs[w]))
    states = np.concatenate(states, axis=2)
    hint, weight, pooled, logit = _pool(net, states, sizes)
    d = ((_sigmoid(logit) - labels) * weights / weights.sum()).astype(np.float32)
    grads = {"out": d @ pooled, "bias": d.sum(keepdims=True)}
    d_pooled = d[:, None] * net["out"]
    along = np.einsum("tnu,nu->tn", states, d_pooled)
    d_score = weight * (along - (weight * along).sum(0))
    d_hint = d_score[:, :, None] * net["query"] * (1 - hint * hint)
    grads["query"] = np.einsum("tna,tn->a", hint, d_score)
    grads["attend"] = np.einsum("tnu,tna->ua", states, d_hint)
    d_states = weight[:, :, None] * d_pooled + d_hint @ net["attend"].T
    d_inputs = np.zeros_like(inputs)
    for w, part in (("f", slice(0, UNITS)), ("b", slice(UNITS, None))):
        d_steps = np.zeros((*tokens.shape, 3 * UNITS), np.float32)
        d_hidden, back = np.zeros_like(net[f"h{w}"]), np.zeros((len(starts), UNITS), np.float32)
        for t, h, z, r, new, u, live in reversed(runs[w]):
            back = back + d_states[t][:, part]
            dh = np.where(live, back, 0)
            d_new = dh * (1 - z) * (1 - new * new)
            d_gates = np.concatenate([dh * (h - new) * z * (1 - z), d_new * u * r * (1 - r), d_new], axis=1)
            d_u = np.concatenate([d_gates[:, :2 * UNITS], d_new * r], axis=1)
            d_hidden += h.T @ d_u
            d_steps[t] = d_gates
            back = np.where(live, dh * z, back) + d_u @ net[f"h{w}"].T
        d_word = _sums(tokens.ravel(), d_steps.reshape(-1, 3 * UNITS), len(of))
        grads[f"h{w}"], grads[f"x{w}"], grads[f"c{w}"] = d_hidden, inputs.T @ d_word, d_word.sum(0)
        d_inputs += d_word @ net[f"x{w}"].T
    counts = words.sizes[of]
    grads["word"] = (words.rows[of], d_inputs[:, :WORD_SIZE])
    grads["piece"] = (words.pieces[_ragged(words.starts[of], counts)],
                      np.repeat(d_inputs[:, WORD_SIZE:] / counts[:, None], counts, axis=0))
    return grads


def _surprise(words: Words, target: np.ndarray) -> list[np.ndarray]:
    """For each row of the word table and of the piece table, how much oftener it occurs in texts labelled 1 than chance has it, in deviations.

    Repeats within a text count once. A few texts are counted at a time, as their pieces take far more memory than they do.
    """
    counts = [np.zeros((2, rows)) for rows in (WORD_ROWS, PIECE_ROWS)]  # texts with a row, and those of them labelled 1
    firsts = np.flatnonzero(np.diff(words.places[:-1] // WORDS_AT_ONCE, prepend=-1))
    for first, last in zip(firsts, [*firsts[1:], len(target)]):
        places = words.places[first:last + 1]
        pairs = np.unique(np.repeat(np.arange(first, last), np.diff(places)) * len(words.rows) + words.numbers[places[0]:places[-1]])
        of, word = pairs // len(words.rows), pairs % len(words.rows)
        pieces = words.pieces[_ragged(words.starts[word], words.sizes[word])]
        for found, text, row in zip(counts, (of, np.repeat(of, words.sizes[word])), (words.rows[word], pieces)):
            rows = found.shape[1]
            pairs = np.unique(text * rows + row)
            found += np.bincount(pairs % rows, minlength=rows), np.bincount(pairs % rows, target[pairs // rows], rows)
    return [(ones - texts * target.mean()) / np.sqrt(texts * target.mean() + 1) for texts, ones in counts]


def train(texts: list[str | None], labels: list[int], rounds: int = 14, batch: int = 128, rate: float = 0.01, seed: int = 7) -> Network:
    """Fits the network to whole texts and their labels (0 or 1) with Adam steps."""
    net, draw = new_network(seed), np.random.default_rng(seed)
    words, target = Words(pa.array(texts, pa.large_string())), np.asarray(labels, np.float32)
    starts, sizes, text = words.windows()
    if not len(starts):
        return net
    # A few labels don't suffice to find the telling words from nothing, so the words' vectors start with a hint.
    for name, found in zip(("word", "piece"), _surprise(words, target)):
        net[name][:, 0] = np.clip(found / 4, -2, 2)
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    step = 0
    documents = len(np.unique(text))
    batch = min(batch, max(16, documents // 16))
    for r in range(rounds):
        if r < 2:  # before the network knows anything, any window may be the one that counts
            worst = draw.permutation(len(starts))[:3 * documents]
        elif r % 3 == 2:
            order = np.lexsort((window_scores(net, words, starts, sizes), text))
            worst = order[np.flatnonzero(np.diff(text[order], append=-1))]
        worst = draw.permutation(worst)
        for k in range(0, len(worst), batch):
            some = worst[k:k + batch]
            step += 1
            grads = _gradients(net, words, starts[some], sizes[some], target[text[some]], np.ones(len(some), np.float32))
            pace = rate * min(1.0, 2 * (1 - r / rounds)) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
            for name, g in grads.items():
                first, second = moment[name]
                if isinstance(g, tuple):
                    rows, place = np.unique(g[0], return_inverse=True)
                    g, at = _sums(place, g[1], len(rows)), rows
                else:
                    at = slice(None)
                first[at] = 0.9 * first[at] + 0.1 * g
                second[at] = 0.99 * second[at] + 0.01 * g * g
                net[name][at] -= pace * first[at] / (np.sqrt(second[at]) + 1e-6)
    return net


def text_scores(net: Network, texts: pa.Array) -> np.ndarray:
    """Each text's score (0 to 1): that of its worst window; a text without words scores 0."""
    words = Words(texts)
    starts, sizes, text = words.windows()
    worst = np.full(len(texts), -np.inf)
    if len(starts):
        np.maximum.at(worst, text, window_scores(net, words, starts, sizes))
    return np.where(np.isfinite(worst), _sigmoid(np.where(np.isfinite(worst), worst, 0)), 0.0).astype(np.float64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample: int = 2500, longest: int = 50_000) -> Network:
    """A network fitted on at most ``sample`` documents of each label, chosen by a hash of their key.

    They come to the driver, so texts of over ``longest`` characters are left out, as are rows without a
    label or key. Null and empty texts teach nothing. A document that stands in ``docs`` more than once counts each time.
    Without any rows the network is the untrained one.
    """
    picked = [labels.where(F.col(label) == v).select(key, F.col(label).cast("int").alias("_y"))
              .orderBy(F.xxhash64(key)).limit(sample) for v in (0, 1)]
    short = F.coalesce(F.char_length(text), F.lit(0)) <= longest
    rows = docs.select(key, text).where(short).join(F.broadcast(picked[0].union(picked[1])), key).orderBy(F.xxhash64(key, text)).toPandas()
    return train(rows[text].tolist(), rows["_y"].tolist())


def with_toxicity(df: DataFrame, net: Network, text: str = "text", name: str = "score") -> DataFrame:
    """Adds the score of every whole text, row by row: equal texts have equal scores, null and empty ones 0."""
    model = df.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        size = np.cumsum([len(t or "") for t in texts]) // CHUNK_BYTES
        parts = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(size)) + 1)
        found = [text_scores(model.value, pa.array(texts.iloc[p].tolist(), pa.large_string())) for p in parts if len(p)]
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return df.withColumn(name, score(F.col(text)))
