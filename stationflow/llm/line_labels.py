"""Quality rules: lines labelled content or boilerplate by a linear-chain conditional random field."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.frames import map_texts

FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
          "base_failed": "boolean", "content_share": "double", "kept": "boolean"}
SPACES = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
FEATURES = 13
MAX_FIT_LINES = 64
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Classes of bytes that a line's features count; bytes of non-ASCII letters count as small letters.
SMALL, CAPITAL, DIGIT, SPACE, SYMBOL, MARK, STOP, OTHER = range(8)
CLASSES = np.full(256, OTHER, np.uint8)
CLASSES[128:] = SMALL
for _group, _bytes in ((SMALL, range(97, 123)), (CAPITAL, range(65, 91)), (DIGIT, range(48, 58)), (SPACE, SPACES.encode()),
                       (SYMBOL, SYMBOLS), (MARK, b"!?=_~^@\\/{}[]+"), (STOP, b".,;:")):
    CLASSES[list(_bytes)] = _group


Model = tuple[np.ndarray, np.ndarray]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words occurring at least twice in the text.

    Hashes of the windows tell at once that a text has no repeated window;
    otherwise windows are numbered exactly, by doubling: pairs, fours, eights.
    """
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + (codes[k:k + n] ^ (codes[k:k + n] >> np.uint64(29)))
    ordered = np.sort(mixed)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    for width in (1, 2, 4):
        ids = np.unique(ids[:-width] * (int(ids.max()) + 1) + ids[width:], return_inverse=True)[1]
    twice = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[WINDOW:] -= twice
    return int((np.cumsum(edges) > 0).sum())


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each line with a word, and the letters and other marks in each."""
    lines = text.split(b"\n")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
    classes = CLASSES[np.frombuffer(text + b"\n", np.uint8)]
    counts = np.stack([np.add.reduceat((classes == c).view(np.int8), starts, dtype=np.int64) for c in range(8)], axis=1).astype(np.float64)
    inked = counts.sum(axis=1) - counts[:, SPACE]
    seen = Counter(lines)
    again = np.fromiter((seen[x] > 1 for x in lines), bool, len(lines))
    full = inked > 0
    counts, inked, again = counts[full], inked[full], again[full]
    letters = np.maximum(counts[:, SMALL] + counts[:, CAPITAL], 1)
    gaps = np.maximum(counts[:, SPACE], 1)
    symbols, marks, stops = (counts[:, c] / gaps for c in (SYMBOL, MARK, STOP))
    features = np.stack([
        np.ones(len(inked)), inked < 20, inked < 60, counts[:, CAPITAL] > 0.3 * letters, counts[:, CAPITAL] > 0.7 * letters,
        counts[:, DIGIT] > 0.3 * inked, symbols > 0.25, symbols > 0.75, marks > 0.25, marks > 0.75, stops > 0.5, stops == 0, again,
    ], axis=1).astype(np.float64)
    return features, inked


def fit(sequences: list[np.ndarray], labels: list[np.ndarray], chained: bool = True, steps: int = 150) -> Model:
    """Weights (feature by label) and transitions (label by label) of largest conditional likelihood.

    Documents are padded to one length and their forward and backward messages
    run side by side; Adam follows the gradient, expected less observed counts.
    Transitions stay 0 unless ``chained``.
    """
    n, longest = len(sequences), max(map(len, sequences))
    x, y, live = np.zeros((n, longest, FEATURES)), np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
    for i, (rows, own) in enumerate(zip(sequences, labels)):
        x[i, :len(rows)], y[i, :len(rows)], live[i, :len(rows)] = rows, own, True
    truth = np.eye(2)[y] * live[:, :, None]
    pairs = live[:, 1:] & live[:, :-1]
    stays = np.zeros((2, 2))
    np.add.at(stays, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    theta = np.zeros(FEATURES * 2 + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, moves = theta[:-4].reshape(FEATURES, 2), theta[-4:].reshape(2, 2)
        scores = x @ weights
        emit, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(moves)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            message = (ahead[:, t - 1] @ move) * emit[:, t]
            ahead[:, t] = message / message.sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            message = (behind[:, t + 1] * emit[:, t + 1]) @ move.T
            behind[:, t] = np.where(live[:, t + 1, None], message / message.sum(axis=1, keepdims=True), 1.0)
        single = ahead * behind
        single = single / single.sum(axis=2, keepdims=True) * live[:, :, None]
        double = ahead[:, :-1, :, None] * move * (emit[:, 1:] * behind[:, 1:])[:, :, None, :]
        double = double / double.sum(axis=(2, 3), keepdims=True) * pairs[:, :, None, None]
        gradient = np.concatenate([np.einsum("nti,ntk->ik", x, single - truth).ravel(), (double.sum(axis=(0, 1)) - stays).ravel() * chained])
        gradient = gradient / live.sum() + 1e-4 * theta
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        theta = theta - 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-4].reshape(FEATURES, 2), theta[-4:].reshape(2, 2)


def fit_documents(sequences: list[np.ndarray], good: list[int]) -> Model:
    """The line model from documents of which only their quality as a whole is known.

    Good documents hold content. Bad ones hold boilerplate among ordinary
    lines: a first fit without transitions, each line bearing its document's
    label, tells their lines apart, and the chain is fitted on what it says.
    Without documents of both kinds every line counts as content.
    """
    both = [(x, q) for x, q in zip(sequences, good) if len(x)]
    if len({q for _, q in both}) < 2:
        return np.zeros((FEATURES, 2)), np.zeros((2, 2))
    rows = [x for x, _ in both]
    weights, _ = fit(rows, [np.full(len(x), q) for x, q in both], chained=False)
    labels = [np.ones(len(x), np.int64) if q else ((x @ weights)[:, 1] >= (x @ weights)[:, 0]).astype(np.int64) for x, q in both]
    return fit(rows, labels)


def decode(features: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest sequence of labels (1 is content) by Viterbi's algorithm; ties go to content."""
    (aa, ab), (ba, bb) = moves.tolist()
    scores = (features @ weights).tolist()
    back, (a, b) = [], scores[0]
    for x, y in scores[1:]:
        to_a, to_b = b + ba >= a + aa, b + bb >= a + ab
        back.append((to_a, to_b))
        a, b = (b + ba if to_a else a + aa) + x, (b + bb if to_b else a + ab) + y
    labels = [b >= a]
    for step in reversed(back):
        labels.append(step[labels[-1]])
    return np.array(labels[::-1], bool)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          sample: int = 600) -> Model:
    """The line model, fitted on at most ``sample`` documents of either ``quality`` (0 or 1), chosen by hash of their id.

    Of a document the fit takes the first ``MAX_FIT_LINES`` lines.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select(F.col(id_col).alias("__id"), F.col("quality").cast("long").alias("quality"))
    chosen = [known.filter(F.col("quality") == q).orderBy(F.xxhash64("__id"), "__id").limit(sample) for q in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1])
    rows = docs.select(F.col(f"`{id_col}`").alias("__id"), F.col(f"`{text_col}`").alias("__t")).join(F.broadcast(chosen), "__id")

    def build():
        def compute(texts):
            found = [line_features(t.encode())[0][:MAX_FIT_LINES] for t in texts]
            return {"lines": [x.astype("<f8").tobytes() for x in found]}
        return compute

    got = sorted(map_texts(rows, "__t", {"lines": "binary"}, build, keep=["__id", "quality"]).collect())
    got = got[:2 * sample]  # copies of an id could bring more
    return fit_documents([np.frombuffer(r["lines"], "<f8").reshape(-1, FEATURES) for r in got], [r["quality"] for r in got])


def judge(docs: DataFrame, model: Model, text_col: str = "text", min_share: float = 0.5,
          keep: list[str] | None = None) -> DataFrame:
    """``docs`` with each whole text's counts, ``content_share`` and whether it is ``kept``.

    Words are runs of anything but ASCII white space. Counted are the words,
    the characters in them, the symbols ``#*$%&|<>``, lines equal to an earlier
    line, and words within repeated windows of eight. A text fails at once with
    under 20 words or over 30% repeated words. Otherwise the model labels its
    lines, and it is kept if lines of content hold ``min_share`` of its ink.

    A missing or empty text has no words, fails and has share 0. Columns named
    like a result are replaced; rows that repeat get equal results.
    """
    weights, moves = model

    def build():
        def compute(texts):
            out = {n: [] for n in FIELDS}
            for text in texts:
                raw = text.encode()
                words = raw.split()
                lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
                repeats = repeated_words(words)
                failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
                share = 0.0
                if words:
                    features, ink = line_features(raw)
                    share = float(ink[decode(features, weights, moves)].sum() / ink.sum())
                row = (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(raw.count, SYMBOLS)), len(lines) - len(set(lines)),
                       repeats, failed, share, not failed and share >= min_share)
                for name, value in zip(FIELDS, row):
                    out[name].append(value)
            return out
        return compute

    return map_texts(docs, text_col, FIELDS, build, keep)
