"""The language of each word, and so of a text, by a linear-chain conditional random field."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.frames import map_texts
from stationflow.llm.set_join import mix
from stationflow.plans.sizing import bounded_broadcast

BUCKETS = 1 << 16
STRETCH = 24
REMEMBERED = 1_000_000
UNKNOWN = "und"
# Stands for the end of a line among words; it is no letter, so it takes no word's place.
LINE_END = "\0"
# Longer runs without a space count as several words, so languages written without spaces have words too.
LONG_RUN = re.compile(r"(\S{40})(?=\S)")


def cut(text: str) -> list[str]:
    """The words of ``text``."""
    return LONG_RUN.sub(r"\1 ", text).split()


def plain(word: str) -> str:
    """``word`` in small letters without what stands around its letters; empty if it has none."""
    word = word.lower()
    if word.isalpha():
        return word
    letters = [i for i, c in enumerate(word) if c.isalpha()]
    return word[letters[0]:letters[-1] + 1] if letters else ""


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all ``words`` end to end, and where those of each word begin.

    With its borders marked, a word has its runs of one to three characters,
    which at a border are beginnings and endings, the first and the last four,
    and itself (the lexicon), in place of the run that is only the first mark.
    Places without a feature hold ``BUCKETS``.
    """
    shown = [f"<{w}>" for w in words]
    codes = np.frombuffer("".join(shown).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.array([len(s) for s in shown])
    ends = np.cumsum(sizes)
    starts, owner = ends - sizes, np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(codes))
    found = np.full((len(codes), 4), BUCKETS)
    run = np.zeros(len(codes), np.uint64)
    for n in range(1, 5):
        run = run[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]
        stop = at[:len(run)] + n
        inside = stop <= ends[owner[:len(run)]]
        if n == 4:
            inside &= (stop - n == starts[owner[:len(run)]]) | (stop == ends[owner[:len(run)]])
        found[:len(run), n - 1][inside] = mix(run[inside] + np.uint64(n)) % np.uint64(BUCKETS)
    place = (at - starts[owner]).astype(np.uint64) << np.uint64(32)
    found[starts, 0] = mix(np.add.reduceat(mix(codes + place), starts)) % np.uint64(BUCKETS)
    return found.ravel(), starts * 4


@dataclass
class WordModel:
    """Weights of the features, with a row of zeros for places without one, and of the moves from word to word."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self):
        return {"languages": self.languages, "weights": self.weights, "moves": self.moves, "known": {}, "scores": None}

    def learn(self, words: set[str]) -> None:
        """Score words not met before; ``known`` gives each one's place in ``scores``, -1 for words without letters."""
        if self.scores is None or len(self.known) > REMEMBERED:
            self.known, self.scores = {LINE_END: -2}, np.zeros((0, len(self.languages)))
        letters = {w: plain(w) for w in words if w not in self.known}
        fresh = sorted({p for p in letters.values() if p and p not in self.known})
        if fresh:
            flat, starts = features(fresh)
            total = np.add.reduceat(self.weights[flat], starts, axis=0)
            self.known.update(zip(fresh, range(len(self.scores), len(self.scores) + len(fresh))))
            self.scores = np.concatenate([self.scores, np.exp(total - total.max(axis=1, keepdims=True))])
        self.known.update({w: self.known[p] if p else -1 for w, p in letters.items()})

    def shares(self, texts: list[str]) -> np.ndarray:
        """For each text, the mean probability of each language over its words; zeros without letters.

        Each line is a chain. Lines stand in order of length, so that their
        forward and backward messages run side by side.
        """
        split = [cut(f"{t}\n".replace("\n", f" {LINE_END} ")) for t in texts]
        self.learn(set().union(*split))
        found = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(s) for s in split])
        line, worded = np.cumsum(found == -2), found >= 0
        total = np.zeros((len(texts), len(self.languages)))
        if not worded.any():
            return total
        found = found[worded]
        _, begin, sizes = np.unique(line[worded], return_index=True, return_counts=True)
        owner = text[worded][begin]
        order = np.argsort(-sizes, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        owner, step = owner[order], np.arange(len(found)) - np.repeat(begin, sizes)
        live = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")  # chains longer than each step
        starts = np.concatenate(([0], np.cumsum(live)))
        emit = np.empty((len(found), len(self.languages)))
        emit[starts[step] + np.repeat(rank, sizes)] = self.scores[found]
        move = np.exp(self.moves)
        ahead = np.empty_like(emit)
        now = np.ones((len(order), len(self.languages)))
        for t in range(len(live)):
            now = now[:live[t]] * emit[starts[t]:starts[t + 1]]
            now /= now.sum(axis=1, keepdims=True)
            ahead[starts[t]:starts[t + 1]] = now
            now = now @ move
        sums, behind = np.zeros((len(order), len(self.languages))), np.ones((len(order), len(self.languages)))
        for t in reversed(range(len(live))):
            n = live[t]
            both = ahead[starts[t]:starts[t + 1]] * behind[:n]
            sums[:n] += both / both.sum(axis=1, keepdims=True)
            back = (behind[:n] * emit[starts[t]:starts[t + 1]]) @ move.T
            behind[:n] = back / back.sum(axis=1, keepdims=True)
        np.add.at(total, owner, sums)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-300)


def fit(texts: list[str], languages: list[str], steps: int = 60, seed: int = 3) -> WordModel:
    """The model of largest conditional likelihood for texts of known languages.

    The texts of each language are laid end to end and cut into stretches of
    words, so short ones teach as well; the last stretch is filled up from the
    beginning. Chains for training are two
    stretches laid end to end, mostly of one language and at times of two, so
    the transitions learn that a language goes on but can change.
    """
    names = sorted(set(languages))
    k = len(names)
    model = WordModel(names, np.zeros((BUCKETS + 1, k)), np.zeros((k, k)))
    rng = np.random.default_rng(seed)
    stretches, label = [], []
    for number, name in enumerate(names):
        words = [p for text, language in zip(texts, languages) if language == name for p in map(plain, cut(text)) if p]
        for i in range(0, len(words), STRETCH):
            stretches.append([words[j % len(words)] for j in range(i, i + STRETCH)])
            label.append(number)
    if k < 2 or len(stretches) < 2:
        return model
    vocabulary = {w: i for i, w in enumerate(sorted({w for s in stretches for w in s}))}
    flat, bounds = features(list(vocabulary))
    owner = np.repeat(np.arange(len(vocabulary)), np.diff(np.append(bounds, len(flat))))
    ids, label = np.array([[vocabulary[w] for w in s] for s in stretches]), np.array(label)
    by_label = np.argsort(label, kind="stable")
    partner = np.empty(len(ids), np.int64)
    partner[by_label] = np.roll(by_label, 1)
    mixed = rng.random(len(ids)) < 0.2
    partner[mixed] = rng.integers(0, len(ids), mixed.sum())
    pairs = np.concatenate([ids, ids[partner]], axis=1)
    y = np.repeat(np.stack([label, label[partner]], axis=1), STRETCH, axis=1)
    truth = np.eye(k)[y]
    stays = np.zeros((k, k))
    np.add.at(stays, (y[:, :-1], y[:, 1:]), 1)
    squares, move_squares = np.full((BUCKETS + 1, k), 1e-8), np.full((k, k), 1e-8)
    for _ in range(steps):
        scores = np.add.reduceat(model.weights[flat], bounds, axis=0)
        emit = np.exp(scores - scores.max(axis=1, keepdims=True))[pairs]
        move = np.exp(model.moves)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, 2 * STRETCH):
            ahead[:, t] = (ahead[:, t - 1] @ move) * emit[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(2 * STRETCH - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * emit[:, t + 1]) @ move.T
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        single = ahead * behind
        single /= single.sum(axis=2, keepdims=True)
        left, right = ahead[:, :-1].reshape(-1, k), (emit[:, 1:] * behind[:, 1:]).reshape(-1, k)
        moved = move * ((left / ((left @ move) * right).sum(axis=1, keepdims=True)).T @ right)
        off = (single - truth).reshape(-1, k) / len(pairs)
        by_word = np.stack([np.bincount(pairs.ravel(), off[:, j], len(vocabulary)) for j in range(k)], axis=1)
        slope = np.stack([np.bincount(flat, by_word[owner, j], BUCKETS + 1) for j in range(k)], axis=1) + 1e-5 * model.weights
        move_slope = (moved - stays) / len(pairs)
        slope[BUCKETS] = 0
        squares += slope ** 2
        move_squares += move_slope ** 2
        model.weights -= 0.1 * slope / np.sqrt(squares)
        model.moves -= 0.1 * move_slope / np.sqrt(move_squares)
    return model


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = 150,
          characters: int = 1200) -> WordModel:
    """The model, fitted on at most ``sample`` documents of each language, chosen by hash of their id.

    Rows without a language or text teach nothing. Of a text, the first ``characters`` are used for training.
    """
    known = docs.select(F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"), F.xxhash64(F.col(f"`{id_col}`")).alias("place"))
    known = known.filter("lang is not null and text is not null")
    # Only documents of small hashes, several times as many as wanted, come together to be ranked.
    share = known.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(4.0 * sample) / F.count(F.lit(1))).alias("share"))
    some = known.join(bounded_broadcast(share), "lang").filter(F.pmod("place", F.lit(1 << 30)) <= F.col("share") * float(1 << 30))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place", "shown"))
    some = some.select("lang", "place", F.substring("text", 1, characters).alias("shown")).withColumn("nth", nth)
    rows = some.filter(F.col("nth") <= sample).orderBy("lang", "nth").collect()
    return fit([r["shown"] for r in rows], [r["lang"] for r in rows])


def predict(docs: DataFrame, model: WordModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, the language that most of each whole text's words speak, and ``score``, its share.

    Forward and backward messages give each word's probabilities; the share is
    their mean. A missing text, or one without letters, is ``und`` with score 0.
    Columns named like a result are replaced.
    """
    def build():
        def compute(texts):
            shares = model.shares(texts) if model.languages else np.zeros((len(texts), 1))
            best, top = shares.argmax(axis=1), np.minimum(shares.max(axis=1), 1.0)
            return {"lang_pred": [model.languages[i] if s > 0 else UNKNOWN for i, s in zip(best, top)], "score": top.tolist()}
        return compute

    return map_texts(docs, text_col, {"lang_pred": "string", "score": "double"}, build, keep)
