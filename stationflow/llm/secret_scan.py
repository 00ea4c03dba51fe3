"""Secrets in texts: patterns, and a character convolutional network for what they miss."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.frames import map_texts, saved

log = logging.getLogger(__name__)

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "learned")
KEYWORDS = (b"passw", b"secret", b"token", b"api")
# Runs that the network judges: long, of characters that keys are made of.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Runs that are surely no keys: words, at most with a short number, and numbers, alone or joined as in paths, names and dates.
PLAIN = r"(?:(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}|[0-9]+)"
HARMLESS = re.compile(rf"[/_=+-]*{PLAIN}(?:[/_=+-]+{PLAIN})*[/_=+-]*|[/_=+-]+")
IS_HEX = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))
IS_RUN = bytes(120 if RUN.fullmatch(chr(c) * 16) else 32 for c in range(256))

BEFORE, INSIDE = 24, 40
WIDTH, DEPTH, FILTERS = 5, 8, 24
# Findings that a task learns from at about most, and how often the networks of all tasks are averaged.
TASK_FINDINGS, ROUNDS = 20_000, 4
Span = tuple[int, int, int]


def base_spans(text: str, raw: bytes) -> list[Span]:
    """Pattern matches as (start, place of the kind in ``KINDS``, end), in that order.

    Quick searches of the bytes tell which patterns can match at all.
    """
    found = []
    if any(k in (low := raw.lower()) for k in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if b"x" * 24 in raw.translate(IS_HEX):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, raw: bytes, base: list[Span]) -> list[tuple[int, int]]:
    """Long runs with both a letter and a digit that no pattern has marked."""
    if b"x" * 16 not in raw.translate(IS_RUN):
        return []
    runs = [m.span() for m in RUN.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    return [(a, b) for a, b in runs if not any(s < b and a < e for s, _, e in base)]


def window(text: str, start: int, end: int) -> bytes:
    """The characters before a candidate and its own first ones, one byte each; others than ASCII become 1."""
    shown = text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:min(end, start + INSIDE)].ljust(INSIDE, "\0")
    return shown.encode("ascii", "replace").replace(b"?", b"\1")


def known_keys(text: str, base: list[Span]) -> list[bytes]:
    """Windows of the keys that patterns found, long ones without the keyword or prefix that gave them away.

    So shown, they are like the runs that the network is to judge.
    """
    found = []
    for start, kind, end in base:
        value = ASSIGN.match(text, start).start(2) if kind == 0 else start
        bare = value + 4 if kind == 1 else value
        if bare > start and RUN.fullmatch(text, bare, end) and not HARMLESS.fullmatch(text, bare, end):
            before = text[max(0, start - BEFORE):start]
            found.append(window(before + text[bare:end], len(before), len(before) + end - bare))
        else:
            found.append(window(text, value, end))
    return found


def characters(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1) & 127


@dataclass
class Network:
    """Embedded characters, one convolution, the strongest response of each filter before and inside the candidate, one logit."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5
    precision: float | None = None
    findings: int = 0

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        net = cls(rng.normal(0, 0.5, (128, DEPTH)), rng.normal(0, 0.2, (DEPTH * WIDTH, FILTERS)), np.zeros(FILTERS), np.zeros(2 * FILTERS + 1))
        net.output[:-1] = rng.normal(0, 0.2, 2 * FILTERS)
        return net

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.output]

    def responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shown = self.embedding[codes]
        patches = np.lib.stride_tricks.sliding_window_view(shown, WIDTH, axis=1).reshape(len(codes), -1, DEPTH * WIDTH)
        return patches, np.maximum(patches @ self.filters + self.bias, 0)

    @staticmethod
    def pooled(active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response in either half, and where it was."""
        halves = active[:, :BEFORE - WIDTH + 1], active[:, BEFORE - WIDTH + 1:]
        places = np.stack([halves[0].argmax(axis=1), halves[1].argmax(axis=1) + BEFORE - WIDTH + 1], axis=1)
        return np.take_along_axis(active, places.reshape(len(active), -1, FILTERS), axis=1), places

    def logits(self, codes: np.ndarray) -> np.ndarray:
        top, _ = self.pooled(self.responses(codes)[1])
        return top.reshape(len(codes), -1) @ self.output[:-1] + self.output[-1]

    def calibrated(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * logits + self.shift)))

    def probability(self, windows: list[bytes]) -> np.ndarray:
        return self.calibrated(self.logits(characters(windows)))


def learn(net: Network, codes: np.ndarray, target: np.ndarray, true_share: float, steps: int, rng: np.random.Generator) -> None:
    """Train ``net`` by Adam on labelled findings: ``steps`` batches, more if it takes more to see each finding once."""
    first, second = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    balance = np.where(target > 0, 0.5 / max(true_share, 1e-9), 0.5 / max(1 - true_share, 1e-9))
    size = min(256, len(target))
    steps = max(steps, ceil(len(target) / size))
    order = np.concatenate([rng.permutation(len(target)) for _ in range(ceil(steps * size / len(target)))])
    for step in range(1, steps + 1):
        pick = order[(step - 1) * size:step * size]
        x = codes[pick]
        patches, active = net.responses(x)
        top, places = net.pooled(active)
        flat = top.reshape(len(x), -1)
        error = (1 / (1 + np.exp(-(flat @ net.output[:-1] + net.output[-1]))) - target[pick]) * balance[pick] / len(x)
        back = (error[:, None] * net.output[:-1]).reshape(len(x), 2, FILTERS) * (top > 0)
        spread = np.zeros_like(active)
        np.put_along_axis(spread, places, back, axis=1)
        to_patches = (spread @ net.filters.T).reshape(len(x), -1, DEPTH, WIDTH)
        to_embedding = np.zeros_like(net.embedding)
        for k in range(WIDTH):
            np.add.at(to_embedding, x[:, k:k + to_patches.shape[1]], to_patches[:, :, :, k])
        slopes = [to_embedding, np.tensordot(patches, spread, ([0, 1], [0, 1])), spread.sum(axis=(0, 1)), np.append(error @ flat, error.sum())]
        for w, g, m, v in zip(net.weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)


def calibrate(net: Network, logits: np.ndarray, truth: np.ndarray, counts: np.ndarray, min_recall: float) -> None:
    """Fit probabilities to ``logits`` that so many findings have, and set the threshold and its precision."""
    share = counts / max(1, counts.sum())
    for _ in range(200):
        off = (net.calibrated(logits) - truth) * share
        net.scale -= 0.1 * float((off * logits).sum())
        net.shift -= 0.1 * float(off.sum())
    if truth.any():
        scores = net.calibrated(logits)
        order = np.argsort(scores)
        order = order[truth[order] > 0]
        upto = np.cumsum(counts[order])
        net.threshold = float(scores[order[np.searchsorted(upto, int((1 - min_recall) * upto[-1]), "right")]])
        over = scores >= net.threshold
        net.precision = float((truth * counts)[over].sum() / counts[over].sum())


def fit(windows: list[bytes], truth: list[int], min_recall: float = 0.95, steps: int = 200, seed: int = 7) -> Network | None:
    """A network trained on labelled findings at hand; None without findings of both kinds.

    Three quarters train it by Adam. On the rest its logits are calibrated to
    probabilities by a logistic fit, and the threshold is the highest that
    still finds ``min_recall`` of the true ones; ``precision`` is the share of
    true ones among those that it then finds.
    """
    y = np.array(truth, np.float64)
    if len(y) < 8 or y.min() == y.max():
        return None
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    codes, y = characters(windows)[order], y[order]
    held = np.arange(len(y)) % 4 == 0
    net = Network.fresh(rng)
    net.findings = len(y)
    learn(net, codes[~held], y[~held], y[~held].mean(), steps, rng)
    calibrate(net, net.logits(codes[held]), y[held], np.ones(held.sum()), min_recall)
    return net


def labelled(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every different finding of ``docs`` as ``shown`` to the network, with its ``truth``.

    Keys that the patterns find are the true ones, less what marks them. False ones are long words, paths and numbers. Other runs that no
    pattern marks may be keys or not, so they teach nothing.
    """
    def build():
        def compute(texts):
            out = {"yes": [], "no": []}
            for text in texts:
                raw = text.encode()
                base = base_spans(text, raw)
                runs = [m.span() for m in RUN.finditer(text)] if b"x" * 16 in raw.translate(IS_RUN) else []
                runs = [(a, b) for a, b in runs if HARMLESS.fullmatch(text, a, b) and not any(s < b and a < e for s, _, e in base)]
                out["yes"].append(sorted({w.decode("ascii") for w in known_keys(text, base)}))
                out["no"].append(sorted({window(text, a, b).decode("ascii") for a, b in runs}))
            return out
        return compute

    rows = map_texts(docs, text_col, {"yes": "array<string>", "no": "array<string>"}, build, keep=[])
    found = rows.select(F.explode(F.map_from_arrays(F.array(F.lit(1), F.lit(0)), F.array("yes", "no"))).alias("truth", "windows"))
    return found.select("truth", F.explode("windows").alias("shown")).distinct()


def train(docs: DataFrame, text_col: str = "text", min_recall: float = 0.95, steps: int = 200, seed: int = 7) -> Network | None:
    """The network, fitted as by ``fit`` on every different finding of all documents.

    Findings are dealt by hash to tasks. Each goes on from the common network with all of its findings, and the
    results are averaged to the next common one. The quarter set aside is counted by logit, to a hundredth.
    """
    found = labelled(docs, text_col).withColumn("held", F.pmod(F.xxhash64("shown"), F.lit(4)) == 0)
    found = saved(found, "findings")
    counts = {(r["held"], r["truth"]): r["count"] for r in found.groupBy("held", "truth").count().collect()}
    total, teaching = sum(counts.values()), sum(n for (held, _), n in counts.items() if not held)
    if total < 8 or len({truth for _, truth in counts}) < 2 or not teaching:
        return None
    network = Network.fresh(np.random.default_rng(seed))
    network.findings = total
    share = counts.get((False, 1), 0) / teaching
    tasks = ceil(teaching / TASK_FINDINGS)
    rounds = ROUNDS if tasks > 1 else 1  # a single task has nothing to average
    dealt = found.filter("not held").withColumn("task", F.pmod(F.xxhash64("shown", F.lit(seed)), F.lit(tasks))).repartition(tasks, "task")

    def part(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("shown", "ascending"), ("truth", "ascending")])
        task = rows.column("task")[0].as_py()
        codes = characters([w.encode("ascii") for w in rows.column("shown").to_pylist()])
        learn(network, codes, rows.column("truth").to_numpy().astype(np.float64), share, ceil(steps / rounds), np.random.default_rng([seed, number, task]))
        return pa.table({"task": [task], "n": [len(codes)], "weights": [np.concatenate([w.ravel() for w in network.weights]).tobytes()]})

    for number in range(rounds):
        learnt = sorted(dealt.groupBy("task").applyInArrow(part, "task long, n long, weights binary").collect())
        mean = sum(r["n"] / teaching * np.frombuffer(r["weights"]) for r in learnt)
        for w, new in zip(network.weights, np.split(mean, np.cumsum([w.size for w in network.weights])[:-1])):
            w[:] = new.reshape(w.shape)

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                logits = network.logits(characters([w.encode("ascii") for w in some.column("shown").to_pylist()]))
                yield pa.RecordBatch.from_arrays([some.column("truth"), pa.array(np.floor(100 * np.clip(logits, -100, 100)).astype(np.int64))], names=["truth", "level"])

    aside = found.filter("held").select("truth", "shown").mapInArrow(levels, "truth int, level long")
    aside = np.array(sorted(tuple(r) for r in aside.groupBy("level", "truth").count().collect()), np.float64).reshape(-1, 3)
    calibrate(network, aside[:, 0] / 100, aside[:, 1], aside[:, 2], min_recall)
    log.info("secrets: %d findings, threshold %.3f, precision %s", total, network.threshold, network.precision)
    return network


def scan(docs: DataFrame, network: Network | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: pattern matches, and these with the network's additions, as ``kind:start:end``.

    Kinds are ``assign`` (a value given to a password, secret, token or API
    key), ``access`` (access key ids), ``hex`` (long hexadecimal strings) and
    ``learned``. The network judges every other long run of letters and digits
    with the text before it. Positions count characters, the end is exclusive;
    spans stand in order of start. A missing or empty text has none. Columns
    named like a result are replaced.
    """
    def build():
        def compute(texts):
            out = {"base": [], "spans": []}
            for text in texts:
                raw = text.encode()
                base = base_spans(text, raw)
                more = candidates(text, raw, base) if network else []
                if more:
                    likely = network.probability([window(text, a, b) for a, b in more]) >= network.threshold
                    more = [(a, 3, b) for (a, b), yes in zip(more, likely) if yes]
                out["base"].append([f"{KINDS[k]}:{a}:{b}" for a, k, b in base])
                out["spans"].append([f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(base + more)])
            return out
        return compute

    return map_texts(docs, text_col, {"base": "array<string>", "spans": "array<string>"}, build, keep)
