"""Documents linked by the Jaccard similarity of their word shingles: a size-aware heavy-light join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from stationflow.llm.components import components
from stationflow.llm.frames import map_texts, saved
from stationflow.plans.sizing import bounded_broadcast

# A task compares at most about so many sets, holding about so many shingles in all, with each other.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 3_000_000
# Candidate groups of more sets are first told apart by their rare shingles, learnt from some of the sets.
LARGE_GROUP = 64
PROFILE_SETS = 31
CLASS_RATIO = 1.2
# Rows of a few numbers that every executor may hold to pick out texts, about 100 MB; with more, the texts are shuffled.
PICKED = 2_000_000
# Shingles that a part should have to be listed, if enough parts have them.
TELLING = 3
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_shingles(text: str, width: int) -> np.ndarray:
    """64-bit hashes of the ``width``-word shingles of ``text`` in order, ASCII capitals lowered.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n, size = max(1, len(codes) - width + 1), min(width, len(codes))
    found = np.full(n, size, np.uint64)
    for k in range(size):
        found = mix(found * ODD[k % 3] + codes[k:k + n])
    return found


def shingles(text: str, width: int) -> np.ndarray:
    """The distinct ones of ``word_shingles``, sorted."""
    return np.unique(word_shingles(text, width))


class Scheme:
    """Which keys sets of each size get, so that any two with Jaccard similarity ``top / bottom`` or more share one."""

    def __init__(self, top: int, bottom: int):
        self.top, self.bottom = top, bottom
        self.boundary = next(n for n in range(1, 1000) if self.light_cost(n) > self.heavy_cost(n))

    def overlap(self, n: int, m: int) -> int:
        """Shingles that linked sets of sizes ``n`` and ``m`` must share."""
        return ceil(self.top * (n + m) / (self.top + self.bottom))

    def partners(self, n: int) -> range:
        """Sizes of the sets that one of size ``n`` can link with."""
        return range(-(-self.top * n // self.bottom), self.bottom * n // self.top + 1)

    def light_cost(self, n: int) -> int:
        """Keys when every subset of the needed overlap is one."""
        return sum(comb(n, self.overlap(n, m)) for m in self.partners(n) if self.overlap(n, m) <= min(n, m))

    def heavy_cost(self, n: int) -> int:
        """Keys in the inverted lists, and the shingles sent on to be compared."""
        return self.parts(n) + n

    def parts(self, smaller: int) -> int:
        """Linked sets, the smaller of this size, differ in fewer shingles than this."""
        return (self.bottom - self.top) * smaller // self.top + 1

    @lru_cache(maxsize=None)
    def classes(self, n: int) -> list[tuple[int, int]]:
        """Size classes (number, parts) that may hold the smaller set of a linked pair with a set of size ``n``."""
        found, low, number = [], 1, 0
        while low <= n:
            high = max(low, int(low * CLASS_RATIO))
            if high >= self.partners(n)[0]:
                found.append((number, self.parts(high)))
            low, number = high + 1, number + 1
        return found

    def keys(self, hashes: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Light keys (sharing one is a link) and heavy keys (sharing one makes two sets candidates).

        Small sets give their subsets of the size that a link needs, for each
        possible partner size below the boundary. Sets at or above it, and
        those that could link with one, go to inverted lists. These are not
        lists of single shingles, of which common ones would be endless: the
        range of hashes is cut into more parts than linked sets have
        differences, so that one part at least is equal, and the list of a part
        holds the sets that have all of it alike. Parts of few shingles tell
        little, and empty ones nothing; a set leaves out parts of under three,
        two or one shingles, the most that it can while enough others remain.
        Of two linked sets the one that leaves out more still lists a part that
        is equal in both, and so the other lists it too.
        """
        n = len(hashes)
        light, heavy = [], [np.zeros(0, np.uint64)]
        if n < self.boundary:
            both = np.stack([mix(hashes), mix(hashes ^ ODD[0])])
            for m in self.partners(n):
                need = self.overlap(n, m)
                if m < self.boundary and need <= min(n, m):
                    gone = np.array([both[:, list(c)].sum(axis=1) for c in combinations(range(n), n - need)], np.uint64)
                    light += [f"{min(n, m)}:{max(n, m)}:{a:x}:{b:x}" for a, b in (both.sum(axis=1) - gone).tolist()]
        if n and self.partners(n)[-1] >= self.boundary:
            spread = mix(hashes ^ ODD[1])
            for number, need in self.classes(n):
                parts = need + need // 5 + 1
                part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
                places = part[starts].astype(np.int64)
                sums, counts = np.zeros(parts, np.uint64), np.zeros(parts, np.int64)
                sums[places], counts[places] = np.add.reduceat(spread, starts), np.diff(np.append(starts, n))
                listed = next(f for t in range(TELLING, -1, -1) if len(f := np.flatnonzero(counts >= t)) >= need)
                heavy.append(mix(sums[listed] ^ mix(listed.astype(np.uint64) + np.uint64(number << 40))))
        return light, np.concatenate(heavy)


def near(sets: list[np.ndarray], asks: np.ndarray, answers: np.ndarray, top: int, bottom: int) -> list[tuple[int, int]]:
    """Links between the ``sets`` that ask and those that answer: enough to connect all that are linked.

    The inverted lists of an asking set's shingles are scanned and the hits counted, which
    gives its overlap with every other at once. ``sets`` is emptied.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate(sets)
    sets.clear()
    # Every shingle gets the number of its list; a list is a stretch of ``posting``.
    order = np.argsort(flat)
    flat = flat[order]
    begin = np.flatnonzero(np.concatenate(([True], flat[1:] != flat[:-1])))
    length = np.diff(np.append(begin, len(flat)))
    del flat
    in_list = np.empty(len(order), np.int32)
    in_list[order] = np.repeat(np.arange(len(begin), dtype=np.int32), length)
    posting = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    del order
    ends = np.concatenate(([0], np.cumsum(sizes)))
    label, links = np.arange(len(sizes)), []
    for i in np.flatnonzero(asks):
        lists = in_list[ends[i]:ends[i + 1]]
        lists = lists[length[lists] > 1]
        if not len(lists):
            continue
        a, n = begin[lists], length[lists]
        hits = posting[np.repeat(a - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())]
        shared = np.bincount(hits, minlength=len(sizes))
        linked = answers & (label != label[i]) & (shared > 0)
        linked &= bottom * shared >= top * (sizes + sizes[i] - shared)
        for j in np.flatnonzero(linked):
            if label[j] != label[i]:
                links.append((int(i), int(j)))
                label[label == label[j]] = label[i]
    return links


def star(postings: DataFrame) -> DataFrame:
    """Links ``id`` - ``other`` from every holder of a ``key`` to the key's smallest holder.

    A row here is two numbers, and even a very large group spreads over as many
    keys as its sets have parts.
    """
    least = F.min("id").over(Window.partitionBy("key"))
    return postings.select("id", least.alias("other")).filter("id != other").distinct()


def unlinkable(texts: DataFrame, width: int, top: int, bottom: int) -> DataFrame:
    """The ``id`` of texts with more shingles of their own than a link allows.

    Boilerplate in many documents chains them into large candidate groups.
    But a linked set has all but a few of its shingles in common with one other,
    so a text with more that occur nowhere else in ``texts``, which hold all its possible partners, links with nothing.
    An id with several texts stays.
    """
    def build():
        return lambda found: {"shingle": [shingles(t, width).view(np.int64) for t in found]}

    rows = map_texts(texts.select("id", "text"), "text", {"shingle": "array<long>"}, build).select("id", F.explode("shingle").alias("shingle"))
    own = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).filter("n = 1")
    own = own.groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    sizes = texts.groupBy("id").agg(F.count(F.lit(1)).alias("texts"), F.max("n_shingles").alias("n_shingles")).filter("texts = 1")
    return sizes.join(own, "id").filter(F.col("own") * bottom > F.col("n_shingles") * (bottom - top)).select("id")


def told_apart(texts: DataFrame, width: int, top: int, bottom: int) -> DataFrame:
    """Members of large candidate groups with ``keys`` that linked ones share, and the ``pivot`` that they link with, if any.

    Near copies have most shingles alike, so almost any part of them puts them
    in one list, linked or not. What tells them apart are shingles that few
    have. The shingles of most of a few members count as common and come last
    in the group's order; a set's keys are its first ones in this order, so
    many that linked sets cannot differ in all of them. Any order gives whole
    results; this one gives short lists. The pivot is the member most like the
    common shingles; what links with it is connected at once.
    """
    nth = F.row_number().over(Window.partitionBy("component").orderBy(F.xxhash64("id"), "id"))
    some = texts.select("id", "component").distinct().withColumn("nth", nth).filter(F.col("nth") <= PROFILE_SETS).drop("nth")

    def profile(rows: pa.Table) -> pa.Table:
        sets = [shingles(t, width) for t in rows.column("text").to_pylist()]
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        common = values[2 * counts > len(sets)]
        alike = [len(np.intersect1d(s, common, True)) / max(1, len(np.union1d(s, common))) for s in sets]
        best = int(np.argmax(alike))
        return pa.table({"component": rows.column("component")[:1], "common": [common.tobytes()],
                         "pivot": pa.array([rows.column("id")[best].as_py()], pa.int64()), "pivot_set": [sets[best].tobytes()]})

    profiles = texts.join(some, ["id", "component"]).groupBy("component").applyInArrow(
        profile, "component long, common binary, pivot long, pivot_set binary")
    rows = texts.join(saved(profiles, "profiles"), "component")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"id": [], "n_shingles": [], "pivot": [], "keys": []}
            columns = (batch.column(n).to_pylist() for n in ("id", "text", "component", "common", "pivot", "pivot_set"))
            for ident, text, component, common, pivot, pivot_set in zip(*columns):
                found = shingles(text, width)
                usual = np.isin(found, np.frombuffer(common, np.uint64), assume_unique=True)
                first = np.concatenate([found[~usual], found[usual]])[:len(found) - -(-top * len(found) // bottom) + 1]
                middle = np.frombuffer(pivot_set, np.uint64)
                shared = len(np.intersect1d(found, middle, True))
                out["id"].append(ident)
                out["n_shingles"].append(len(found))
                out["pivot"].append(pivot if bottom * shared >= top * (len(found) + len(middle) - shared) else None)
                out["keys"].append(mix(first ^ mix(np.array([component], np.int64).view(np.uint64))).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(out["id"], pa.int64()), pa.array(out["n_shingles"], pa.int64()), pa.array(out["pivot"], pa.int64()),
                                              pa.array(out["keys"], pa.list_(pa.int64()))], names=list(out))

    rows = rows.select("id", "text", "component", "common", "pivot", "pivot_set")
    return saved(rows.mapInArrow(keys, "id long, n_shingles long, pivot long, keys array<long>"), "told_apart")


def with_roots(groups: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every member, each component's smallest included."""
    roots = groups.select(F.col("component").alias("id"), "component").distinct()
    return groups.select(F.col("node").alias("id"), "component").unionByName(roots)


def dealt(members: DataFrame) -> DataFrame:
    """The comparisons that each member of the candidate groups takes part in: ``id``, ``task``, and whether it ``asks`` or ``answers``.

    Small groups share a task, where all answer and all ask that are not ``joined``: these
    belong together already. The members of a group beyond a task's measure are cut into
    blocks by hash, and so are those that ask; each block of the one kind
    meets each of the other in a task. A large group of near copies mostly answers, so few of its texts are
    copied often.
    """
    def blocks(of: Column) -> Column:
        size = F.greatest(F.count_if(of) / BLOCK_SETS, F.sum(F.when(of, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES)
        return F.greatest(F.ceil(size), F.lit(1))

    measure = members.groupBy("component").agg(blocks(F.lit(True)).alias("answering"), blocks(~F.col("joined")).alias("asking"))
    n, total = members.agg(F.count(F.lit(1)), F.sum("n_shingles")).first()
    # Half full on average, as groups fall into them by hash.
    shared = max(1, ceil(2 * n / BLOCK_SETS), ceil(2 * (total or 0) / BLOCK_SHINGLES))
    cut = members.join(measure, "component")
    small = cut.filter("answering = 1").select(
        "id", F.concat(F.lit("shared:"), F.pmod(F.xxhash64("component"), F.lit(shared))).alias("task"), (~F.col("joined")).alias("asks"), F.lit(True).alias("answers"))

    def part(own: str, other: str, asks: bool) -> DataFrame:
        rows = cut.filter("answering > 1").select("id", "joined", "component", F.pmod(F.xxhash64("id"), F.col(own)).alias(own),
                                                  F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))
        rows = rows.filter(~F.col("joined")) if asks else rows
        return rows.select("id", F.concat_ws(":", "component", "answering", "asking").alias("task"), F.lit(asks).alias("asks"), F.lit(not asks).alias("answers"))

    return small.unionByName(part("answering", "asking", False)).unionByName(part("asking", "answering", True))


def link_similar(docs: DataFrame, width: int = 5, top: int = 80, bottom: int = 100, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: its id, ``n_shingles``, and ``component_id``, the smallest id reachable over links.

    Two documents link when their sets of distinct ``width``-word shingles have
    ``bottom * shared >= top * united``. Equal sets are first joined to one.
    Small sets meet by subsets, large ones in inverted lists (see ``Scheme``);
    the size where one gives way to the other is that where subsets cost more.
    Sharing a subset is a link. From the lists only links to each list's
    smallest member go on; the groups so connected hold every true link. Large
    groups are told apart by their rare shingles. Then sets are compared in
    full, what is still a large group in blocks, each against each. No pairs
    are listed: a block reports only links that connect what was apart.

    Texts without words have no shingles and link with nothing. Rows that share
    an id count as one document with the links of all of them. Rows without an
    id link with nothing and have no component. No rows give no rows.
    """
    scheme = Scheme(top, bottom)
    identified = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def build():
        def compute(texts):
            out = {"n_shingles": [], "same": [], "light": [], "heavy": []}
            for t in texts:
                found = shingles(t, width)
                light, heavy = scheme.keys(found)
                for name, value in zip(out, (len(found), xxh3_128_digest(found.tobytes()) if len(found) else None, light, heavy.view(np.int64))):
                    out[name].append(value)
            return out
        return compute

    fields = {"n_shingles": "long", "same": "binary", "light": "array<string>", "heavy": "array<long>"}
    keyed = saved(map_texts(identified, "text", fields, build, keep=["id"]), "keys")
    sets = keyed.filter("id is not null and same is not null")
    equal = sets.groupBy("same").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    equal = saved(sets.select("id", "same").join(bounded_broadcast(equal, PICKED), "same").filter("id != first"), "equal")
    # Copied to the executors while it can be: a shuffle would move the keys of all sets.
    single = sets.join(bounded_broadcast(equal.select("id", "same"), PICKED), ["id", "same"], "left_anti")
    light = star(single.select("id", F.explode("light").alias("key")))
    groups = saved(with_roots(components(star(single.select("id", F.explode("heavy").alias("key"))))), "groups")
    counts = groups.groupBy("component").agg((F.count(F.lit(1)) > LARGE_GROUP).alias("large"))
    sizes = single.select("id", "n_shingles")
    texts = identified.join(bounded_broadcast(groups.join(counts, "component").join(sizes, "id"), PICKED), "id")
    texts = saved(texts.select("id", "component", "large", "n_shingles", F.coalesce("text", F.lit("")).alias("text")), "candidates")
    texts = texts.join(bounded_broadcast(unlinkable(texts, width, top, bottom), PICKED), "id", "left_anti")
    small = texts.filter(~F.col("large")).select("id", "component", "n_shingles")
    apart = told_apart(texts.filter("large"), width, top, bottom)
    closer = with_roots(components(star(apart.select("id", F.explode("keys").alias("key")))))
    closer = closer.join(apart.select("id", "n_shingles", F.col("pivot").isNotNull().alias("joined")), "id")
    members = saved(small.withColumn("joined", F.lit(False)).unionByName(closer), "members")

    def compare(rows: pa.Table) -> pa.Table:
        sets = [shingles(t.as_py(), width) for t in rows.column("text")]
        ids, asks, answers = (rows.column(c).to_numpy() for c in ("id", "asks", "answers"))
        pairs = ids[np.array(near(sets, asks, answers, top, bottom), np.int64).reshape(-1, 2)]
        return pa.table({"id": pairs[:, 0], "other": pairs[:, 1]})

    verified = texts.select("id", "text").join(bounded_broadcast(dealt(members), PICKED), "id").groupBy("task").applyInArrow(compare, "id long, other long")
    pivots = apart.filter("pivot is not null").select("id", F.col("pivot").alias("other"))
    links = equal.select("id", F.col("first").alias("other")).unionByName(light).unionByName(pivots).unionByName(verified)
    found = components(links)
    return keyed.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
