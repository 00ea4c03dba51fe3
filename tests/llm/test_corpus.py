"""Corpus operators against plain versions on small rows built here. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from stationflow.llm import (
    chat_parts, content_sort, forced_cuts, line_labels, secret_scan, set_join, systematic_mix, token_blocks, word_languages,
)
from stationflow.llm.frames import saved
from stationflow.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
WORDS = [f"{a}{b}{c}" for a in ("ba", "co", "du", "fi") for b in ("lo", "mi", "ra") for c in ("n", "st", "ver", "x")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n))


def rows() -> list[tuple]:
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), None, "", " \n ", "one two", "one two", prose(2, 5000), "日本語 テキスト", "a  b\tc\r\n", "x" * 3000, prose(3, 60)]
    return [(i, t, "en", f"s{i % 3}" if i % 5 else None, "clash") for i, t in enumerate(texts)] + [(2, " ".join(near), "en", "s2", "clash"), (None, base, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.mark.parametrize("frequent", [False, True])
def test_equal_texts_keep_one_row(docs, monkeypatch, frequent):
    if frequent:  # every repeated text is treated as one that would fill a task
        monkeypatch.setattr(content_sort, "SMALL_GROUP", 1)
    for keep, pick in (("smallest", min), ("largest", max)):
        got = content_sort.mark_copies(docs, keep=keep).collect()
        groups = {}
        for i, text, *_ in rows():
            groups.setdefault(text or "", []).append(i)
        assert len(got) == len(rows())
        for r in got:
            ids = groups[r["text"] or ""]
            assert r["group_size"] == len(ids) and r["keep_id"] == pick(i for i in ids if i is not None)
            assert r["text_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
        assert sum(r["kept"] for r in got) == len(groups)


def test_quality_counts_match_plain_versions():
    def repeats(words):
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})

    for seed in range(20):
        rng = random.Random(seed)
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(0, 60))]
        assert line_labels.repeated_words(words) == repeats(words)


def test_line_model_rejects_boilerplate(docs, spark):
    good = [(i, "\n".join(prose(i * 9 + k, 12).capitalize() + "." for k in range(5))) for i in range(40)]
    bad = [(100 + i, "\n".join(prose(i * 7 + k, 12).upper().replace(" ", "!! ") for k in range(5))) for i in range(40)]
    made = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good[:20] + bad[:20]], "doc_id long, quality int")
    judged = line_labels.judge(made, line_labels.train(made, labels)).collect()
    assert all(r["kept"] == (r["doc_id"] < 100) for r in judged)
    plain = line_labels.judge(docs, line_labels.train(made, labels.limit(0))).collect()
    assert len(plain) == len(rows()) and all(r["base_failed"] for r in plain if r["n_words"] < 20)


def test_mix_comes_near_targets_and_repeats(docs):
    got = systematic_mix.mix_sources(docs, weights=(3, 1, 2), share=1.5)
    first, again = (sorted(map(str, got.select("doc_id", "copies", "target").collect())) for _ in range(2))
    assert first == again and len(first) == len(rows())
    sizes = {r["source"]: r["source_size"] for r in got.collect()}
    targets = {r["source"]: r["target"] for r in got.collect()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values())) and all(targets[s] <= 2 * sizes[s] for s in sizes)
    assert all(r["copies"] <= 2 for r in got.collect())
    assert systematic_mix.take(got).count() == sum(r["copies"] for r in got.collect())


def test_bpe_equals_the_library(docs):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in forced_cuts.encode(docs, path, decoded=True).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_files_read_back_in_order(spark, docs):
    from tokenizers import Tokenizer

    path, folder = tokenizer("byte_bpe_50k.json"), new_run_dir(spark, "test-tokens")
    token_blocks.write_tokens(docs, path, folder)
    library, at = Tokenizer.from_file(path), 0
    want = sorted(((i if i is not None else -1, t or "") for i, t, *_ in rows()))
    got = token_blocks.read_tokens(spark, folder).orderBy("start").collect()
    for (i, text), r in zip(want, got, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        assert (r["doc_id"] if r["doc_id"] is not None else -1, r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (i, at, ids)
        at += len(ids)


@pytest.mark.parametrize("ids", [[], [5], [7] * 256, [2**32 - 1, 0] * 200, list(range(1000))])
def test_blocks_round_trip(ids):
    packed = token_blocks.pack(np.array(ids, np.uint32))
    assert token_blocks.unpack(packed).tolist() == ids
    assert token_blocks.unpack(packed, len(ids) // 3, len(ids) // 2).tolist() == ids[len(ids) // 3:len(ids) // 2]


@pytest.mark.parametrize("top", [90, 80])
def test_similar_documents_match_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(set_join, "LARGE_GROUP", 5)
    monkeypatch.setattr(set_join, "BLOCK_SETS", 8)
    rng, made = random.Random(5), []
    for group in range(12):
        base = prose(group, rng.choice([3, 9, 14, 20, 40, 150])).split()
        for _ in range(rng.choice([1, 2, 30])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            made.append((len(made), " ".join(words)))
    made += [(len(made), None), (len(made) + 1, "")]
    sets = {}
    for i, text in made:
        w = (text or "").split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= top * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    found = set_join.link_similar(spark.createDataFrame(made, "doc_id long, text string"), width=3, top=top).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), find(i)) for i, s in sets.items()}


def test_unrelated_sets_share_no_keys():
    scheme = set_join.Scheme(80, 100)
    keys = [set(scheme.keys(set_join.shingles(prose(i, 300), 5))[1].tolist()) for i in range(30)]
    assert sum(len(a & b) for i, a in enumerate(keys) for b in keys[:i]) == 0


def test_chats_read_back_and_record_attachments(spark):
    tricky = r"\0 ### a: </turn>" + "\n <part:image-0>"
    part = lambda kind, **more: {"type": kind} | more
    turns = spark.createDataFrame(
        [(1, 0, "user", [part("text", text=tricky), part("image", uri="u", width=28, height=15)]), (1, 1, "assistant", [part("text", text="é" + tricky)]), (2, None, None, None)],
        f"conv_id long, turn long, role string, parts array<{chat_parts.PART}>")
    chats = chat_parts.format_chats(turns)
    got = {r["conv_id"]: r for r in chats.withColumn("turns", chat_parts.read_turns(F.col("formatted"))).withColumn(
        "loss", chat_parts.read_loss(F.col("formatted"), F.col("loss_spans"))).collect()}
    assert got[1]["loss"] == "é" + tricky and got[1]["turns"][1]["text"] == "é" + tricky
    assert [(a["turn"], a["number"], a["type"], a["tokens"]) for a in got[1]["attachments"]] == [(0, 1, "image", 4)]
    assert [tuple(t) for t in got[2]["turns"]] == [("", "")]


def test_secret_patterns_and_network(docs):
    text = 'é password: "hunter22" token =abc AKIA' + "Q7" * 8 + " " + "0af3" * 6 + " api_key=12345"
    spans = secret_scan.base_spans(text, text.encode())
    assert [secret_scan.KINDS[k] for _, k, _ in spans] == ["assign", "access", "hex"] and text[spans[0][0]:].startswith("password")
    rng = random.Random(1)
    keys = [secret_scan.window(t := f"{prose(i, 2)} key {''.join(rng.choices('abcdefXYZ0123456789', k=30))}", t.rfind(" ") + 1, len(t)) for i in range(200)]
    words = [secret_scan.window(t := f"{prose(i, 2)} {''.join(rng.choices(WORDS, k=5))}", t.rfind(" ") + 1, len(t)) for i in range(200)]
    net = secret_scan.fit(keys[:150] + words[:150], [1] * 150 + [0] * 150)
    assert (net.probability(keys[150:]) >= net.threshold).mean() > 0.8 and (net.probability(words[150:]) >= net.threshold).mean() < 0.2
    assert secret_scan.scan(docs, None).count() == len(rows())


def test_threshold_keeps_the_recall_asked_for():
    rng = random.Random(8)  # keys and harmless runs made up alike, so that only a low threshold finds most keys
    shown = [secret_scan.window(t := "".join(rng.choices("abcdef0123456789", k=30)), 0, len(t)) for _ in range(800)]
    truth = [int(i % 4 == 0) for i in range(800)]
    net = secret_scan.fit(shown, truth)
    assert net.threshold < 0.5 and 0 < net.precision < 0.5
    held = np.random.default_rng(7).permutation(800)[::4]  # what fit sets aside for the threshold
    assert (net.probability(shown)[held][np.array(truth)[held] > 0] >= net.threshold - 1e-9).mean() >= 0.95


def test_network_finds_keys_that_no_pattern_marks(spark):
    rng = random.Random(4)  # all keys are made up for the test
    key = lambda: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=32))
    plain = lambda i: ["/".join(rng.choices(WORDS, k=5)), "".join(rng.choices(WORDS, k=5)), f"2024-01-{10 + i % 20}_" + "_".join(rng.choices(WORDS, k=3))][i % 3]
    made = [(i, f"{prose(i, 8)} {f'api_key={key()}' if i % 3 == 0 else key()} {prose(i + 900, 8)} {plain(i)} {prose(i + 1900, 5)}") for i in range(900)]
    frame = lambda part: spark.createDataFrame(part, "doc_id long, text string")
    held_out = [(i, t) for i, t in made[600:] if i % 3]
    found = secret_scan.scan(frame(held_out), secret_scan.train(frame(made[:600]))).collect()
    runs = {i: [m.span() for m in secret_scan.RUN.finditer(t)] for i, t in held_out}
    hit = [[f"learned:{a}:{b}" in r["spans"] for a, b in runs[r["doc_id"]]] for r in found]
    assert not any(r["base"] for r in found) and np.mean([h[0] for h in hit]) > 0.9 and np.mean([h[1] for h in hit]) < 0.1


def test_network_learns_from_every_finding(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "TASK_FINDINGS", 1500)
    rng = random.Random(6)  # all keys are made up for the test
    key = lambda: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=32))
    texts = [" ".join(f"{prose(9 * i + k, 4)} token={key()} {prose(9 * i + k + 5000, 4)} {'/'.join(rng.choices(WORDS, k=6))}" for k in range(8)) for i in range(250)]
    network = secret_scan.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert network.findings == 2 * 8 * 250
    late = f"{prose(1, 8)} {key()} {prose(2, 8)} {'/'.join(rng.choices(WORDS, k=6))}"
    (a, b), (c, d) = (m.span() for m in secret_scan.RUN.finditer(late))
    judged = network.probability([secret_scan.window(late, a, b), secret_scan.window(late, c, d)]) >= network.threshold
    assert judged.tolist() == [True, False]


def test_languages_of_words(docs):
    parts = {"aa": ["lat", "mor", "tin"], "bb": ["schu", "zwo", "pfe"]}
    write = lambda lang, seed: " ".join("".join(random.Random(seed * 99 + k).choices(parts[lang], k=3)) for k in range(60))
    model = word_languages.fit([write(x, i) for x in parts for i in range(20)], [x for x in parts for _ in range(20)])
    shares = model.shares([write("aa", 77), write("bb", 78), "", "12 34", write("aa", 5) + "\n" + write("bb", 6)])
    assert shares[0][0] > 0.9 and shares[1][1] > 0.9 and not shares[2].any() and not shares[3].any() and 0.3 < shares[4][0] < 0.7
    got = {r["doc_id"]: r for r in word_languages.predict(docs, model).collect()}
    assert got[3]["lang_pred"] == got[4]["lang_pred"] == "und"


def test_languages_without_spaces_and_of_short_texts():
    """Two made-up languages: one writes no spaces, the other short lines."""
    def run(seed, letters, n):
        return "".join(random.Random(seed).choices(letters, k=n))

    japanese, french = [run(i, "かきくけこさしすせ", 300) for i in range(20)], [" ".join(run(i * 9 + k, "aeiourst", 5) for k in range(6)) for i in range(20)]
    model = word_languages.fit(japanese + french, ["ja"] * 20 + ["fr"] * 20)
    late = run(99, "aeiourst", 40) + run(98, "かきくけこさしすせ", 900)  # only what follows the first forty characters tells
    shares = model.shares([run(77, "かきくけこさしすせ", 500), "aorte seuir tosai", late])
    assert [model.languages[i] for i in shares.argmax(axis=1)] == ["ja", "fr", "ja"]


def test_odd_rows_in_the_set_join(docs):
    found = set_join.link_similar(docs).collect()
    assert len(found) == len(rows())
    of = {r["doc_id"]: r["component_id"] for r in found}
    assert of[1] == 0 and of[7] == 6 and of[None] is None and re.fullmatch(r"\d+", str(of[8]))


def test_written_tables_leave_no_shuffle_files(spark):
    def files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in found.split("\n") if "/shuffle_" in f}

    before = files()
    kept = saved(spark.range(1000).repartition(4, "id"), "rows")
    until = time.monotonic() + 10  # files are removed in the background
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
    assert kept.count() == 1000
