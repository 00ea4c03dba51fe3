"""The corpus operators applied to the tables of a folder, one function for each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (
    content_sort, forced_cuts, importance_resampling, line_labels, part_codes, secret_scan, set_join, systematic_mix,
    token_blocks, window_packing, word_languages,
)
from stationflow.session import new_run_dir
from stationflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", *columns)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids written in id order, each closed by id 0; place and checksum as read back."""
    path = f"{new_run_dir(spark, 'tokens')}/tokens"
    token_blocks.write_tokens(documents(spark, tables_dir, "text"), tokenizer_file("byte_bpe_50k.json"), path)
    read = token_blocks.read_tokens(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, share of content lines and the verdict for every document."""
    docs = documents(spark, tables_dir, "text")
    model = line_labels.train(docs, read_table(spark, tables_dir, "labels"))
    return line_labels.judge(docs, model, keep=["doc_id"])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document, sources weighing 3, 1, 2 in turn."""
    docs = documents(spark, tables_dir, "text", "source")
    mixed = systematic_mix.mix_sources(docs, weights=(3, 1, 2), share=1.5, cap=2.0, keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    found = forced_cuts.encode(documents(spark, tables_dir, "text"), tokenizer_file("word_bpe_49k.json"), decoded=True, keep=["doc_id"])
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts, of which the one with the largest id stays."""
    found = content_sort.mark_copies(documents(spark, tables_dir, "text"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component among those that share nine tenths of their three-word shingles."""
    return set_join.link_similar(documents(spark, tables_dir, "text"), width=3, top=90, bottom=100)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = documents(spark, tables_dir, "text")
    found = secret_scan.scan(docs, secret_scan.train(docs), keep=["doc_id"])
    kinds = F.transform("base", lambda s: F.substring_index(s, ":", 1))
    counts = [F.size(F.array_remove(kinds, k)) for k in ("assign", "access", "hex")]
    counts = [(F.size("base") - n).cast("long").alias(f"n_{k}") for n, k in zip(counts, ("assign", "access", "hex"))]
    return found.select("doc_id", *counts, F.sha2(F.array_join("base", ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them; ``held_out`` marks the others."""
    docs = documents(spark, tables_dir, "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = word_languages.train(docs.filter(~held_out))
    return word_languages.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model, keep=["doc_id", "held_out"])


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids in sequences of at most 1024; one row for each piece of a document.

    Sequences whose length is a power of two need no padding.
    """
    docs = documents(spark, tables_dir, "text")
    packed = window_packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), size=1024, free=[2 ** n for n in range(10)], keep=["doc_id"])
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's resemblance to the benchmark texts, and the rank of the tenth that is drawn by it."""
    found = importance_resampling.resample(documents(spark, tables_dir, "text"), read_table(spark, tables_dir, "benchmark"), percent=10,
                                           least_words=20, seed="2024", keep=["doc_id"])
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding in four bytes, with its error and that of its label, and the digest of the codebooks."""
    coded, codebooks = part_codes.compress(read_table(spark, tables_dir, "embeddings"), parts=4, entries=256, rounds=4, keep=["vec_id", "label"])
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = part_codes.with_group_error(coded, "label", "label_error")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
