"""The operators of this package, applied to the tables of a folder.

Every function takes a session and the folder, reads whole tables and
returns one row per document, page or piece. Tokenizer files are read from
the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyplan.llm import (decontamination, exact_duplicates, importance, mixing, near_duplicates, packing, periodic_runs,
                            quality_rules, sharding, token_counts, toxicity, url_rules, web_archive)
from supplyplan.llm.scratch import Scratch
from supplyplan.llm.text import TEXTS_PER_BATCH, ascii_lower

TOKEN_LIMIT = 1024
TOXIC_FROM = 0.3
SEPARATOR_ID = 2
SHARDS = [f"shard-{number:03d}" for number in range(256)]
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ARCHIVE_DATE = "2026-01-01T00:00:00Z"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _place_pieces(docs: DataFrame, tokens: Column, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    pieces = packing.cut_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEPARATOR_ID, carry=carry)
    pieces = Scratch(docs.sparkSession, "pieces").write(pieces.select(
        "doc.*", "start", "length", tokens, "doc_tokens", "task", "task_rank"), "pieces", TEXTS_PER_BATCH)
    return packing.assign_sequences(pieces)


def pack(docs: DataFrame) -> DataFrame:
    """Place in fixed-length sequences, and checksum of the ids, of every piece of ``docs``."""
    return _place_pieces(docs, F.crc32("ids").alias("ids_crc32"))


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Place in fixed-length sequences, and the token ids themselves, of every piece of ``docs``.

    Rows may repeat a document; ``copy_id`` is the same for the pieces of one row only.
    """
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("copy_id"))
    return _place_pieces(numbered, F.col("ids"), ("doc_id", "copy_id"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack(_read(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", near_duplicates.fingerprint(F.col("text")).alias("fp"))
    docs = Scratch(spark, "fingerprints").write(docs, "documents", TEXTS_PER_BATCH)
    groups = near_duplicates.near_copy_groups(docs)
    return docs.join(groups.hint("merge"), "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                          F.col("group_id").alias("component_id"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to web archives, read back and assembled into captures."""
    scratch = Scratch(spark, "archives")
    web_archive.write_archives(_read(spark, sf_dir, "pages"), scratch.path("warc"), ARCHIVE_DATE)
    records = scratch.write(web_archive.read_archives(spark, scratch.path("warc"), with_payload=False), "records")
    captures = web_archive.assemble(records).select(
        F.col("metadata")["page-id"].cast("long").alias("page_id"), "response.*", "request", "metadata")
    stored = captures.filter("kind = 'response'").groupBy(F.col("record_id").alias("stored_id")).agg(
        F.max("page_id").alias("stored_page"))
    return captures.join(stored, F.col("refers_to") == F.col("stored_id"), "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), F.col("stored_page").alias("refers_to"),
        F.struct("record_id", "url", "headers", "request", "metadata").alias("capture"))


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Fitted to labelled documents outside the held-out quarter."""
    labels = _read(spark, sf_dir, "labels").filter(~_held_out())
    return toxicity.train(_read(spark, sf_dir, "documents"), labels)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, sf_dir))
    return _read(spark, sf_dir, "documents").select("doc_id", _held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, whether it exceeds the limit, and how many of its characters fit."""
    tokens = token_counts.token_budget(F.col("text"), tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)
    return _read(spark, sf_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("tokens")
    ).select("doc_id", "n_bytes", "tokens.n_tokens", (F.col("tokens.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "tokens.fitting_chars")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule measures and verdict of every document, with its source as the host."""
    return quality_rules.judge(_read(spark, sf_dir, "documents"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of equal texts of every document."""
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))).cast("binary"), 256)
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text", digest.alias("text_sha256"))
    return exact_duplicates.find_copies(docs, carry=["text_sha256"]).select(
        "row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as they lie on their shards."""
    docs, path = _read(spark, sf_dir, "documents"), Scratch(spark, "shards").path("documents")
    sharding.write_shards(docs, SHARDS, path)
    return spark.read.schema(StructType(docs.schema.fields).add("slot", "long").add("shard", "string")).parquet(path)


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of the address rules on every page."""
    return url_rules.judge(_read(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "row.page_id", "host", "path", "rule", "verdict")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix of sources takes of every document."""
    docs = _read(spark, sf_dir, "documents")
    sizes = Scratch(spark, "mix-sizes").write(docs.select("doc_id", *mixing.measure()), "sizes")
    plan = mixing.plan_mix(sizes)
    return sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "size", F.col("words").alias("source_size"), "target", (F.col("size") * mixing.copies()).alias("taken"))


def periodic_documents(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the text without them, for every document."""
    found = periodic_runs.find_runs(docs.select("doc_id", "text"))
    longest = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run: F.when(
        best.isNull() | (run["length"] > best["length"]), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("longest", longest).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        digest(listed).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark, with every document's weight."""
    return importance.resample(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"), carry=["doc_id"]).select(
        "row.doc_id", "n_features", "weight", "score", "rank")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark, and the items these are from."""
    found = decontamination.find_passages(_read(spark, sf_dir, "documents").select("doc_id", "text"),
                                          _read(spark, sf_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
