"""The corpus operators applied to whole tables of a folder: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm import (
    decontamination,
    exact_dedup,
    importance,
    language_id,
    mixing,
    page_text,
    personal_data,
    repeats,
    secret_scan,
    sharding,
    simhash,
    token_files,
    web_archives,
)
from chirpflow.session import run_dir
from chirpflow.sources.tables import read_table, read_table_stream

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def held_out(key: Column) -> Column:
    """The quarter of documents that language training never sees; rows without a key are not part of it."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(4)) == 2, F.lit(False))


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the labelled documents that are not held out."""
    docs = _documents(spark, tables_dir)
    model = language_id.train(docs.where(~held_out(docs["doc_id"])))
    found = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), language_id.language_of(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    found = simhash.groups(_documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words inside benchmark passages, and the items these come from."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    leaks = found["leaks"]
    return found.select("doc_id", leaks["n_words"].alias("n_words"), decontamination.n_leaked(leaks).alias("n_hit"),
                        F.size(leaks["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(leaks["items"], ","), 256).alias("items_sha256"),
                        (F.size(leaks["runs"]) > 0).alias("contaminated"))


def text_kind(text: Column) -> Column:
    """A document's topic for mixing, by plain marks: licence text, tables, lists of settings, or prose."""
    return (F.when(text.contains("License") | text.contains("Copyright"), "licence").when(text.contains(" | "), "table")
            .when(text.contains(" = "), "settings").otherwise("prose"))


def _mixing_terms(docs: DataFrame) -> tuple[dict[str, Column], Column]:
    """What documents are mixed by, and their tokens: a quarter of their bytes."""
    return {"source": docs["source"], "lang": docs["lang"], "topic": text_kind(docs["text"])}, F.ceil(F.octet_length(docs["text"]) / 4)


def mixed(docs: DataFrame, into: str = "mix") -> DataFrame:
    """Documents mixed by source, language and topic, a row for each copy: large shares are held back, small ones lifted."""
    return mixing.mix(docs, *_mixing_terms(docs), into=into)


def source_mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cell, tokens, calibrated probability, whether it is sampled, and how often it is wanted and drawn."""
    docs = _documents(spark, tables_dir)
    return mixing.count_copies(docs, *_mixing_terms(docs)).select("doc_id", "mix.*")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token files, and what reading them back gives by document."""
    folder = run_dir(spark, "tokens")
    token_files.write_token_files(_documents(spark, tables_dir), folder, token_files.tokenizer_file(TOKENIZER), END_ID)
    return token_files.read_documents(spark, folder)


def _span_columns(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts by kind, a digest of the spans of these kinds, and all spans as text."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in kinds), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts of the base kinds and all spans as kind:start:end."""
    docs = _documents(spark, tables_dir)
    return _span_columns(docs.select("doc_id", secret_scan.secret_spans(docs).alias("spans")), [r.kind for r in secret_scan.BASE_RULES])


def hilbert_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 40, cut from a Hilbert curve over language, source and length; counts differ by one at most."""
    placed = sharding.assign_shards(_documents(spark, tables_dir), ["lang", "source", "n_chars"], 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stands for its text, found by a stream with lasting state."""
    found = exact_dedup.deduplicate(_documents(spark, tables_dir), read_table_stream(spark, tables_dir, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts of the base kinds and all spans as kind:start:end."""
    docs = _documents(spark, tables_dir)
    return _span_columns(docs.select("doc_id", personal_data.personal_spans(docs).alias("spans")), list(personal_data.BASE_KINDS))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length in code points."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", page_text.text_of(pages).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words: how many, the strongest, and digests of them all and of the text cut to one round of each."""
    found = docs.select("doc_id", repeats.runs_of(docs).alias("found")).select("doc_id", "found.*")
    written = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    top = found.select("*", repeats.strongest(F.col("runs")).alias("top"))
    return top.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                      F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                      F.sha2(F.when(F.size("runs") > 0, F.concat(written, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                      F.sha2("collapsed", 256).alias("collapsed_sha256"))


def importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its rank among the quarter drawn by it."""
    return importance.resample(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def web_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as web archives that keep each payload once, and what reading them back gives by page."""
    fetched, kept = run_dir(spark, "fetched"), run_dir(spark, "archives")
    web_archives.write_responses(read_table(spark, tables_dir, "pages"), fetched)
    web_archives.deduplicate(spark, fetched, kept, "long")
    found = web_archives.read_records(spark, kept)
    return found.select(F.col("key").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))
