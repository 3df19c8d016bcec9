"""From raw documents to token files: language, near duplicates, benchmark leaks, mixing, tokens.

Each stage takes (spark, docs, tables_dir) and returns the documents that go
on, with all their columns, whatever these are called; the last writes the
token files and returns what they hold by document. Null texts count as empty
and go with the first stage, as all without a letter do; rows that share an id
stay or go together. ``run`` writes every stage's result to the shared
folder, so that a lost executor or a failed stage costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm import decontamination, language_id, queries, simhash, token_files
from chirpflow.llm.batches import free_name
from chirpflow.session import run_dir
from chirpflow.sources.tables import read_table


#: Languages that the corpus is to hold, such as {"en", "de"}; None wants every language that the documents' labels name.
WANTED_LANGUAGES: set[str] | None = None


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a wanted language, whatever their label says; a missing label is filled in.

    Texts without any letter are in no language and go.
    """
    name = free_name(docs, "found")
    found = docs.withColumn(name, language_id.language_of(docs, language_id.train(docs))["lang"])
    wanted = F.col(name) != language_id.UNDETERMINED
    if WANTED_LANGUAGES is not None:
        wanted &= F.col(name).isin(*WANTED_LANGUAGES)
    return found.where(wanted).withColumn("lang", F.coalesce("lang", name)).drop(name)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    name = free_name(docs, "leaks")
    found = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"), into=name)
    return found.where(F.size(found[name]["runs"]) == 0).drop(name)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares of tokens; rare documents may be in it repeatedly."""
    name = free_name(docs, "mix")
    found = queries.mixed(docs, name)
    return found.where(found[name]["sampled"]).drop(name)


def to_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token files' content by document."""
    folder = run_dir(spark, "tokens")
    token_files.write_token_files(docs, folder, token_files.tokenizer_file(queries.TOKENIZER), queries.END_ID)
    return token_files.read_documents(spark, folder)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("benchmark_leaks", without_benchmark_leaks),
    ("mixing", mixed_to_targets),
    ("token_files", to_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for n, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{n}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
