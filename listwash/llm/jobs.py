"""The operators applied to the tables of a data folder, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwash.llm import byte_pairs, conversations, decontaminate, jaccard_join, mixing, ngram_scores, quality_rules, repeats, token_files, url_rules, warc
from listwash.session import new_location


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is by the word pairs of all others."""
    return ngram_scores.score(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives, and their records as read back."""
    archives = warc.write_archives(read(spark, data_dir, "pages"), new_location(spark, "warc"))

    def page(field: str) -> Column:
        return F.nullif(F.regexp_extract(field, f"<{warc.URN}(.*)>", 1), F.lit("")).cast("long")

    records = warc.read_archives(archives)
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken so that the sources' words follow their weights."""
    return mixing.mix(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 on four-word shingles."""
    return jaccard_join.near_duplicates(read(spark, data_dir, "documents"), width=4, threshold=0.85)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the edits of the passage."""
    return decontaminate.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts, tokeniser fertility and the verdict on every document."""
    return quality_rules.judge(read(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations that aren't the beginning of a longer one, as chat text."""
    return conversations.render(read(spark, data_dir, "conversations"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 100-byte strings that occur earlier."""
    cut = repeats.cut_repeats(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as token files, described from the files."""
    return token_files.token_table(read(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their URLs.

    ``rule`` is the host and path of the list that decides; where none of the list fits,
    ``name_rule`` is the word or pattern in the host's name that does.
    """
    listed = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    rules = [url_rules.host_rule(verdict, rule) for rule, verdict in listed.items()] + url_rules.unwanted_hosts()
    judged = url_rules.judge_urls(read(spark, data_dir, "pages"), rules)
    in_list = F.col("rule").isin(*listed)
    return judged.select("page_id", "host", "path", F.when(in_list, F.col("rule")).alias("rule"), "verdict", F.when(~in_list, F.col("rule")).alias("name_rule"))


def merged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents encoded by a public vocabulary and decoded again, as digests."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.decode(byte_pairs.encode(read(spark, data_dir, "documents"), ranks), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return tokens.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
