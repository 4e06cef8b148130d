"""Each operator applied to a folder of tables, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.exact_copies import exact_copies
from tabflow.llm.language_model import text_scores
from tabflow.llm.line_quality import line_quality
from tabflow.llm.mixing import count_words, mix_sources
from tabflow.llm.near_duplicates import near_duplicates
from tabflow.llm.neighbours import nearest_neighbours
from tabflow.llm.packing import pack_documents
from tabflow.llm.personal_data import personal_data
from tabflow.llm.quality import quality_scores
from tabflow.llm.ranked_search import search_items
from tabflow.llm.toxicity import toxicity_scores
from tabflow.llm.url_filter import Rule, judge_urls
from tabflow.session import path_join


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(data_dir, f"{name}.parquet"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=4, percent=80)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut all documents into training sequences of at most 4,096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def kept_for_learning(parts: int, held_out: int) -> Column:
    """Rows that may be learnt from: a keyed share is held out to measure quality."""
    return F.crc32(F.col("doc_id").cast("string")) % parts != held_out


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a third of the labels is held out."""
    learn = kept_for_learning(3, 1)
    scored = quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), learn)
    return scored.select("doc_id", (~learn).alias("held_out"), "score", "predicted")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are equal up to white space."""
    return exact_copies(_table(spark, data_dir, "documents"))


#: Long documents are worth three times as much as short ones, English twice as
#: much as any other language; sources count alike.
MIX_LEVELS = {"length": "if(length(text) >= 2000, 'long', 'short')", "lang": "lang", "source": "source"}
MIX_WEIGHTS = {"long": 3.0, "long/en": 2.0, "short/en": 2.0}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose as many words as the corpus has, by weight, each document at most twice."""
    docs = _table(spark, data_dir, "documents")
    chosen = mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, share=1.0, max_epochs=2, seed=1)
    return chosen.select("doc_id", "lang", "source", "mix_epoch", count_words(F.col("text")).alias("n_tokens"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
#: Words in a host name, between dots and hyphens, that put it on the blocklist.
UNWANTED_HOST_WORDS = "ads|adult|bet|casino|gambling|pills|porn|sex|spam|track|xxx"


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rule, or else by the words in its host name."""
    unwanted = F.col("host").rlike(rf"(^|[.-])({UNWANTED_HOST_WORDS})([.-]|$)")
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES, unwanted)


def found_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    return personal_data(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out."""
    learn = kept_for_learning(5, 0)
    scored = toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), learn)
    return scored.select("doc_id", (~learn).alias("held_out"), "score", "predicted", "evidence")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model of six sevenths of them."""
    learn = kept_for_learning(7, 2)
    scored = text_scores(_table(spark, data_dir, "documents"), learn)
    return scored.select("doc_id", (~learn).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, which shows where the benchmark leaked."""
    return search_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def judged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by repetition, and by lines that more than ten documents of a source share."""
    return line_quality(_table(spark, data_dir, "documents")).drop("removed")
