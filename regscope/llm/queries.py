"""Jobs over whole tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import chat, cross_polytope, fill_in_middle, main_text, mixing, neighbours, packing, quality_rules, simhash, toxicity, urls, vectors

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
URL_RULES = [
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(folds: int, fold: int, id_: Column) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.crc32(id_.cast("string")) % folds == fold


def judge_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, and whether it passes the base rules and all rules."""
    judged = quality_rules.apply_rules(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_rules.breaks(quality_rules.BASE_RULES).alias("base_failed"), "kept")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), length=1024, end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from the labels of two thirds of the ids."""
    return toxicity.fit_toxicity(docs, labels.where(~held_out(3, 1, F.col("doc_id"))))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity_model(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(3, 1, F.col("doc_id")).alias("held_out"), toxicity.toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's target."""
    return mixing.mixed_sizes(_table(spark, tables_dir, "documents"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group of near copies."""
    return simhash.simhash_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation hold, read back from them."""
    return chat.conversation_digests(chat.format_conversations(conversations))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = neighbours.fit_quality(docs, labels.where(~held_out(5, 0, F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(5, 0, F.col("doc_id")).alias("held_out"), neighbours.quality(docs, model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(_table(spark, tables_dir, "pages"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, and the explicit rule that says so, if any."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def group_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def rearrange_for_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the output and of the text restored from it."""
    pieces = fill_in_middle.rearrange(_table(spark, tables_dir, "documents"), share=50, spm_share=80, seed=42)
    read = fill_in_middle.digests(fill_in_middle.restore(pieces))
    return read.withColumnRenamed("units", "n")


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth id."""
    return cross_polytope.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
