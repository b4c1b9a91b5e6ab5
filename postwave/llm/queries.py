"""The operators applied to whole tables, each a function of session and table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm import (
    decontamination,
    language_id,
    language_model,
    main_text,
    mixing,
    personal_data,
    quality_rules,
    sharding,
    similar_texts,
    token_alignment,
)
from postwave.session import read_table


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.judge_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = main_text.extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_digest(spark: SparkSession, root: str) -> DataFrame:
    """Counts and offsets of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))

    def of(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != personal_data.LEARNED)
    return found.select(
        "doc_id", *[of(k) for k in personal_data.KINDS], F.sha2(personal_data.span_text(fixed), 256).alias("base_sha256"),
        personal_data.span_text(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def _learnable(docs: DataFrame) -> DataFrame:
    """Labelled documents outside the held-out quarter."""
    return docs.where("lang is not null and crc32(cast(cast(doc_id as string) as binary)) % 4 <> 2")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out quarter."""
    docs = read_table(spark, root, "documents")
    found = language_id.identify(docs, language_id.train(_learnable(docs)))
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", F.round("bits", 4).alias("bits_per_letter"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by four-word shingles at 85 percent similarity."""
    return similar_texts.similar_groups(read_table(spark, root, "documents"), words=4, percent=85)


def leaked_test_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a test item, with the item and the overlap."""
    items = decontamination.Decontamination(read_table(spark, root, "benchmark"))
    return items.matches(read_table(spark, root, "documents"))


# Shares of all tokens: all sound prose, at most some poor and very little abusive text.
DOMAIN_WEIGHTS = {"sound": 0.93, "poor": 0.06, "toxic": 0.01}


def domain_mixture(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> tuple[mixing.Mixture, DataFrame]:
    """Fit a mixture whose domains follow the quality and toxicity labels."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "sound").when(F.col("quality") == 0, "poor")
    classifier = mixing.learn_domains(docs, labels.withColumn("domain", domain))
    return mixing.fit_mixture(docs, classifier, {d: DOMAIN_WEIGHTS[d] for d in classifier.domains},
                              keep="sound" if "sound" in classifier.domains else None, strict=False)


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is used for the domains to get their target shares."""
    return domain_mixture(spark, read_table(spark, root, "documents"), read_table(spark, root, "labels"))[1]


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near equal size, with the place of each document in its shard."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", sharding.text_size(F.col("text")).alias("size"), F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0)).alias("text_crc32"), "text")
    placed = sharding.with_slots(sharding.shard_of_texts(docs, 8).drop("text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a language model learned without a held-out seventh."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "text", (~held).alias("learn"))
    return language_model.score_texts(docs, "learn").select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_links(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens align in every document; ``tokenizers`` is the folder of their files."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    a, b = token_alignment.ByteLevelBpe(f"{folder}/byte_bpe_50k.json"), token_alignment.SentencePieces(f"{folder}/piece_bpe_32k.model")
    return token_alignment.alignment_strength(read_table(spark, root, "documents"), a, b)
