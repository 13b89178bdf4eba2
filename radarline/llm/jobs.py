"""Jobs of the text operators over the tables of one folder: ``job(spark, tables_dir)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarline.llm import (chat_format, decontamination, language_id, line_dedup, manifest, near_duplicates, packing, personal_data, quality_rules,
                           similarity_join, suffix_tree, toxicity, whitening)
from radarline.llm.text import is_in_fold, row_key
from radarline.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one in five documents is held out of the fitting."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = is_in_fold("doc_id", 5, 0)
    machine = toxicity.fit(docs.where(~held_out), read(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, machine)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         F.when(F.col("toxicity") >= 0.5, 1).otherwise(0).alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one in four documents is held out of the fitting."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = is_in_fold("doc_id", 4, 2)
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify_languages(docs.drop("lang"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    judged = quality_rules.quality_cascade(read(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Lengths and hashes of what can be read back from the formatted conversations."""
    done = chat_format.format_conversations(turns)
    back = chat_format.read_turns(F.col("formatted"))
    spoken = F.array_join(F.transform(back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = chat_format.trained_text(F.col("segments"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return done.select(F.col("conversation").alias("conv_id"), F.size(back).cast("long").alias("n_turns"), digest(spoken).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), digest(trained).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document shares with the benchmark, and whether that makes it contaminated."""
    hits = decontamination.benchmark_hits(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    items = F.coalesce(F.sort_array(F.transform("items", lambda i: i.cast("string"))), F.array().cast("array<string>"))
    return hits.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                       F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences; ``tokenizer_dir`` defaults to the setting TOKENIZER_DIR of the environment."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(read(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"), "group_id")


def repeated_lines_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the numbers of its lines that repeat an earlier line of the corpus."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    removed = line_dedup.removed_by_document(docs)
    rows = docs.select(row_key("doc_id", "text").alias("key"), F.greatest(F.size(F.split("text", "\n", -1)), F.lit(0)).cast("long").alias("n_lines")).select("key.*", "n_lines")
    same = rows["id"].eqNullSafe(removed["id"]) & (rows["text_hash"] == removed["text_hash"])
    numbers = F.coalesce(removed["removed"], F.array().cast("array<int>"))
    return rows.join(removed, same, "left").select(rows["id"].alias("doc_id"), "n_lines", F.size(numbers).cast("long").alias("n_removed"), numbers.alias("removed_lines"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, digest and list of the spans of personal data in every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[number(k) for k in ("email", "ip", "card", "phone")],
                        F.sha2(listed("pattern_spans").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document; one in seven documents is held out of the counts."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = is_in_fold("doc_id", 7, 2)
    counts = suffix_tree.count_corpus(docs.where(~held_out))
    scores = suffix_tree.score_texts(docs, counts, suffix_tree.grow(counts)).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", F.col("unigram_score").alias("base_score"), "score")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened components of every usable embedding; a deviation that no long can hold is null."""
    done = whitening.whitened_embeddings(read(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return done.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")


def verified_rows(docs: DataFrame, received_text: str) -> DataFrame:
    """The manifest of ``docs``, and whether each row with the text of ``received_text`` in place of its own still leads to the root."""
    digest = lambda text: manifest.row_digest(["doc_id", "source", "lang", "n_chars", text])
    leaves = docs.select("doc_id", "source", digest("text").alias("leaf"), digest(received_text).alias("received_leaf"))
    listed = manifest.manifest(leaves, "leaf", "source", "doc_id")
    folded = listed.withColumn("folded_root", manifest.folded_root(F.col("received_leaf"), F.col("witness")))
    return folded.select("doc_id", "leaf", "subroot", "root", manifest.joined_digest(manifest.siblings(F.col("witness"))).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its shingles and the smallest id that similar documents lead to."""
    found = similarity_join.similar_documents(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
