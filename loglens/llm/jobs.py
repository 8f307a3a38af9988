"""The corpus operators applied to whole tables of a folder, each with its production settings.

Every job takes ``(spark, tables_dir)``, reads ``<tables_dir>/documents.parquet`` (doc_id, text,
lang, source) and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, katz, licenses, merkle, near_duplicates, packing, personal_data, prefix_trie, quality_classifier, quality_rules, repeated_passages, suffix_dedup, token_files
from loglens.llm.storage import bound_batches, new_folder, written

COUNTED_NOTICES = ("mit", "apache-2", "cc-by-nc")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids: one row for each piece."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), with_ids=False)


def license_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of each document: from exact notices (base) and from edited ones."""
    found = licenses.find_license_notices(_table(spark, tables_dir, "documents"))
    base = F.filter("notices", lambda n: (n["errors"] == 0) & n["label"].isin(*COUNTED_NOTICES))
    joined = lambda notices: F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")
    return found.withColumn("_base", base).select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"),
        F.array_min(F.col("_base")["first_word"]).alias("first_word"), F.array_max(F.col("_base")["first_word"]).alias("last_word"),
        joined(F.col("_base")).alias("base_labels"), joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["similarity"]), F.lit(0.0)).alias("score"),
    )


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of pattern spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.withColumn("_base", base).select(
        "doc_id", *[count(k) for k in personal_data.KINDS], F.sha2(joined(F.col("_base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether rules and perplexity keep it."""
    judged = quality_rules.apply_quality_rules(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.col("rule_failed").alias("base_failed"), "kept", "log_perplexity")


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark text that it holds, values exchanged or not."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's perplexity under trusted text, its language's limit and whether it is kept."""
    judged = quality_classifier.classify_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.withColumnRenamed("accepted", "kept")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in repeated passages, and a digest of the rest."""
    left = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document stand in repeated strings of 200 bytes, and a digest of the rest."""
    left = suffix_dedup.remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept_bytes", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by two-word shingles; the smallest id is kept."""
    found = near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents under a Katz model; a fifth of them is held out of training."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    scored = katz.score_texts(_table(spark, tables_dir, "documents"), remainder == 1, alike=F.col("lang"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", F.col("unigram_score").alias("base_score"), "score")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to addressable files, and read back where each document lies in them."""
    folder = new_folder(spark, "token-ids")
    token_files.write_token_ids(_table(spark, tables_dir, "documents"), folder)
    found = token_files.read_documents(spark, folder)
    return found.select(F.col("key.k0").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def conversation_trie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each branched off the first conversation of its hundred."""
    conv = F.col("conv_id")
    nodes = prefix_trie.prefix_trie(_table(spark, tables_dir, "conversations"), base=conv - conv % 100, head=F.crc32(conv.cast("string")) % 6, longest_head=5)
    return nodes.withColumnRenamed("saved_chars", "saved_tokens")


def dataset_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents, and whether a copy with some texts in lower case still fits it."""
    docs = _table(spark, tables_dir, "documents")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    changed = merkle.leaf_digest("doc_id", "source", "lang", "n_chars", F.translate("text", upper, lower))
    leaves = docs.select("doc_id", "lang", merkle.leaf_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                         F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, changed).alias("changed"))
    folder = new_folder(spark, "manifest")
    merkle.write_manifest(written(leaves, "leaves"), folder)
    checked = merkle.check_leaves(spark, folder, claimed="changed")
    return checked.select("item.doc_id", "item.leaf", F.col("group_root").alias("subroot"), "root", "proof_sha256", "folded_root", "verified")
