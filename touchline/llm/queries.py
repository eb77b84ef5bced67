"""The operators with production parameters over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import alignment, decontamination, language, near_dedup, pieces, quality_classifier, quality_rules, substring_dedup, suffix_dedup, token_files, toxicity, url_filter, whitening
from touchline.sources.workspace import new_run_dir

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from; a document without id doesn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, exact or edited."""
    return decontamination.benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learned without labels, and whether it is kept."""
    docs = table(spark, root, "documents")
    scored = quality_classifier.score_quality(docs.select("doc_id", "text"), quality_classifier.train(docs))
    return scored.select("doc_id", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).alias("kept"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels of four fifths of the documents."""
    docs = table(spark, root, "documents")
    labels = table(spark, root, "labels").where(~_held_out(5, 0)).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to the run's folder; list what the files hold for each document."""
    path = f"{new_run_dir(spark, 'token-ids')}/ids"
    token_files.write_token_ids(table(spark, root, "documents"), path, f"{os.environ['TOKENIZER_DIR']}/{BYTE_TOKENIZER}")
    return token_files.read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are alike at 0.8 or more."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), shingle_words=4)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return url_filter.judge_urls(table(spark, root, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's piece ids and of the text that they decode to."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = pieces.encode_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}")
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word and repetition counts of each document, and whether it passes the quality rules."""
    failed = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
    judged = quality_rules.apply_rules(table(spark, root, "documents").select("doc_id", "text"), failed)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*names, F.expr(failed).alias("base_failed"), F.col("failed_rule").isNull().alias("kept"), "failed_rule")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 20 words or more that occur earlier are removed."""
    found = substring_dedup.remove_repeated_passages(table(spark, root, "documents").select("doc_id", "text"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from two thirds of those whose language is known."""
    docs = table(spark, root, "documents")
    found = language.detect_language(docs, language.train(docs.where(~_held_out(3, 1))))
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), F.col("language").alias("lang_pred"), "score", "parts")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's coordinates on the strongest components, a row for each, scaled to variance 1."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    white = whitening.whiten(vectors, model)
    count, explained = (model.count, model.explained) if model else (0, [])
    rows = white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(share).cast("double") for share in explained]).cast("array<double>")
    error = F.lit(whitening.identity_error(white)).cast("double")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened", F.get(shares, "at").alias("explained"), error.alias("identity_error"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how common its links are in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.link_counts(table(spark, root, "documents"), f"{folder}/{BYTE_TOKENIZER}", f"{folder}/{PIECE_MODEL}")
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", F.col("digest").alias("groups_sha256")
    )


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once strings of 50 bytes or more that earlier documents hold are removed."""
    found = suffix_dedup.remove_repeated_bytes(table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
