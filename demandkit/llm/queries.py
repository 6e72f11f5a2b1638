"""The text operators applied to the tables of a folder.

Every function takes a session and a folder of Parquet tables and returns its
whole result, one row per input row or group.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm import chat, language, mixing, near_text, near_vectors, ngrams, personal, pieces, quality, secrets, url_rules, vector_codes
from demandkit.llm.expressions import hex_sha256, literal_rows
from demandkit.operators.joins import broadcast_if_small
from demandkit.session import shared_dir
from demandkit.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = [
    {"host": "net", "path": "/", "action": "block"},
    {"host": "example.net", "path": "/en/", "action": "allow"},
    {"host": "example.com", "path": "/de/", "action": "block"},
    {"host": "org", "path": "/fr/", "action": "allow"},
]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides each page's URL, and whether the page may stay."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, literal_rows(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict on every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ledger = quality.quality_ledger(docs)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~quality.passes("v1")).alias("base_failed"), quality.passes("v2").alias("kept"), "failed_rules"
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and learned text back from the windows."""
    windows = chat.chat_windows(turns)
    said = F.transform(chat.window_turns(F.col("formatted"), F.col("n_repeated")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read_back = windows.select(
        "conv_id",
        "window",
        F.length("formatted").cast("long").alias("chars"),
        F.size(said).cast("long").alias("turns"),
        F.array_join(said, "").alias("said"),
        chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
    )
    whole = read_back.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list(F.struct("window", "said", "learned"))).alias("parts")
    )
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        "n_turns",
        hex_sha256(F.array_join("parts.said", "")).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        hex_sha256(learned).alias("loss_sha256"),
        "formatted_chars",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train_language_model(docs.where(~held_out))
    found = language.language_of(docs, F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def _joined_spans(spans: Column, kinds: list[str] | None = None) -> Column:
    """``kind:start:end`` of spans, or of those of some kinds, joined by commas."""
    kept = F.filter(spans, lambda s: s["kind"].isin(kinds)) if kinds else spans
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = F.col("secrets")
    return secrets.secret_spans(docs).select(
        "doc_id",
        *[_count_spans(spans, kind).alias(f"n_{kind}") for kind in secrets.PATTERN_KINDS],
        hex_sha256(_joined_spans(spans, secrets.PATTERN_KINDS)).alias("base_sha256"),
        _joined_spans(spans).alias("spans"),
    )


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tokenizer = pieces.PieceTokenizer(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    encoded = docs.select("doc_id", tokenizer.round_trip("text").alias("both")).select("doc_id", "both.ids", F.col("both.text").alias("decoded"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hex_sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        hex_sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def text_form(text: Column) -> Column:
    """A plain topic for mixing: licence notices, tables, or prose by length."""
    return (
        F.when(F.contains(text, F.lit("icensed under")) | F.contains(text, F.lit("License")), "licence")
        .when(F.contains(text, F.lit(" | ")), "table")
        .when(F.length(text) < 1000, "note")
        .when(F.length(text) < 8000, "article")
        .otherwise("long_form")
    )


MIX_TARGETS = {
    "source": {f"src{i}": 0.05 for i in range(20)},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1},
    "topic": {"licence": 0.05, "table": 0.05, "note": 0.1, "article": 0.5, "long_form": 0.3},
}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, draw rate and copies of every document in the target mix.

    Half of all tokens are drawn; scarce combinations are repeated.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    docs = docs.select("doc_id", "source", "lang", text_form(F.col("text")).alias("topic"), mixing.estimated_tokens(F.col("text")).alias("tokens"))
    rates = mixing.fit_rates(docs, MIX_TARGETS, F.col("tokens"), budget=0.5)
    return mixing.draw(docs, rates, F.col("tokens")).drop("tokens")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, named by its first."""
    return near_text.near_texts(read_table(spark, folder, "documents"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = F.col("personal")
    return personal.personal_spans(docs).select(
        "doc_id",
        *[_count_spans(spans, kind).alias(f"n_{kind}") for kind in personal.PATTERN_KINDS],
        hex_sha256(_joined_spans(spans, personal.PATTERN_KINDS)).alias("base_sha256"),
        _joined_spans(spans).alias("spans"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, and the error of its label."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.train_codebooks(table, "vec_id", "embedding")
    coded = table.where(vector_codes.is_codable(F.col("embedding"))).select("vec_id", "label", vector_codes.vector_codes(F.col("embedding"), books).alias("coded"))
    coded = coded.select("vec_id", "label", F.array_join(F.transform("coded.code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"), "coded.error")
    shared_dir(spark)
    coded = coded.checkpoint()
    by_label = coded.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    components = ",".join(str(c) for book in books for entry in book for c in entry)
    labelled = coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("own_label")), "left")
    return labelled.select("vec_id", "code", "error", "label_error", F.sha2(F.lit(components).cast("binary"), 256).alias("codebooks_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = ngrams.train_pair_model(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), ngrams.text_scores(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score")
