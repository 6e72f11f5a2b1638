"""A training corpus from raw documents, in five stages.

Each stage takes (session, documents, folder of tables) and returns the
documents it keeps, with the columns they came with; mixing repeats scarce
ones, and the last stage returns token ids. ``run`` writes every stage's
result before the next one reads it, so a lost executor never repeats more
than one stage.

Every stage takes null and empty texts, repeated rows, empty tables and more
columns than it needs; what it does with them is said in its docstring and in
that of the operator it applies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm import language, mixing, near_text, pieces, queries, secrets
from demandkit.llm.expressions import free_name
from demandkit.session import work_path


#: Tokens of the mixed corpus as a share of those that come in.
MIX_BUDGET = 1.0


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a language and correct the language of the others.

    Null texts, and texts without a letter, have none.
    """
    found = free_name(docs.columns, "found")
    labelled = docs.withColumn(found, language.language_of(docs, F.col("text"), language.train_language_model(docs)))
    kept = labelled.where(F.col(f"{found}.language") != language.UNDETERMINED)
    return kept.withColumn("lang", F.col(f"{found}.language")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows that repeat an id are kept once.
    """
    first = near_text.near_texts(docs.select("doc_id", "text")).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials inside the texts; no document is dropped."""
    before = free_name(docs.columns, "before")
    clean = secrets.without_secrets(docs.withColumn(before, F.col("text")))
    length = F.when(F.col("text").eqNullSafe(F.col(before)), F.col("n_chars")).otherwise(F.length("text"))
    return clean.withColumn("n_chars", length).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that the tokens come close to the target shares.

    The mix has ``MIX_BUDGET`` times the tokens of the documents, however
    scarce some of them are: scarce documents are written once for each copy
    drawn, under the same id.
    """
    # Documents travel as one column, so that none of theirs meets those that drawing adds.
    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", "lang", queries.text_form(F.col("text")).alias("topic"))
    tokens = mixing.estimated_tokens(F.col("document.text"))
    drawn = mixing.draw(rows, mixing.fit_rates(rows, queries.MIX_TARGETS, tokens, MIX_BUDGET), tokens)
    return drawn.select("document", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document; a null text has none."""
    tokenizer = pieces.PieceTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    ids = tokenizer.encode(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", "source", "lang", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each),
    ("secret removal", remove_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
