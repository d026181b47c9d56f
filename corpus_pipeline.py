"""Pipeline stages that turn raw documents into a tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All stages
except the last preserve their input columns, regardless of column names. Every stage processes
texts of any length without truncation, accepts nulls in any column, and returns an empty DataFrame
for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm import queries
from tipoff.llm.bpe import encode_documents
from tipoff.llm.decontamination import drop_contaminated
from tipoff.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from tipoff.llm.line_dedup import drop_repeated_lines
from tipoff.llm.simhash import drop_near_duplicates
from tipoff.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5
# Keep the tokenizer cache small: workers from earlier stages are still alive on the executors.
CACHED_WORDS = 1 << 16


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one known language.

    If there are no labelled rows to train on, only null texts and texts without letters are
    dropped. Duplicate rows are kept or dropped together, and retained rows are unchanged.
    """
    model = fit_language_model(docs.filter(~queries.is_held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.filter(is_known).select("row.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are repeated across many documents and recompute ``n_chars``.

    All rows are retained, even if their text is null or becomes empty. Rows with the same id count
    as one document. Other columns are unchanged.
    """
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text")}
    columns = [
        updated_columns.get(field.name, F.col("row")[field.name])
        .cast(field.dataType)
        .alias(field.name)
        for field in docs.schema
    ]
    return drop_repeated_lines(packed_df, **queries.LINE_DEDUP).select(columns)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null and blank texts form one group. Retained rows are unchanged.
    """
    return drop_near_duplicates(docs, **queries.SIMHASH)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are retained, duplicate rows are kept or dropped together, and all columns
    are unchanged.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``.

    All rows are retained, so every document that passed the filters can be accounted for. A null or
    empty text has zero tokens and contributes nothing to sequence packing. Existing ``token_ids``
    and ``n_tokens`` columns are overwritten.
    """
    return encode_documents(docs, queries.tokenizer_path(), CACHED_WORDS).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the results between stages."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
    return docs
