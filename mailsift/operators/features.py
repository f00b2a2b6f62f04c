"""Bag-of-words features: tokens, vocabulary, term counts and class indices.

Tokens come from Spark ML's ``RegexTokenizer`` (lower-case, split on ``\\W``)
and ``StopWordsRemover`` with the seven stop words, the same stages a stored
model carries.  The vocabulary and the class indices are computed here with
DataFrame aggregations instead of ``CountVectorizer.fit`` and
``StringIndexer.fit``: ties are broken by term (and tag) so that the result
does not depend on partitioning, and the fitted stock models are then built
from those lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, SQLTransformer, StopWordsRemover, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.config import STOP_WORDS, TOKEN_SPLIT_PATTERN, VOCABULARY_SIZE


def labelled_rows(parsed: DataFrame) -> DataFrame:
    """Rows a model can learn from: a body and a tag (an empty body counts)."""
    return parsed.where(F.col("body").isNotNull() & F.col("tag").isNotNull())


def lower_case_stage(input_col: str = "body", output_col: str = "lower_body") -> SQLTransformer:
    """Lower-cases with SQL, which ignores the JVM's default locale; the tokenizer's own option follows it."""
    return SQLTransformer(statement=f"SELECT *, lower(`{input_col}`) AS `{output_col}` FROM __THIS__")


def tokenizer_stage(input_col: str = "lower_body", output_col: str = "words") -> RegexTokenizer:
    """Splits text that is already in lower case."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=TOKEN_SPLIT_PATTERN,
                          gaps=True, toLowercase=False, minTokenLength=1)


def stop_words_stage(input_col: str = "words", output_col: str = "filtered",
                     stop_words: Sequence[str] = STOP_WORDS) -> StopWordsRemover:
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=list(stop_words))


def tokenize(df: DataFrame, input_col: str = "body") -> DataFrame:
    """Add ``words``: lower-case tokens of ``input_col``.

    The tokenizer stage fails on NULL, and the optimizer may evaluate it before
    a NULL filter placed upstream, so it reads a NULL-safe copy of the column.
    """
    safe = df.withColumn("_token_text", F.lower(F.coalesce(F.col(input_col), F.lit(""))))
    return tokenizer_stage("_token_text").transform(safe).drop("_token_text")


def remove_stop_words(df: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Add ``filtered``: ``words`` without the stop words, order and repeats kept."""
    return stop_words_stage(stop_words=stop_words).transform(df)


def filtered_tokens(df: DataFrame, input_col: str = "body") -> DataFrame:
    """Add ``words`` and ``filtered``."""
    return remove_stop_words(tokenize(df, input_col))


def term_counts(tokens: DataFrame, filtered_col: str = "filtered") -> DataFrame:
    """``(term, occurrences)`` over all rows; map-side partial counts before the shuffle."""
    return (
        # explode_outer, since explode adds a filter that would compute the tokens a second time.
        tokens.select(F.explode_outer(F.col(filtered_col)).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def fit_vocabulary(tokens: DataFrame, size: int = VOCABULARY_SIZE, filtered_col: str = "filtered") -> DataFrame:
    """``(term, index, occurrences)``: the ``size`` most frequent terms, ties by term.

    The top-k is a ``TakeOrderedAndProject`` (per-partition top ``size``, then
    a merge), so only ``size`` rows per partition travel.
    """
    top = term_counts(tokens, filtered_col).orderBy(F.desc("occurrences"), F.asc("term")).limit(size)
    order = Window.orderBy(F.desc("occurrences"), F.asc("term"))
    return top.select(
        "term",
        (F.row_number().over(order) - 1).cast("int").alias("index"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """Terms in index order (at most the vocabulary size, so safe to collect)."""
    return [r["term"] for r in vocabulary.orderBy("index").collect()]


def count_vectorizer_model(terms: Sequence[str], input_col: str = "filtered",
                           output_col: str = "features") -> CountVectorizerModel:
    """Stock model giving raw counts of ``terms``; unknown terms are ignored.

    Without terms the vocabulary is one empty word, which no text has, so a model falls back on how common the classes are.
    """
    return CountVectorizerModel.from_vocabulary(list(terms) or [""], inputCol=input_col, outputCol=output_col)


def term_runs(tokens: DataFrame, terms: Sequence[str], keep: Sequence[str],
              filtered_col: str = "filtered") -> DataFrame:
    """``(keep..., term, index, n)``: count of each vocabulary term present in each row.

    The stock ``CountVectorizerModel`` counts each row's tokens in one pass;
    the non-zero slots of its count vector become rows.  Everything is per row,
    so no shuffle is needed however many rows there are.
    """
    from pyspark.ml.functions import vector_to_array

    if not terms:
        return tokens.select(*keep, F.lit(None).cast("string").alias("term"), F.lit(0).alias("index"),
                             F.lit(0).cast("bigint").alias("n")).where(F.lit(False))
    model = count_vectorizer_model(terms, input_col=filtered_col, output_col="_counts")
    counted = model.transform(tokens.select(*keep, filtered_col))
    slots = F.transform(vector_to_array(F.col("_counts")), lambda x, i: F.struct(i.alias("index"), x.alias("n")))
    present = F.filter(slots, lambda slot: slot["n"] > 0)
    vocab = F.array(*[F.lit(t) for t in terms])
    return counted.select(*keep, F.explode(present).alias("_slot")).select(
        *keep,
        F.element_at(vocab, F.col("_slot.index") + 1).alias("term"),
        F.col("_slot.index").cast("int").alias("index"),
        F.col("_slot.n").cast("bigint").alias("n"),
    )


def count_vectorize(tokens: DataFrame, vocabulary: DataFrame, keep: Sequence[str] = ("file",),
                    filtered_col: str = "filtered") -> DataFrame:
    """Sparse term counts as rows ``(keep..., term, index, n)``, one per vocabulary term present.

    Counts are taken per row without a shuffle; the vocabulary (at most the
    vocabulary size) is collected to build the counting model.  Repeated input
    rows give repeated output rows.
    """
    return term_runs(tokens, vocabulary_list(vocabulary), list(keep), filtered_col)


def index_labels(train: DataFrame, tag_col: str = "tag") -> DataFrame:
    """``(tag, rows, label)``: tags by descending train frequency, ties by tag, from 0.0."""
    counts = train.groupBy(tag_col).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.desc("rows"), F.asc(tag_col))
    return counts.select(
        F.col(tag_col).alias("tag"),
        F.col("rows").cast("bigint"),
        (F.row_number().over(order) - 1).cast("double").alias("label"),
    )


def class_counts(train: DataFrame, tag_col: str = "tag") -> list[tuple[str, int]]:
    """``(tag, train rows)`` in label order: one row per class, as in the model that carries them."""
    rows = index_labels(train, tag_col).orderBy("label").collect()
    return [(r["tag"], int(r["rows"])) for r in rows]


def string_indexer_model(labels: Sequence[str], input_col: str = "tag",
                         output_col: str = "label") -> StringIndexerModel:
    return StringIndexerModel.from_labels(list(labels), inputCol=input_col, outputCol=output_col)
