"""Choosing how to train: vocabulary size and smoothing, and how often to retrain.

Both jobs fit many naive Bayes models on overlapping sets of mail.  They tokenize each text once, count terms once for every fold or quarter, and get each model's
counts by adding those up (see ``operators.bayes``).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.config import VOCABULARY_SIZE
from mailsift.functions.dates import parse_mail_date
from mailsift.operators import bayes, features, models
from mailsift.operators.split import split_bucket, split_set
from mailsift.plans.training import labelled_split, train_rows
from mailsift.session import scratch_path
from mailsift.sources.sinks import write_parquet_overwrite

FOLDS = 5
FOLD_SEED = 101
VOCABULARY_SIZES = (100, 500, 2000)
SMOOTHINGS = (0.1, 1.0, 10.0)

# "Thu, 4 Mar 2021 09:05:00 -0800 (PST)" and "2021-03-04T17:05:00Z".
MAIL_DATE = r"^([A-Za-z]+, *)?\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} ([+-]\d{4}|GMT|UTC)( *\([^)]*\))?$"
UTC_DATE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _tags(rows: DataFrame) -> list[str]:
    return [tag for tag, _ in features.class_counts(rows)]


def cross_validate(parsed: DataFrame, model_path: str | None = None, vocabulary_sizes: Sequence[int] = VOCABULARY_SIZES,
                   smoothings: Sequence[float] = SMOOTHINGS, folds: int = FOLDS) -> DataFrame:
    """``(vocabulary_size, smoothing, correct, accuracy, chosen)`` for every pair, by cross-validation on the train rows.

    A row is scored by the models fitted without its fold.  ``chosen`` marks the pair with most correct rows, ties going to the smaller vocabulary, then the smaller
    smoothing; the model refitted with it on all train rows is stored at ``model_path``.  Held-out test rows are never read.
    """
    spark = parsed.sparkSession
    train = train_rows(labelled_split(parsed)).withColumn("fold", split_bucket(F.col("file"), FOLD_SEED) % folds)
    tokens = bayes.stored_tokens(train, ["fold", "tag"])
    # Each fold counts towards the samples that leave another one out, and towards the last, which leaves none out.
    samples = F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds)), lambda left_out: left_out != F.col("fold")))
    counts = bayes.occurrences(tokens, "fold").select(samples.alias("sample"), "term", "n").groupBy("sample", "term").agg(F.sum("n").alias("n"))
    terms, tags = bayes.frequent_terms(counts, max(vocabulary_sizes)), _tags(tokens)
    rows = bayes.with_features(tokens, terms, ["fold", "tag"])
    by_fold = bayes.count_classes(rows, terms, tags, F.col("fold"))
    everything = bayes.no_counts(terms, tags)
    for counted in by_fold.values():
        everything = everything.plus(counted)
    pairs = [(size, s) for size in sorted(vocabulary_sizes) for s in sorted(smoothings)]
    # A fold that holds all rows leaves nothing to learn from.
    others = {fold: left for fold, counted in by_fold.items() if (left := everything.plus(counted, -1)).rows.any()}
    correct = [0] * len(pairs)
    with ThreadPoolExecutor(8) as pool:  # each fit is a job of a few rows
        fits = {fold: [pool.submit(bayes.fit_counts, spark, left, *pair) for pair in pairs] for fold, left in others.items()}
        for fold, fitted in fits.items():
            scored = rows.where(F.col("fold") == fold)
            for i, model in enumerate(fitted):
                scored = model.result().predict(scored, f"p{i}")
            hits = scored.agg(*[F.count_if(F.col(f"p{i}") == F.col("tag")) for i in range(len(pairs))]).first()
            correct = [a + b for a, b in zip(correct, hits)]
    total = int(everything.rows.sum())
    best = max(range(len(pairs)), key=lambda i: (correct[i], -i))
    if model_path:
        models.save_model(bayes.fit_counts(spark, everything, *pairs[best]).pipeline(), model_path)
    result = [(size, float(s), correct[i], correct[i] / total if total else None, i == best) for i, (size, s) in enumerate(pairs)]
    return spark.createDataFrame(result, "vocabulary_size int, smoothing double, correct bigint, accuracy double, chosen boolean")


def quarter_of(sent_date: Column) -> Column:
    """First day of the calendar quarter (UTC) of a ``Date`` header; NULL unless it is a full mail date or an ISO time in UTC."""
    known = sent_date.rlike(MAIL_DATE) | sent_date.rlike(UTC_DATE)
    utc = F.convert_timezone(None, F.lit("UTC"), parse_mail_date(F.when(known, sent_date)))
    return F.trunc(F.to_date(utc), "quarter")


def _terms_by_quarter(tokens: DataFrame, quarters: Sequence, size: int) -> list[str]:
    """Terms in the vocabulary of any model, each learned from all mail before a quarter.

    Totals only grow, so a term that is never as frequent as the last one of the first vocabulary cannot enter a later one.  That leaves few terms to add up for
    every quarter.
    """
    counts = write_parquet_overwrite(bayes.occurrences(tokens, "quarter"), scratch_path(tokens.sparkSession, "quarterly-terms"))
    first = counts.where(F.col("quarter") == F.lit(quarters[0])).orderBy(F.desc("n")).limit(size).collect()
    least = first[-1]["n"] if len(first) == size else 0
    likely = counts.withColumn("total", F.sum("n").over(Window.partitionBy("term"))).where(F.col("total") >= least)
    later = F.explode(F.filter(F.array(*map(F.lit, quarters)), lambda q: q > F.col("quarter")))
    return bayes.frequent_terms(likely.select(later.alias("sample"), "term", "n").groupBy("sample", "term").agg(F.sum("n").alias("n")), size)


def backtest_by_quarter(parsed: DataFrame, vocabulary_size: int = VOCABULARY_SIZE) -> DataFrame:
    """How each quarter's mail would have been sorted by a model that had only seen older mail.

    Returns ``(quarter, train_rows, test_rows, correct, correct_unrefreshed, accuracy)`` for every quarter with mail but the first.  ``correct_unrefreshed`` is for the model of the first
    such quarter, never fitted again.  Mail without a body, a tag or a readable date is left out.
    """
    spark = parsed.sparkSession
    schema = "quarter date, train_rows bigint, test_rows bigint, correct bigint, correct_unrefreshed bigint, accuracy double"
    dated = features.labelled_rows(parsed.select("sent_date", "body", "tag")).withColumn("quarter", quarter_of(F.col("sent_date")))
    tokens = bayes.stored_tokens(dated, ["quarter", "tag"]).where(F.col("quarter").isNotNull())
    quarters = [r["quarter"] for r in tokens.select("quarter").distinct().orderBy("quarter").collect()]
    if len(quarters) < 2:
        return spark.createDataFrame([], schema)
    terms, tags = _terms_by_quarter(tokens, quarters, vocabulary_size), _tags(tokens)
    rows = bayes.with_features(tokens, terms, ["quarter", "tag"])
    by_quarter = bayes.count_classes(rows, terms, tags, F.col("quarter"))
    older, first, result = by_quarter[quarters[0]], None, []
    for quarter in quarters[1:]:
        model = bayes.fit_counts(spark, older, vocabulary_size)
        first = first or model
        scored = first.predict(model.predict(rows.where(F.col("quarter") == F.lit(quarter)), "refreshed"), "unrefreshed")
        n, correct, unrefreshed = scored.agg(F.count(F.lit(1)), F.count_if(F.col("refreshed") == F.col("tag")), F.count_if(F.col("unrefreshed") == F.col("tag"))).first()
        result.append((quarter, int(older.rows.sum()), n, correct, unrefreshed, correct / n))
        older = older.plus(by_quarter[quarter])
    return spark.createDataFrame(result, schema)


def compare_parsers(parsed_by_mode: dict[str, DataFrame]) -> DataFrame:
    """``(mode, train_rows, test_rows, without_body, correct, accuracy)`` for each parsed table of the same files.

    Each mode trains on its own bodies.  Test mail without a body counts as sorted wrongly, so a parser gains nothing by losing bodies.
    """
    results = []
    for mode, parsed in parsed_by_mode.items():
        rows = parsed.where(F.col("tag").isNotNull()).select("tag", "body", split_set(F.col("file")).alias("set"))
        train = rows.where((F.col("set") == "train") & F.col("body").isNotNull())
        classes = features.class_counts(train)
        scored = models.score(models.fit_model(train, classes=classes), rows.where(F.col("set") == "test"), keep=["tag"])
        n, empty, correct = scored.agg(F.count(F.lit(1)), F.count_if(F.col("body").isNull()), F.count_if(F.col("prediction") == F.col("tag"))).first()
        results.append((mode, sum(rows for _, rows in classes), n, empty, correct, correct / n if n else None))
    return next(iter(parsed_by_mode.values())).sparkSession.createDataFrame(
        results, "mode string, train_rows bigint, test_rows bigint, without_body bigint, correct bigint, accuracy double")
