"""What people need to see of a model: why it chose a folder, how sure it is, and which mail they should look at."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.headers import body_compat, header_compat
from mailsift.operators import models
from mailsift.operators.features import labelled_rows
from mailsift.session import scratch_path
from mailsift.sources.sinks import write_parquet_overwrite

THRESHOLDS = (0.0, 0.5, 0.9, 0.99, 0.999, 0.9999)


def explain_predictions(model: PipelineModel, texts: DataFrame, key: str, most: int = 5) -> DataFrame:
    """The terms that speak most for each text's predicted folder and against the runner-up.

    Returns ``(key, rank, prediction, runner_up, term, n, weight)``, at most ``most`` rows for each row of ``texts`` with a ``body``.  A term weighs its count times the
    difference of its log weights in both classes.  Everything is worked out inside the row: the weights (classes x vocabulary) are one constant of the plan.
    """
    bayes = next(s for s in model.stages if isinstance(s, NaiveBayesModel))
    terms = next(s for s in model.stages if isinstance(s, CountVectorizerModel)).vocabulary
    labels = F.array(*map(F.lit, models.model_labels(model)))
    weights, width = F.lit(bayes.theta.toArray().ravel()), len(terms)
    words = F.array(*map(F.lit, terms))

    scored = model.transform(texts.where(F.col("body").isNotNull()).select(key, "body")).select(
        key, F.col("prediction").cast("int").alias("first"), vector_to_array("rawPrediction").alias("scores"), vector_to_array("features").alias("counts"))
    # The highest score, and of equal ones the lowest label.
    others = F.transform("scores", lambda score, label: F.when(label != F.col("first"), F.struct(score, -label)))
    ranked = scored.withColumn("second", -F.array_max(others)["col2"])
    present = F.filter(F.transform("counts", lambda n, i: F.struct(n.alias("n"), i.alias("i"))), lambda slot: slot["n"] > 0)

    def reason(slot: Column) -> Column:
        difference = F.get(weights, F.col("first") * width + slot["i"]) - F.get(weights, F.col("second") * width + slot["i"])
        return F.struct((-F.round(slot["n"] * difference, 9)).alias("against"), F.get(words, slot["i"]).alias("term"), slot["n"].cast("bigint").alias("n"))

    reasons = F.slice(F.array_sort(F.filter(F.transform(present, reason), lambda r: r["against"] < 0)), 1, most)
    rows = ranked.select(key, F.get(labels, F.col("first")).alias("prediction"), F.get(labels, F.col("second")).alias("runner_up"),
                         F.posexplode(reasons).alias("place", "reason"))
    return rows.select(key, (F.col("place") + 1).alias("rank"), "prediction", "runner_up", "reason.term", "reason.n", (-F.col("reason.against")).alias("weight"))


def accuracy_by_threshold(scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """``(threshold, sorted, correct, sorted_share, accuracy)``: how much mail is sorted, and rightly, if less certain predictions are left out.

    One pass over the scored rows; every threshold has its row, also without any mail.
    """
    sure, right = F.array_max("probability"), F.col("prediction") == F.col("tag")
    counts = scored.agg(F.count(F.lit(1)).alias("rows"), F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.count_if(sure >= t).alias("sorted"), F.count_if((sure >= t) & right).alias("correct")) for t in thresholds
    ]).alias("steps"))
    steps = counts.select("rows", F.explode("steps").alias("step")).select("rows", "step.*")
    return steps.select("threshold", "sorted", "correct", F.when(F.col("rows") > 0, F.col("sorted") / F.col("rows")).alias("sorted_share"),
                        F.when(F.col("sorted") > 0, F.col("correct") / F.col("sorted")).alias("accuracy"))


def messages_to_tag_next(model: PipelineModel, export: DataFrame, most: int = 100) -> DataFrame:
    """``(prediction, rank, file, confidence)``: the ``most`` export messages of each predicted folder that the model is least sure of.

    Messages with equal bodies are one, shown under their first file.  Bodies are compared by digest, so none is exchanged, and each task passes on at most ``most`` messages of a folder.
    """
    bodies = export.select("file", body_compat(F.col("message")).alias("body")).where(F.col("body").isNotNull())
    scored = models.score(model, bodies, keep=["file"])
    messages = scored.groupBy(F.sha2("body", 256).alias("digest")).agg(
        F.min("file").alias("file"), F.min("prediction").alias("prediction"), F.min(F.round(F.array_max("probability"), 9)).alias("confidence"))
    order = Window.partitionBy("prediction").orderBy("confidence", "file")
    return messages.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("prediction", "rank", "file", "confidence")


def conflicting_tags(parsed: DataFrame) -> DataFrame:
    """``(file, tag, copies, tags)`` for every tagged file whose message is also filed under another tag.

    A message is its date, sender, subject and body; NULL equals NULL, and a run of replacement characters equals one.  Messages are compared by digest.  They are counted
    by tag before they meet, and only those with several tags are joined back to their files, where Spark splits messages with very many copies.
    """
    def part(name: str) -> Column:
        return F.coalesce(F.sha2(F.regexp_replace(name, "�+", "�"), 256), F.lit("-"))

    message = F.sha2(F.concat(*map(part, ("sent_date", "from_addr", "subject", "body"))), 256)
    files = write_parquet_overwrite(labelled_rows(parsed).select("file", "tag", message.alias("message")), scratch_path(parsed.sparkSession, "messages"))
    by_tag = files.groupBy("message", "tag").agg(F.count(F.lit(1)).alias("n"))
    conflicts = by_tag.groupBy("message").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("tags")).where(F.col("tags") > 1)
    return files.join(conflicts, "message").select("file", "tag", "copies", "tags")


def sender_domain(from_addr: Column) -> Column:
    """Domain of a ``From`` header: what follows its last ``@`` up to white space or ``>``, in lower case; NULL if there is none."""
    domain = F.regexp_extract(from_addr, r"@([^@\x09-\x0D >]+)[^@]*$", 1)
    return F.when(domain != "", F.lower(domain))


def sender_domain_folders(model: PipelineModel, export: DataFrame, eol: str = "\n") -> DataFrame:
    """``(domain, prediction, domain_messages, messages, share)``: how each sender domain's mail spreads over the predicted folders.

    Mail without a domain and mail without a usable body are groups of their own.
    """
    message = F.col("message")
    rows = export.select(sender_domain(header_compat(message, "From", eol)).alias("domain"), body_compat(message).alias("body"))
    counts = models.score(model, rows, keep=["domain"]).groupBy("domain", "prediction").agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy("domain"))
    return counts.select("domain", "prediction", total.alias("domain_messages"), "messages", (F.col("messages") / total).alias("share"))
