"""Jobs over a folder of Parquet tables (``<folder>/<table>.parquet``).

Each function takes ``(spark, folder)``, reads the tables it needs from the
folder and returns the job's result as a DataFrame.  Jobs that store a model
or write a table put it in a fresh folder below the session's checkpoint root
(``spark.checkpoint.dir``), which on a cluster is shared storage.

Tables used:

* ``mail_export``      -- ``(file, message)`` raw exported messages;
* ``tagged_files``     -- a listing of a message-file tree (path, modification
  time, length, content), as the ``binaryFile`` source produces it;
* ``folder_rules``     -- ``(priority, fragment)`` ordered folder categories;
* ``parsed_mail``      -- the parsed tagged table written by an ingest run;
* ``predict_requests`` -- ``(request_id, sent_at, received_at, client, payload)``;
* ``outside_mail``     -- an export with many senders from outside, like ``mail_export``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.config import DEFAULT_MODEL_TYPE, TAGGED_ROOT
from mailsift.functions.paths import tag_from_path
from mailsift.operators import evaluate, features, models, parse, profiling, sketches
from mailsift.operators.split import assign_split, split_set
from mailsift.plans import correspondents, deployment, review, scoring, selection, self_training, training
from mailsift.plans.ingest import categories_from_rules, ingest_tagged_files, tagged_messages
from mailsift.session import ensure_parallelism, scratch_path
from mailsift.sources.file_tree import listing_from_table, readable_files, union_depth_scans
from mailsift.sources.sinks import read_json_responses, write_parquet_overwrite
from mailsift.sources.tables import read_table


def _export(spark, folder):
    return ensure_parallelism(read_table(spark, folder, "mail_export"))


def _parsed(spark, folder):
    # Model fitting iterates over this table; its partitioning is left to the input.
    return read_table(spark, folder, "parsed_mail")


def _listing(spark, folder):
    return ensure_parallelism(listing_from_table(read_table(spark, folder, "tagged_files")))


def _categories(spark, folder):
    return categories_from_rules(read_table(spark, folder, "folder_rules"))


def _requests(spark, folder):
    return ensure_parallelism(read_table(spark, folder, "predict_requests"))


# Parsing -------------------------------------------------------------------

def parse_export_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen headers of every exported message, first-match rules, LF line ends."""
    return parse.parse_headers(_export(spark, folder), eol="\n", mode="compat")


def extract_export_body(spark: SparkSession, folder: str) -> DataFrame:
    """Body of every exported message under the first-match rule."""
    return parse.extract_body(_export(spark, folder), mode="compat")


def parse_export_headers_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen headers of every exported message under standard mail rules."""
    return parse.parse_headers(_export(spark, folder), mode="strict")


def extract_export_body_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Body of every exported message under standard mail rules."""
    return parse.extract_body(_export(spark, folder), mode="strict")


def tag_listed_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Folder tag of every listed path, hidden and empty files included."""
    categories = _categories(spark, folder)
    return _listing(spark, folder).select("path", tag_from_path(F.col("path"), categories).alias("tag"))


def scan_request_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Body and validity of every request delivery."""
    return scoring.scan_requests(_requests(spark, folder))


# Message files -------------------------------------------------------------

def read_listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, message)`` of every readable listed file, decoded as UTF-8."""
    return tagged_messages(_listing(spark, folder))


def union_listed_scans(spark: SparkSession, folder: str, root: str = TAGGED_ROOT) -> DataFrame:
    """Listed files below ``root``, each once per depth glob that reads it."""
    return union_depth_scans(_listing(spark, folder), root)


def ingest_listed_files(spark: SparkSession, folder: str, output_path: str | None = None,
                        mode: str = "compat") -> DataFrame:
    """Parse and tag every readable listed file, first-match rules; written as the parsed tagged table."""
    out = output_path or scratch_path(spark, "parsed-tagged")
    return ingest_tagged_files(_listing(spark, folder), _categories(spark, folder), out, mode=mode)


def ingest_listed_files_strict(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The same under standard mail rules."""
    return ingest_listed_files(spark, folder, output_path, mode="strict")


# Features ------------------------------------------------------------------

def split_labelled_mail(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, set)`` for every labelled row of the parsed table."""
    return assign_split(features.labelled_rows(_parsed(spark, folder)).select("file"))


def tokenize_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, words)`` for every parsed row with a body."""
    rows = _parsed(spark, folder).where(F.col("body").isNotNull()).select("file", "body")
    return features.tokenize(rows).select("file", "words")


def filter_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, filtered)``: tokens of every parsed body without the stop words."""
    rows = _parsed(spark, folder).where(F.col("body").isNotNull()).select("file", "body")
    return features.filtered_tokens(rows).select("file", "filtered")


def _train_tokens(spark, folder, extra=()):
    split = training.labelled_split(_parsed(spark, folder), extra=extra)
    return features.filtered_tokens(training.train_rows(split))


def fit_training_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 500-term vocabulary of the train rows, with index and occurrences."""
    return features.fit_vocabulary(_train_tokens(spark, folder))


def vectorize_labelled_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse term counts ``(file, term, index, n)`` of every labelled row."""
    parsed = _parsed(spark, folder)
    vocabulary = features.fit_vocabulary(_train_tokens(spark, folder))
    tokens = features.filtered_tokens(features.labelled_rows(parsed).select("file", "body"))
    return features.count_vectorize(tokens, vocabulary, keep=["file"])


def index_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Class index of every tag seen in the train rows."""
    split = training.labelled_split(_parsed(spark, folder))
    return features.index_labels(training.train_rows(split))


def folder_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rows with a body, and train / test rows per tag."""
    return profiling.folder_distribution(_parsed(spark, folder), split_set(F.col("file")))


def top_terms_per_folder(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent filtered terms of each tag over all labelled rows."""
    rows = features.labelled_rows(_parsed(spark, folder)).select("tag", "body")
    return profiling.top_terms_per_group(features.filtered_tokens(rows), "tag", k)


# Quality reports -----------------------------------------------------------

def header_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Present, blank and absent counts of each header over the export."""
    return profiling.header_completeness(parse.parse_headers(_export(spark, folder), eol="\n"))


def parse_mode_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per parsed column, how often first-match and standard parsing disagree."""
    return profiling.parse_mode_disagreement(_export(spark, folder))


def repeated_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Export files occurring in more than one row."""
    return profiling.repeated_records(_export(spark, folder))


def unparseable_messages(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Export rows without a body, with the reason; written to their own table."""
    quarantine = profiling.unparseable_messages(_export(spark, folder))
    return write_parquet_overwrite(quarantine, output_path or scratch_path(spark, "quarantine"))


def skipped_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files a tree reader leaves out, with the reason."""
    return profiling.skipped_files(_listing(spark, folder))


def untagged_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readable files matching no category fragment or several."""
    return profiling.untagged_files(readable_files(_listing(spark, folder)), _categories(spark, folder))


def undecodable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Readable files whose bytes are not valid UTF-8."""
    return profiling.undecodable_files(readable_files(_listing(spark, folder)))


def request_quality_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, distinct, repeated, unusable and late requests per client."""
    return profiling.request_quality(_requests(spark, folder))


# Sketches ------------------------------------------------------------------

def approx_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """About the 500 most frequent train terms, from a frequent-items sketch."""
    return sketches.approx_top_terms(_train_tokens(spark, folder), k=500)


def approx_distinct_senders_by_mailbox(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and estimated distinct senders per export mailbox."""
    return sketches.approx_distinct_senders(parse.parse_headers(_export(spark, folder), eol="\n"))


def body_length_quantiles_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile body length per tag."""
    return sketches.approx_length_quantiles(_parsed(spark, folder).select("tag", "body"))


def request_latency_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile delivery delay, and the maximum, per client."""
    return sketches.request_latency_quantiles(_requests(spark, folder))


# Models --------------------------------------------------------------------

def _classify(spark, folder, model_type):
    _, scored = training.fit_and_score(_parsed(spark, folder), model_type, keep=["file", "tag"])
    return scored.select("file", "tag", "probability", "prediction")


def classify_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes scores of the held-out rows."""
    return _classify(spark, folder, "NaiveBayes")


def classify_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic-regression scores of the held-out rows."""
    return _classify(spark, folder, "LogisticRegression")


def classify_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Decision-tree scores of the held-out rows."""
    return _classify(spark, folder, "DecisionTreeClassifier")


def classify_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest scores of the held-out rows."""
    return _classify(spark, folder, "RandomForestClassifier")


def classify_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """Multilayer-perceptron scores of the held-out rows."""
    return _classify(spark, folder, "MultilayerPerceptronClassifier")


def naive_bayes_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Class priors and per-term log weights of the fitted naive Bayes model."""
    split = training.labelled_split(_parsed(spark, folder))
    model = models.fit_model(training.train_rows(split), "NaiveBayes")
    return models.naive_bayes_weights(spark, model)


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of all five classifiers on one split."""
    return training.compare_classifiers(_parsed(spark, folder))


def _evaluation(spark, folder):
    return training.train_and_evaluate(_parsed(spark, folder), None, DEFAULT_MODEL_TYPE)


def train_and_evaluate(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit the configured model, store it, and report micro precision, recall and F1."""
    result = training.train_and_evaluate(_parsed(spark, folder), model_path or scratch_path(spark, "model"))
    return result.metrics


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows per (actual, predicted) folder."""
    return _evaluation(spark, folder).confusion


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Micro precision, recall and F1 of the configured model."""
    return evaluate.overall_metrics(_evaluation(spark, folder).confusion)


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Support, precision, recall and F1 per tag."""
    return evaluate.per_class_metrics(_evaluation(spark, folder).confusion)


def misclassified_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows put in the wrong folder, with the model's confidence."""
    model, scored = training.fit_and_score(_parsed(spark, folder), DEFAULT_MODEL_TYPE,
                                           keep=["file", "subject", "tag"])
    return evaluate.misclassified(scored, models.model_labels(model), keep=["file", "subject"])


def stored_model_labels(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Class names of the stored model, loaded back; the reload must score identically."""
    path = model_path or scratch_path(spark, "model")
    result = training.train_and_evaluate(_parsed(spark, folder), path)
    loaded, labels = models.load_model(path)
    test = training.test_rows(training.labelled_split(_parsed(spark, folder)))

    def fingerprint(model):
        scored = models.score(model, test, keep=["file"])
        digest = F.xxhash64("file", "body", F.to_json(F.col("probability")), "prediction")
        return scored.agg(F.count(F.lit(1)), F.sum(digest.cast("decimal(38,0)"))).first()

    if fingerprint(result.model) != fingerprint(loaded):
        raise RuntimeError("reloaded model scores differently")
    rows = [(i, tag) for i, tag in enumerate(labels)]
    return spark.createDataFrame(rows, "label int, tag string")


def _stored_model(spark, folder):
    path = scratch_path(spark, "model")
    training.train_and_evaluate(_parsed(spark, folder), path)
    return path


def predict_requests_batch(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Responses of the stored model to every distinct request, also written as JSON lines."""
    model_path = _stored_model(spark, folder)
    out = output_path or scratch_path(spark, "responses")
    return scoring.predict_requests_batch(spark, _requests(spark, folder), model_path, out)


def sink_json_responses(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Responses written as JSON lines and read back with their schema."""
    out = output_path or scratch_path(spark, "responses")
    predict_requests_batch(spark, folder, out)
    return read_json_responses(spark, out)


def classify_untagged_export(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Every export row scored with the stored model; written as Parquet."""
    model_path = _stored_model(spark, folder)
    out = output_path or scratch_path(spark, "scored-export")
    return scoring.classify_export(spark, _export(spark, folder), model_path, out)


def _scored_export(spark, folder):
    model, _ = models.load_model(_stored_model(spark, folder))
    return scoring.score_export(model, _export(spark, folder))


def predicted_folder_by_mailbox(spark: SparkSession, folder: str) -> DataFrame:
    """Per mailbox, how many export rows the stored model puts in each folder."""
    return scoring.predicted_folder_by_mailbox(_scored_export(spark, folder))


def predicted_folder_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of sending, how the stored model spreads export rows over folders."""
    model, _ = models.load_model(_stored_model(spark, folder))
    return scoring.predicted_folder_by_month(scoring.score_export_with_dates(model, _export(spark, folder)))


def folder_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """How confident the stored model is on the export, per predicted folder."""
    return scoring.folder_confidence(_scored_export(spark, folder))


def sink_parquet_overwrite(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The parsed table written twice to one folder (the second replaces the first), read back."""
    out = output_path or scratch_path(spark, "parsed-copy")
    parsed = _parsed(spark, folder)
    write_parquet_overwrite(parsed, out)
    return write_parquet_overwrite(parsed, out)



# Improving the model -------------------------------------------------------

def tune_naive_bayes(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Cross-validated accuracy for each vocabulary size and smoothing; the best model is stored."""
    return selection.cross_validate(_parsed(spark, folder), model_path or scratch_path(spark, "tuned-model"))


def backtest_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """How models trained on older mail would have sorted each quarter, retrained every quarter or never."""
    return selection.backtest_by_quarter(_parsed(spark, folder))


def self_train_on_export(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Rounds of tagging the export and learning from it, with held-out accuracy; the last model is stored."""
    bodies = parse.extract_body(_export(spark, folder), mode="compat")
    return self_training.self_train(_parsed(spark, folder), bodies, model_path or scratch_path(spark, "self-trained-model"))


def retrain_with_new_mail(spark: SparkSession, folder: str, service: str | None = None, table_path: str | None = None) -> DataFrame:
    """The stored model against one trained with the newly tagged files as well, on held-out new mail; the better one is in service afterwards."""
    service = service or scratch_path(spark, "service")
    if deployment.model_in_service(spark, service) is None:
        deployment.start_service(_parsed(spark, folder), service)
    return deployment.retrain(_parsed(spark, folder), ingest_listed_files(spark, folder), service, table_path or scratch_path(spark, "all-tagged"))


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The five words that decided the folder of each distinct request."""
    model, _ = models.load_model(_stored_model(spark, folder))
    bodies = scoring.scan_requests(scoring.distinct_requests(_requests(spark, folder)))
    return review.explain_predictions(model, bodies, "request_id")


def messages_to_tag_next(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 export messages of each predicted folder that the stored model is least sure of."""
    model, _ = models.load_model(_stored_model(spark, folder))
    return review.messages_to_tag_next(model, _export(spark, folder))


def conflicting_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged files whose message is also filed under another tag."""
    return review.conflicting_tags(ingest_listed_files(spark, folder))


def accuracy_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """How much held-out mail is sorted, and rightly, above each confidence threshold."""
    _, scored = training.fit_and_score(_parsed(spark, folder), keep=["tag"])
    return review.accuracy_by_threshold(scored)


def sender_domain_folders(spark: SparkSession, folder: str) -> DataFrame:
    """How each sender domain's mail spreads over the predicted folders."""
    model, _ = models.load_model(_stored_model(spark, folder))
    return review.sender_domain_folders(model, ensure_parallelism(read_table(spark, folder, "outside_mail")))


def parser_effect_on_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy with each set of parsing rules."""
    return selection.compare_parsers({"compat": ingest_listed_files(spark, folder), "strict": ingest_listed_files_strict(spark, folder)})


def rank_correspondents(spark: SparkSession, folder: str) -> DataFrame:
    """People ranked by the mail they get from others who get much mail themselves."""
    return correspondents.rank_correspondents(_export(spark, folder))
