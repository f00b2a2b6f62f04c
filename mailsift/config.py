"""Fixed names and defaults shared by the jobs."""

from __future__ import annotations

# The fifteen mail headers that ingest extracts, in column order, with the
# snake_case column each one fills.
HEADER_COLUMNS: list[tuple[str, str]] = [
    ("Message-ID", "message_id"),
    ("Date", "sent_date"),
    ("From", "from_addr"),
    ("To", "to_addrs"),
    ("Subject", "subject"),
    ("Mime-Version", "mime_version"),
    ("Content-Type", "content_type"),
    ("Content-Transfer-Encoding", "content_transfer_encoding"),
    ("X-From", "x_from"),
    ("X-To", "x_to"),
    ("X-cc", "x_cc"),
    ("X-bcc", "x_bcc"),
    ("X-Folder", "x_folder"),
    ("X-Origin", "x_origin"),
    ("X-FileName", "x_filename"),
]

HEADER_NAMES: list[str] = [name for name, _ in HEADER_COLUMNS]
PARSED_COLUMNS: list[str] = [column for _, column in HEADER_COLUMNS] + ["body"]

# Tokens removed before counting terms; this short list replaces any language
# stop-word list.
STOP_WORDS: list[str] = ["http", "https", "amp", "rt", "t", "c", "the"]

# The tokenizer splits on every character outside ASCII letters, digits and "_".
TOKEN_SPLIT_PATTERN = r"\W"

VOCABULARY_SIZE = 500
SPLIT_SEED = 100
TRAIN_PERCENT = 70

# Folder categories used when no rule table is given: path fragments in
# priority order; the first one a path contains is its class.
DEFAULT_CATEGORIES: list[str] = [
    "tagged/business",
    "tagged/chain",
    "tagged/mail",
    "tagged/trading",
    "tagged/announcements",
    "tagged/hr",
    "tagged/personal",
]

MODEL_TYPES: list[str] = [
    "NaiveBayes",
    "LogisticRegression",
    "DecisionTreeClassifier",
    "RandomForestClassifier",
    "MultilayerPerceptronClassifier",
]
DEFAULT_MODEL_TYPE = "NaiveBayes"

# Where the tagged tree lies in file listings.
TAGGED_ROOT = "file:/data/mail/tagged"
