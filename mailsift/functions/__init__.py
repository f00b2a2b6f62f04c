"""Column expressions used by the jobs; all run inside the JVM (no Python UDFs)."""

from mailsift.functions.headers import (
    body_compat,
    body_strict,
    header_compat,
    header_strict,
    parse_message,
)
from mailsift.functions.paths import is_hidden_path, mailbox_of, tag_from_path
from mailsift.functions.requests import request_body, request_is_valid
from mailsift.functions.text import remove_stop_words, tokenize

__all__ = [
    "body_compat",
    "body_strict",
    "header_compat",
    "header_strict",
    "parse_message",
    "is_hidden_path",
    "mailbox_of",
    "tag_from_path",
    "request_body",
    "request_is_valid",
    "remove_stop_words",
    "tokenize",
]
