"""DuckDB reference SQL for the folder-of-tables jobs.

Each ``.sql`` file states, over the tables as views (``mail_export``,
``tagged_files``, ``folder_rules``, ``parsed_mail``, ``predict_requests``), what
one job in ``mailsift.plans.warehouse`` returns.  The tests run them in DuckDB
and compare with the Spark results.  A line ``-- include <part>`` stands for the
text of ``<part>.sql``: ``part_naive_bayes_weights`` trains the model of the
train rows, ``part_naive_bayes_scores`` applies it to the texts in ``docs``.
"""

from __future__ import annotations

import re
from importlib import resources


def with_parts(text: str) -> str:
    """``text`` with every included part in its place."""
    return re.sub(r"^-- include (\w+)\n", lambda m: load(m[1]), text, flags=re.MULTILINE)


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return with_parts(resources.files(__name__).joinpath(name + ".sql").read_text(encoding="utf-8"))
