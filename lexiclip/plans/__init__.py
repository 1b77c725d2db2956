"""Whole jobs over a folder of stored tables.

Each job is ``job(spark, root) -> DataFrame``: it reads the tables it needs
from ``root``, composes operators and, where the job produces tables or files,
writes them under a fresh folder of the session's shared folder.  Where the
result can be stated in SQL, a DuckDB statement over the same tables (as views
named after them) sits beside the job as ``<JOB>_SQL``; the tests compare both.
"""


def sql_text(template: str) -> str:
    """Fill the shared character classes into a SQL template."""
    from lexiclip.functions.text import VOWELS, WHITE_SPACE, WORD_CHAR
    return (template.replace("__WS__", WHITE_SPACE)
                    .replace("__WORD__", WORD_CHAR)
                    .replace("__VOWELS__", VOWELS))
