"""Text normalisation rules used by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_bot_login(login: str | Column) -> Column:
    """True when a login names an automated account: it ends with ``[bot]``, case ignored."""
    c = F.col(login) if isinstance(login, str) else login
    return F.lower(c).endswith(F.lit("[bot]"))


def normalised_status(status: str | Column) -> Column:
    """Order status trimmed and upper-cased; null stays null."""
    c = F.col(status) if isinstance(status, str) else status
    return F.upper(F.trim(c))


def stripped(text: str | Column) -> Column:
    """Text without surrounding (Unicode) white space."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalised_email(email: str | Column) -> Column:
    """Email with surrounding (Unicode) white space removed and lower-cased; null when nothing is left."""
    cleaned = F.lower(stripped(email))
    return F.when(cleaned != "", cleaned)


def is_json_object(line: str | Column) -> Column:
    """Whether a line holds one whole JSON object and nothing else but white space around it.

    Parsers stop where the first object ends. Put into a list and into another object, the line is only
    read to its end if it is complete and nothing follows.
    """
    c = F.col(line) if isinstance(line, str) else line
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,string>>", strict)
    held = F.from_json(F.concat(F.lit('{"line":'), c, F.lit("}")), "line map<string,string>", strict)
    return F.coalesce((F.size(listed) == 1) & listed[0].isNotNull() & held["line"].isNotNull(), F.lit(False))
