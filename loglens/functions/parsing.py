"""Column expressions that cut a raw log line into fields.

A line looks like ``HH:mm:ss.SSS [thread] LEVEL logger - message`` with the level padded to five
characters. The fields are fixed by position, never inferred:

* ``time_text`` -- the text up to the first blank (the whole line when it has none); null for an
  empty or blank-only line.
* ``level`` -- the third token when the right-trimmed line is split at every single blank, so two
  adjacent blanks give an empty token and a blank inside the thread name shifts the level.
* ``message`` -- the text after the first ``" - "``, keeping one leading blank; without a
  separator, the line minus its first character; null for an empty or blank-only line.
* ``tod_ms`` -- milliseconds since midnight when ``time_text`` is exactly ``HH:mm:ss.SSS`` with a
  24-hour clock, else null.
* ``body`` -- the message without its one leading blank, so that ``^`` in a regex anchors at the
  first real character.

All expressions are built-in Spark functions, so they run inside whole-stage code generation and
never leave the JVM. Every expression is null-safe: the optimizer may evaluate a filter before
or after a projection, so no expression may throw on a short or odd line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid time of day: two-digit hour 00-23, minute and second 00-59, a dot and three-digit
# milliseconds, ASCII digits only, nothing before or after (``\z`` is the absolute end, unlike
# ``$``, which also matches before a final carriage return).
TIME_OF_DAY_REGEX = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"

# The separator between the logger and the message.
MESSAGE_SEPARATOR = " - "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: str | Column = "line") -> Column:
    """The line with one trailing carriage return removed, so CRLF and LF files read alike."""
    line = _col(line)
    return F.when(
        line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - F.lit(1))
    ).otherwise(line)


def is_blank(text: str | Column) -> Column:
    """True for an empty or blank-only text (blank means the space character)."""
    return F.rtrim(_col(text)) == F.lit("")


def time_text_col(text: str | Column = "text") -> Column:
    """Token 0: the text up to the first blank; null for an empty or blank-only line."""
    text = _col(text)
    return F.when(~is_blank(text), F.substring_index(text, " ", 1))


def level_col(text: str | Column = "text") -> Column:
    """Token 2 of the right-trimmed line split at single blanks; null with fewer than 3 tokens.

    ``get`` returns null past the end of the array, where ``[]`` would fail under ANSI mode. The
    split stops after four pieces, so long messages are not cut up for nothing.
    """
    return F.get(F.split(F.rtrim(_col(text)), " ", 4), 2)


def message_col(text: str | Column = "text") -> Column:
    """The text after the first ``" - "`` with one leading blank kept.

    Without a separator ``instr`` is 0, so the result is the line minus its first character.
    """
    text = _col(text)
    start = F.instr(text, MESSAGE_SEPARATOR) + F.lit(2)
    return F.when(~is_blank(text), F.substr(text, start))


def tod_ms_col(time_text: str | Column = "time_text") -> Column:
    """Milliseconds since midnight for a valid ``HH:mm:ss.SSS`` text, else null."""
    t = _col(time_text)

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).try_cast("long")

    value = (
        part(1, 2) * F.lit(3_600_000)
        + part(4, 2) * F.lit(60_000)
        + part(7, 2) * F.lit(1_000)
        + part(10, 3)
    )
    return F.when(t.rlike(TIME_OF_DAY_REGEX), value)


def body_col(message: str | Column = "message") -> Column:
    """The message with its first character removed when that character is a blank."""
    m = _col(message)
    return F.when(m.startswith(" "), F.substr(m, F.lit(2))).otherwise(m)


def utf16_length(text: str | Column) -> Column:
    """Length in UTF-16 code units: characters outside the Basic Multilingual Plane count 2.

    Spark's ``length`` counts code points, so the text is encoded as UTF-16 and its bytes halved.
    """
    return F.shiftright(F.octet_length(F.encode(_col(text), "UTF-16BE")), 1).cast("long")


def logger_col(text: str | Column = "text") -> Column:
    """The logger: the last blank-separated token before the first ``" - "``.

    Null without a separator, or when the text before it has fewer than four tokens (time,
    thread, level, logger), so a line whose logger is missing does not report its level.
    """
    text = _col(text)
    tokens = F.split(F.trim(F.substring_index(text, MESSAGE_SEPARATOR, 1)), " +")
    return F.when(
        (F.instr(text, MESSAGE_SEPARATOR) > 0) & (F.size(tokens) >= 4), F.element_at(tokens, -1)
    )
