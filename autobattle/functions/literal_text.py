"""Read Python dict dumps as JSON without a per-row Python parser.

The crawler wrote each match document with Python's ``str(dict)``: strings
in single quotes (double quotes when they hold an apostrophe), the bare words
``True``, ``False`` and ``None``, and ``\\xNN`` escapes for characters such as
U+00A0.  Spark's JSON reader already accepts single-quoted strings and the
``\\'`` escape, so only two rewrites are needed, both as JVM regular
expressions that never look inside string contents:

* bare ``True``/``False``/``None`` outside strings become JSON literals;
* ``\\xNN`` escapes become ``\\u00NN``, and ``\\UNNNNNNNN`` escapes become
  ``\\uNNNN`` or a UTF-16 surrogate pair of them.

Later crawls landed real JSON, which passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options for Spark's JSON reader when it reads a rewritten dump.
JSON_READ_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}

# Python's bare constants and the JSON literals they stand for.
PYTHON_CONSTANTS = (("True", "true"), ("False", "false"), ("None", "null"))

# A single- or double-quoted string, escapes included; possessive so that the
# scan is linear even on torn documents.
_QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""


def _bare_word_pattern(word: str) -> str:
    """Match everything up to the next occurrence of ``word`` outside strings.

    ``\\G`` chains the matches, so each one starts where the previous ended and
    the scan never restarts inside a string.  Group 1 is the text before the
    word, kept as is by the replacement.
    """
    first, rest = word[0], word[1:]
    return (
        r"(?s)\G((?:[^'\"" + first + r"]++|" + _QUOTED + "|"
        + first + r"(?!" + rest + r"\b))*+)" + word + r"\b"
    )


# The same for any of Python's constants.
_ANY_CONSTANT = (
    r"(?s)\G((?:[^'\"TFN]++|" + _QUOTED + r"|(?!(?:True|False|None)\b)[TFN])*+)(?:True|False|None)\b"
)


# An ``\x`` escape preceded by an even number of backslashes.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x"
# An ``\U`` escape (eight hex digits) preceded by an even number of backslashes.
_ASTRAL_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\U([0-9a-fA-F]{8})"


def _utf16_escape(hex_digits: Column) -> Column:
    """``\\uXXXX`` (or a surrogate pair of them) for a code point, as regex replacement text."""
    cp = F.conv(hex_digits, 16, 10).cast("long")
    offset = cp - F.lit(0x10000)
    high = F.lit(0xD800) + F.floor(offset / 1024)
    low = F.lit(0xDC00) + F.pmod(offset, F.lit(1024))
    return F.when(cp < 0x10000, F.format_string("\\\\u%04x", cp)).otherwise(
        F.format_string("\\\\u%04x\\\\u%04x", high, low)
    )


def _rewrite_astral_escapes(text: Column) -> Column:
    """Replace each distinct ``\\U`` escape by its JSON UTF-16 escape(s)."""
    codes = F.array_distinct(F.regexp_extract_all(text, F.lit(_ASTRAL_ESCAPE), 2))
    prefix = F.lit(r"(?<!\\)((?:\\\\)*+)\\U")
    return F.aggregate(
        codes,
        text,
        lambda acc, code: F.regexp_replace(acc, F.concat(prefix, code), F.concat(F.lit("$1"), _utf16_escape(code))),
    )


def _rewrite_escapes(text: Column, out: Column) -> Column:
    """``out`` with Python's escapes as JSON escapes; ``text`` is the dump that it comes from."""
    unescaped = F.regexp_replace(out, F.lit(_HEX_ESCAPE), F.lit(r"$1\\u00"))
    # Where no backslash is itself escaped, every ``\\x`` is an escape: a plain replacement does.
    plain = F.replace(out, F.lit("\\x"), F.lit("\\u00"))
    out = F.when(F.instr(text, "\\x") == 0, out).when(F.instr(text, "\\\\") == 0, plain).otherwise(unescaped)
    # Non-printable characters beyond the BMP are rare; only such rows pay
    # for the per-row patterns.
    return F.when(F.instr(text, "\\U") > 0, _rewrite_astral_escapes(out)).otherwise(out)


def python_literal_without_booleans(text: Column) -> Column:
    """Like :func:`python_literal_to_json`, with ``null`` for ``True`` and ``False`` too.

    One scan of the text does for readers of numbers, strings and lists.
    """
    constant = (F.instr(text, "None") > 0) | (F.instr(text, "True") > 0) | (F.instr(text, "False") > 0)
    out = F.when(constant, F.regexp_replace(text, F.lit(_ANY_CONSTANT), F.lit("$1null"))).otherwise(text)
    return _rewrite_escapes(text, out)


def python_literal_to_json(text: Column) -> Column:
    """Rewrite a Python literal dump into text Spark's JSON reader accepts.

    Single quotes are left in place (the reader is told to allow them), so
    string contents are never re-encoded.  NULL stays NULL.
    """
    # A pass runs only when its word occurs in the original text (the passes
    # never create one).  Testing the original column, not the previous
    # pass, keeps every pass evaluated at most once per row.
    out = text
    for word, literal in PYTHON_CONSTANTS:
        rewritten = F.regexp_replace(out, F.lit(_bare_word_pattern(word)), F.lit("$1" + literal))
        out = F.when(F.instr(text, word) > 0, rewritten).otherwise(out)
    return _rewrite_escapes(text, out)


def is_blank(text: Column) -> Column:
    """True for NULL or whitespace-only text."""
    return text.isNull() | F.regexp_like(text, F.lit(r"^\s*$"))


def document_variant(text: Column) -> Column:
    """Parse a dump or JSON document into a VARIANT holding the whole tree.

    NULL when the text is blank or not a complete document.
    """
    return F.when(~is_blank(text), F.from_json(python_literal_to_json(text), "variant", JSON_READ_OPTIONS))


def to_strict_json(text: Column) -> Column:
    """Strict JSON text denoting the same tree as the dump, or NULL if invalid."""
    return F.to_json(document_variant(text))
