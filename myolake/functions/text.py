"""Text helpers that stay inside Spark's generated code."""

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line, no-break space,
# ogham space, en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


# The same characters, listed for ``trim``.
WHITE_SPACE_CHARS = (
    "".join(map(chr, range(0x09, 0x0E))) + "\u0020\u0085\u00a0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.trim(c, F.lit(WHITE_SPACE_CHARS))


def empty_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


@lru_cache(maxsize=1)
def decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, for ``translate``."""
    digits = [
        ch
        for ch in map(chr, range(0x110000))
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9")
    ]
    return "".join(digits), "".join(str(unicodedata.decimal(ch)) for ch in digits)


def ascii_digits(c: Column) -> Column:
    """Replace decimal digits of any script by their ASCII form."""
    src, dst = decimal_digit_map()
    return F.translate(c, src, dst)


def try_cast(c: Column, dtype: str) -> Column:
    """Cast that yields null instead of failing on a value that does not convert."""
    return c.try_cast(dtype)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(c: Column) -> Column:
    """Fields of text that is exactly one standard JSON object, as a map of name to value text; else null.

    Spark's JSON functions stop after the first value and ignore what follows. Here the text is
    the first element of an array closed by a mark that depends on the text, so only a complete
    object with nothing behind it leaves two elements with the mark last.
    """
    mark = F.xxhash64(c).cast("string")
    wrapped = F.concat(F.lit("["), c, F.lit(',{"end":"'), mark, F.lit('"}]'))
    found = F.from_json(wrapped, "array<map<string,string>>", STRICT_JSON)
    complete = F.ltrim(c, F.lit(" \t\r\n")).startswith("{") & (F.size(found) == 2)
    return F.when(complete & (F.get(found, F.lit(1))["end"] == mark), F.get(found, F.lit(0)))
