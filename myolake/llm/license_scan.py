"""Find licence texts by the digest of their canonical form.

Case, punctuation, white space, titles, copyright lines and spellings that mean the same are taken out of
documents and known licences alike, so one digest join finds every variant. Whole documents and
their single lines are looked up, which covers licence files as well as one-line notices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from myolake.llm.license_texts import LICENSE_TEXTS, TITLE_LINES

# Spellings with the same legal meaning, as they stand after punctuation has become spaces.
SAME_MEANING = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("copyright owner", "copyright holder"),
    ("http ", "https "),
)


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without blank lines, copyright lines and the heading."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n©]+", " ")
    for spelling, usual in SAME_MEANING:
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    lines = F.transform(F.split(plain, "\n"), lambda line: F.trim(line))
    lines = F.filter(lines, lambda line: (line != "") & ~_is_copyright_line(line))
    # As the element of an array the lines are computed once, though the heading's end is looked up in them.
    return F.get(F.transform(F.array(lines), _without_heading), F.lit(0))


def _without_heading(lines: Column) -> Column:
    """The lines from the first one on that neither names a licence nor a holder. Further down, a line
    that begins with "copyright" can be part of a sentence."""
    first = F.array_position(F.transform(lines, lambda line: ~_is_heading(line)), True).cast("int")
    return F.when(first > 0, F.slice(lines, F.greatest(first, F.lit(1)), F.size(lines))).otherwise(F.array().cast("array<string>"))


def _is_heading(line: Column) -> Column:
    return (
        line.startswith("copyright") | line.startswith("portions copyright") | line.startswith("c 19") | line.startswith("c 20")
        | line.isin(*TITLE_LINES)
    )


def _is_copyright_line(line: Column) -> Column:
    """A notice naming a year or holder, not a sentence of the licence about copyright."""
    return (
        line.startswith("©") | line.startswith("copyright c ") | line.startswith("copyright ©")
        | line.rlike("^copyright ([0-9]{4}|yyyy)") | (line == "all rights reserved")
    )


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def known_digests(any_table: DataFrame, known: tuple[tuple[str, str], ...] = LICENSE_TEXTS) -> DataFrame:
    """(license_id, digest) of known licence texts, a table as small as their number."""
    texts = F.array(*(F.struct(F.lit(name).alias("license_id"), F.lit(text).alias("text")) for name, text in known))
    return (
        any_table.sparkSession.range(1).select(F.inline(texts))
        .select("license_id", _digest(F.concat_ws(" ", canonical_lines(F.col("text")))).alias("digest"))
        .distinct()
    )


def find_licenses(documents: DataFrame, known: tuple[tuple[str, str], ...] = LICENSE_TEXTS) -> DataFrame:
    """(doc_id, license_id, whole_text, n_lines): the licences of each document that has any.

    ``whole_text`` says that nothing but the licence is in the document; ``n_lines`` counts the
    lines that are a whole licence text or notice by themselves. Null and empty texts have no
    licence. Rows that repeat a doc_id count as one document.
    """
    lines = documents.select(F.col("doc_id").cast("long"), canonical_lines(F.col("text")).alias("lines"))
    # Place 0 is the whole document, and its lines follow.
    parts = lines.where(F.size("lines") > 0).select(
        "doc_id", F.posexplode(F.concat(F.array(F.concat_ws(" ", "lines")), F.col("lines"))).alias("place", "part")
    )
    return (
        parts.withColumn("digest", _digest(F.col("part")))
        .join(F.broadcast(known_digests(documents, known)), "digest")
        .groupBy("doc_id", "license_id")
        .agg(F.max(F.col("place") == 0).alias("whole_text"), F.count(F.when(F.col("place") > 0, 1)).alias("n_lines"))
    )
