"""Line-first cleaning: judge every line, drop the failures, then reject documents that lost too much.

Each line of a text is tested against four rules, in SQL expressions only:

- navigation: separators such as ``|`` stand between most words;
- symbols: runs of decoration such as ``###`` or ``$$$`` hang on most words;
- punctuation: ``!!`` after most words, or a long run of words with none at all;
- boilerplate: a short line that is a licence, copyright, cookie or sign-up
  notice. One word such as "cookies" or "copyright" doesn't make it one.

Headings, table rows and short cries look like failures but belong to a text:
lines of few words with marks, and rows between bars, stay where a line next to
them passes or is a row as well.

Failing lines leave the text; the others stay exactly as they are. A document
goes when the words it lost exceed ``MAX_LOST`` of all its words, or when it
fails a base rule: fewer than ``MIN_WORDS`` words, or more than half of its
words inside three-word windows that the text repeats.

Words are maximal runs of characters other than ASCII white space. A null text
counts as empty: no words, so its document is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words inside repeated three-word windows
MAX_LOST = 50  # percent of words on removed lines

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
SEPARATORS = r"[|»›•·]"
DECORATED_WORD = r"[^\x20\x09-\x0D#*$%&<>]([#*$%&<>])\1+"  # marks that start a line or stand alone don't count
ANY_MARK = r"[|»›•·#*$%&<>!]"  # a line without one passes the first three rules
TABLE_ROW = r"^\s*\|.*\|\s*$"
PUNCTUATION = r"[.,;:!?…。、，！？؟।-]"
NOTICE = (
    r"(?i)\ball rights reserved\b|\b(licen[cs]ed|released|distributed) under ([\w.-]+ ){0,5}?(licen[cs]e|CC|creative commons)\b"
    r"|(\bcopyright|©|\(c\))[ ,]*(©|\(c\))? *(19|20)\d\d\b|\b(we|(web)?site) uses? cookies\b|\baccept (all )?cookies\b|\benable javascript\b"
    r"|^\W*(privacy policy|terms of (use|service)|subscribe|newsletter|sign (in|up)|log ?in|share (this|on \w+))\W*$"
)
NOTICE_HINT = r"(?i)\b(copyright|privacy policy|cookies?|terms of (use|service)|subscribe|newsletter|sign (in|up)|log ?in|share (this|on))\b|©"
NOTICE_WORDS = 25  # a longer line is prose that mentions such a notice
HINTED_WORDS = 12  # a line of so many words with two hints is a notice too
SHORT_LINE = 3
UNPUNCTUATED_WORDS = 60  # a line with so many words and no punctuation is not prose


def _spaced(text: Column) -> Column:
    """All ASCII white space as plain spaces; plain replacements are cheaper than a pattern."""
    for c in ("\t", "\n", "\x0b", "\f", "\r"):
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Windows compare by their 64-bit hashes. Most texts repeat none, which the
    distinct count shows; only the others sort their windows to place them.
    """

    def windows(w: Column) -> Column:
        # Shifts keep the order of the three words; they cannot overflow as a product would.
        return F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: x.bitwiseXOR(F.shiftleft(F.get(w, i + 1), 1)).bitwiseXOR(F.shiftleft(F.get(w, i + 2), 2)),
        )

    def covered(s: Column) -> Column:
        neighbours = F.arrays_zip(s.alias("x"), F.slice(s, F.lit(2), F.size(s)).alias("y"))
        same = F.filter(neighbours, lambda n: n["x"]["h"] == n["y"]["h"])
        places = F.transform(same, lambda n: F.array(*[n[side]["i"] + k for side in ("x", "y") for k in range(3)]))
        return F.size(F.array_distinct(F.flatten(places)))

    def repeated(h: Column) -> Column:
        located = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), _with(located, covered)).otherwise(0)

    return _with(_with(F.transform(words, lambda x: F.xxhash64(x)), windows), repeated)


def _judged(line: Column) -> Column:
    """One line with its word count, its verdict, and whether its neighbours may overrule that; cheap tests come first."""

    def judge(n: Column) -> Column:
        marked = line.rlike(ANY_MARK)
        separators = F.regexp_count(line, F.lit(SEPARATORS))
        navigation = marked & (separators > 0) & (4 * separators >= n)
        decorated = F.regexp_count(line, F.lit(DECORATED_WORD)) * 2 >= n
        shouted = F.regexp_count(line, F.lit("!!")) * 3 >= F.greatest(n, F.lit(4))
        unpunctuated = (n >= UNPUNCTUATED_WORDS) & ~line.rlike(PUNCTUATION)
        hinted = (n <= HINTED_WORDS) & (F.regexp_count(line, F.lit(NOTICE_HINT)) >= 2)
        notice = (n <= NOTICE_WORDS) & line.rlike(NOTICE_HINT + "|" + NOTICE) & (line.rlike(NOTICE) | hinted)
        fine = (n == 0) | ~(navigation | (marked & (decorated | shouted)) | unpunctuated | notice)

        def verdict(ok: Column) -> Column:  # only failures need a second look
            row = ~ok & line.rlike(TABLE_ROW)
            doubtful = ~ok & (line.rlike(TABLE_ROW) | ((n <= SHORT_LINE) & ~navigation & ~notice))
            return F.struct(line.alias("line"), n.alias("n"), ok.alias("ok"), row.alias("row"), doubtful.alias("doubtful"))

        return _with(fine, verdict)

    return _with(F.regexp_count(line, F.lit(WORD)), judge)


def _passing(judged: Column) -> Column:
    """The lines that pass, or that a neighbour speaks for."""

    def stays(x: Column, i: Column) -> Column:
        beside = [F.when(i > 0, F.get(judged, i - 1)), F.get(judged, i + 1)]
        return x["ok"] | (x["doubtful"] & F.coalesce(*[F.when(y["ok"] | (x["row"] & y["row"]), True) for y in beside], F.lit(False)))

    return F.filter(judged, stays)


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Judge every document: ``doc`` (the input row), its counts, ``clean_text`` and ``kept``.

    One row per input row. The input's columns stay inside the struct ``doc``,
    so none can clash with the new ones: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``clean_text`` (without the failing lines) and ``kept``.
    """
    given = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = given.select(
        "doc", "text", F.array_remove(F.split(_spaced(F.col("text")), " "), "").alias("words"), F.split("text", "\n").alias("lines")
    )
    counted = split.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _with(
            F.filter("lines", lambda x: x.rlike(WORD)), lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")
        ).alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        _with(
            _with(F.transform("lines", _judged), _passing),
            lambda ok: F.struct(
                F.array_join(F.transform(ok, lambda x: x["line"]), "\n").alias("text"),
                F.aggregate(ok, F.lit(0), lambda total, x: total + x["n"]).alias("n"),
            ),
        ).alias("rest"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    lost = 100 * (F.col("n_words") - F.col("rest.n"))
    return counted.select(
        "doc",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        F.col("rest.text").alias("clean_text"),
        (~failed & (lost <= MAX_LOST * F.col("n_words"))).alias("kept"),
    )


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``docs`` and the cleaned text.

    ``n_chars``, where the table has it, is brought up to date with the text.
    """
    passed = clean_lines(docs).where("kept")
    fresh = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return passed.select(*[fresh.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and verdict under the line and base rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
