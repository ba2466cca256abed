"""Quality rules for documents, with a cross-document line frequency per source.

A line that more than one in a hundred of a source's documents carry is furniture of that source: navigation, a
footer, a notice. The rule hashes normalised lines, counts in how many distinct documents of the
source each occurs, removes lines above the limit, and rejects documents of which little is left.
Documents also fail on plain counts: too few words, or mostly repeated word triples.

Everything is built-in Spark functions. The corpus is shuffled only as (source, document, line) hashes
that are combined before the shuffle, so a source holding a third of all rows is spread over all
tasks. Exact copies of a document count once. At most ``lines per document / max_share`` lines of a
source can exceed the limit, so the list of removed lines stays short however large the source is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline.llm.tables import read_table
from bookline.session import materialize

# A line is removed when more than this share of its source's distinct documents carry it ...
MAX_SHARE = 0.01
# ... and at least this many do, so that tiny sources keep their text.
MIN_DOCUMENTS = 20
# A document is depleted when less than this share of its words is left.
MIN_KEPT_SHARE = 0.3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_frequent_words")

_SPACE = r"[ \\t-\\r]+"


def _text_lines(text: str) -> str:
    """SQL: the lines of ``text`` that hold a word."""
    return rf"filter(split({text}, '\\n'), l -> l rlike '[^ \\t-\\r]')"


def _line_key(line: str) -> str:
    """SQL: hash of a line without its case and outer white space."""
    return f"xxhash64(lower(trim(both ' \t\n\x0b\x0c\r' from {line})))"


def _n_words(text: str) -> str:
    """SQL: number of words of a short text."""
    return f"size(filter(split({text}, '{_SPACE}'), w -> w <> ''))"


def frequent_lines(docs: DataFrame, max_share: float = MAX_SHARE,
                   min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per source, the keys of the lines above the limit: ``source, frequent_lines``.

    Documents without text count neither as documents nor as copies. A NULL source is a source.
    """
    texts = docs.where(F.col("text").isNotNull()).select(
        F.col("source").alias("source"), F.unhex(F.md5(F.col("text"))).alias("text_key"),
        F.expr(f"array_distinct(transform({_text_lines('text')}, l -> {_line_key('l')}))").alias("lines"))
    # The NULL line stands for the document itself, so one pass counts documents and lines.
    lines = texts.select("source", "text_key", F.explode(
        F.concat(F.array(F.lit(None).cast("long")), F.col("lines"))).alias("line"))
    counts = lines.distinct().groupBy("source", "line").agg(F.count("*").alias("n"))
    counts = materialize(counts.where((F.col("n") >= min_documents) | F.col("line").isNull()), "line-counts")
    totals = counts.where(F.col("line").isNull()).select(F.col("source").alias("_source"), F.col("n").alias("n_docs"))
    # Lines below the limit go while they are rows, so only the few that remain of a source meet in one.
    frequent = (counts.where(F.col("line").isNotNull())
                .join(totals, F.col("source").eqNullSafe(F.col("_source")))
                .where(F.col("n") > F.lit(float(max_share)) * F.col("n_docs")))
    return frequent.groupBy("source").agg(F.collect_list("line").alias("frequent_lines"))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that occur twice or more.

    Windows are sorted by hash, so equal ones are neighbours, and the positions of the repeated ones
    are sorted again to count the words they cover: no step grows with the square of a text. The two
    windows cut short by the end of the text differ from all others and from each other.
    """
    windows = docs.withColumn("_grams", F.expr(
        "transform(_words, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2)))"))
    ordered = windows.withColumn("_ordered", F.expr(
        "if(size(array_distinct(_grams)) = size(_grams), array(),"
        " sort_array(transform(_grams, (g, i) -> struct(g as g, i as i))))"))
    places = ordered.withColumn("_places", F.expr(
        "sort_array(transform(filter(_ordered, (x, k) -> get(_ordered, k - 1).g <=> x.g"
        " or get(_ordered, k + 1).g <=> x.g), x -> x.i))"))
    return places.withColumn("n_repeat_words", F.expr(
        "aggregate(transform(_places, (p, k) -> least(3, coalesce(get(_places, k + 1), p + 3) - p)),"
        " 0L, (a, x) -> a + x)"))


def judge_documents(docs: DataFrame, frequent: DataFrame, min_kept_share: float = MIN_KEPT_SHARE,
                    min_words: int = MIN_WORDS) -> DataFrame:
    """Every row of ``docs`` with its counts, its verdict and its text without frequent lines.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_frequent_words
    (words in removed lines), base_failed, kept and clean_text. A NULL text counts as empty and
    fails; repeated rows are judged alike; other columns pass through, except that an added column replaces
    one of the same name.
    """
    # The lists are written first: the planner then knows their size and broadcasts them if they are small, so
    # that texts stay where they are.
    source = materialize(frequent.select(F.col("source").alias("_source"), F.col("frequent_lines").alias("_frequent")),
                         "frequent-lines")
    others = [c for c in docs.columns if c not in ("source", "text")]
    rows = docs.select(F.struct(*others).alias("_row"), "source", "text")
    joined = rows.join(source, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = (joined.withColumn("_text", text)
               .withColumn("_words", F.expr(f"filter(split(_text, '{_SPACE}'), w -> w <> '')"))
               .withColumn("_lines", F.expr(_text_lines("_text")))
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
               .withColumn("n_symbols", (F.length("_text") - F.length(
                   F.regexp_replace("_text", "[#*$%&|<>]+", ""))).cast("long"))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
               .withColumn("n_frequent_words", F.expr(
                   "if(_frequent is null, 0L, aggregate(filter(_lines, l -> array_contains(_frequent,"
                   f" {_line_key('l')})), 0L, (a, l) -> a + {_n_words('l')}))")))
    judged = (_repeated_words(counted)
              .withColumn("base_failed", (F.col("n_words") < min_words) |
                          (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
              .withColumn("kept", ~F.col("base_failed") & (
                  F.col("n_words") - F.col("n_frequent_words") >= min_kept_share * F.col("n_words")))
              .withColumn("clean_text", F.expr(
                  r"if(n_frequent_words = 0, _text, array_join(filter(split(_text, '\\n'),"
                  f" l -> not array_contains(_frequent, {_line_key('l')})), '\\n'))")))
    # A filter on the verdict must not be pushed below this point, where it would be worked out again for
    # every word; it can't pass the generator.
    added = (*COUNTS, "base_failed", "kept", "clean_text")
    passed = [F.col("_row")[c].alias(c) if c in others else F.col(c) for c in docs.columns if c not in added]
    return judged.select(*passed, F.inline(F.array(F.struct(*added))))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without frequent lines; ``n_chars``, if there, follows the new text."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "source", "text")
    judged = judge_documents(rows, frequent_lines(docs)).where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged.select(*(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return judge_documents(docs, frequent_lines(docs)).select("doc_id", *COUNTS, "base_failed", "kept")
