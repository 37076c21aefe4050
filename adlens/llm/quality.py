"""Line-first quality rules: clean a text line by line, then judge what is left.

Three kinds of rules look at each line. By its punctuation, a line fails when
marks crowd out its words (decoration, shouting, menus split by bars), when it
breaks off in an ellipsis, as teasers do, or when very many words pass without
a single mark, as in lists of search words. By navigation, short lines that
end no sentence fail among links, which are known by their first words
("next", "log in") or by recurring throughout the text; headings and lists elsewhere
stay. Licences, cookie and script notices fail as boilerplate.

Failing lines are removed, with the empty lines that follow them. A document is
kept when it passes the basic limits on length and repetition and enough of its
text is left. Everything runs as column expressions. A null text counts as
empty. Repeated rows are kept.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.columns import WHITE_SPACE, count_of, let, word_count, words_of

SYMBOLS = "#*$%&|<>"
BOILERPLATE = (r"(?i)licensed under|all rights reserved|copyright (©|\(c\)|\d{4})|terms of (use|service)"
               r"|privacy policy|(uses?|accept) cookies|enable javascript")
LINK_WORDS = (r"(?i)^(home|next|previous|read more|more|share|tweet|print|menu|search|log ?in|log ?out|sign (in|up)"
              r"|register|subscribe|contact|about|faq|sitemap|archives?|skip to|back to|startseite|weiter|weiterlesen"
              r"|zurück|teilen|suche|anmelden|kontakt|impressum|accueil|suivant|précédent|lire la suite|partager"
              r"|rechercher|connexion|inicio|siguiente|anterior|leer más|compartir|buscar|contacto)(?!\pL)")
# A new line starts at a break that has words behind it, so that empty lines belong to the line before them.
NEW_LINE = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\x20\x09-\x0D])"

# A line of at most so many words may be a heading, a list item or a link.
SHORT_LINE = 5
# A short line found this often, numbers and marks aside, is a link.
LINK_REPEATS = 3
# A link makes a menu with others at most this many lines away.
MENU_REACH = 3
MAX_UNMARKED_WORDS = 40
MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_MARKS_PER_WORD = 0.3
MIN_LEFT = 0.5


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words in any window of ``size`` words that occurs twice or more in the text.

    Windows are sorted by content, so that equal ones are neighbours; the words
    under them are then counted in text order, each once.
    """
    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - size),
            lambda i: F.struct(F.xxhash64(*(F.get(w, i + k) for k in range(size))).alias("h"),
                               i.alias("at")))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
        return F.aggregate(places, start, lambda done, at: F.struct(
            (done["n"] + F.least(F.lit(size), at - done["last"])).alias("n"), at.alias("last")),
            lambda done: done["n"])

    found = let(words, lambda w: F.when(F.size(w) >= size, let(F.sort_array(windows(w)), repeated)))
    return F.coalesce(covered(F.sort_array(F.transform(found, lambda x: x["at"]))), F.lit(0))


def line_passes(line: Column) -> Column:
    """Whether a line taken alone reads as text, by its punctuation and without boilerplate."""
    marks = count_of(line, SYMBOLS) + F.regexp_count(line, F.lit("!!+"))
    return let(word_count(line), lambda n: (marks <= MAX_MARKS_PER_WORD * n)
               & ((n <= MAX_UNMARKED_WORDS) | line.rlike(r"\p{Po}"))) \
        & ~F.rtrim(line, F.lit(WHITE_SPACE)).rlike(r"(\.\.\.|…)[\])]?\z") & ~line.rlike(BOILERPLATE)


def _is_short(line: Column) -> Column:
    ends = F.rtrim(line, F.lit(WHITE_SPACE)).rlike(r"[.!?:;,…。！？][\"'”’»)\]]*\z")
    return (F.length(line) < 200) & word_count(line).between(1, SHORT_LINE) & ~ends


def _recurring(names: Column) -> Column:
    """For each name in order, whether it occurs ``LINK_REPEATS`` times or more; null never does."""
    # Sorted by name, equal ones are neighbours; sorted by place, the answers are back in order.
    def mark(s: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            runs = (F.get(s, i - k)["name"] == F.get(s, i - k + LINK_REPEATS - 1)["name"] for k in range(LINK_REPEATS))
            return functools.reduce(Column.__or__, (F.coalesce(run, F.lit(False)) & (
                F.get(s, i - k)["name"] == x["name"]) for k, run in enumerate(runs)))

        return F.transform(s, lambda x, i: F.struct(x["at"].alias("at"), F.coalesce(same(x, i), F.lit(False)).alias("is")))

    placed = F.transform(names, lambda name, i: F.struct(name.alias("name"), i.alias("at")))
    return F.transform(F.sort_array(let(F.sort_array(placed), mark)), lambda x: x["is"])


def links(lines: Column) -> Column:
    """For each line: 0 for a sentence or a long line, 1 for another short line, 2 for a link."""
    names = F.transform(lines, lambda line: F.when(_is_short(line), F.trim(F.regexp_replace(F.lower(line), r"\PL+", " "))))
    return let(names, lambda names: let(
        _recurring(F.transform(names, lambda name: F.nullif(name, F.lit("")))),
        lambda recurring: F.transform(names, lambda name, i: F.when(name.isNull(), 0).when(
            F.get(recurring, i) | name.rlike(LINK_WORDS), 2).otherwise(1))))


def in_menu(kinds: Column, i: Column) -> Column:
    """Whether line ``i`` is a link near another one, or a short line with links on both sides."""
    def link(*steps: int) -> Column:
        found = (F.coalesce(F.get(kinds, i + step) == 2, F.lit(False)) for step in steps)
        return functools.reduce(Column.__or__, found).cast("int")

    near = range(1, MENU_REACH + 1)
    return (F.get(kinds, i) > 0) & (link(0) + link(*near) + link(*(-step for step in near)) >= 2)


def cleaned_text(text: Column) -> Column:
    """``text`` without the lines that fail a rule."""
    return let(F.split(text, NEW_LINE), lambda lines: let(links(lines), lambda kinds: F.array_join(
        F.filter(lines, lambda line, i: line_passes(line) & ~in_menu(kinds, i)), "\n")))


def assess(docs: DataFrame) -> DataFrame:
    """Add quality measures, the verdict ``kept`` and ``cleaned``, the text without failing lines.

    Columns of ``docs`` that have one of the new names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(text, "\n")
    with_words = F.filter(lines, lambda line: F.trim(F.translate(line, WHITE_SPACE, " ")) != "")
    return (docs.withColumn("_words", words_of(F.col("text")))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.translate(text, WHITE_SPACE, "")).cast("long"),
                "n_symbols": count_of(text, SYMBOLS).cast("long"),
                "n_dup_lines": let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x)))
                .cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
                "cleaned": cleaned_text(text),
            })
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed")
                        & (F.length("cleaned") >= MIN_LEFT * F.length(text)))
            .drop("_words"))
