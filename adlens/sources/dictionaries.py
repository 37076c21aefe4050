"""Side inputs: the app dictionary and the stop-word list.

The app dictionary is tab-separated text: zero-based field 1 is the app name
and field 4 the app ID. When an app ID occurs on several lines the last line
wins, so every reader needs a line position; tables of lines carry it as
``line_no`` and text files get one from the file path and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import trim_control


def app_dict(lines: DataFrame, line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """One name per app ID, as the tagging jobs read it.

    Split on every tab keeping empty fields; lines under 5 fields are skipped;
    both fields are verbatim. The line with the largest ``order_col`` wins.
    The aggregation is partial per task, so a hot app ID does not gather its
    lines in one task.
    """
    fields = F.split(F.col(line_col), "\t", -1)
    kept = (lines.where(F.size(fields) >= 5)
            .select(fields[4].alias("appid"), fields[1].alias("appname"), F.col(order_col)))
    return kept.groupBy("appid").agg(F.max_by("appname", order_col).alias("appname"))


def app_dict_trimmed(lines: DataFrame, line_col: str = "line",
                     order_col: str = "line_no") -> DataFrame:
    """One name per trimmed app ID, as the media report reads it.

    Trailing empty fields are discarded before counting fields; lines left
    with fewer than 5 are skipped. Both fields lose leading and trailing
    characters up to U+0020; wider Unicode spaces stay.
    """
    fields = F.split(F.regexp_replace(F.col(line_col), r"\t+\z", ""), "\t", -1)
    kept = (lines.where(F.size(fields) >= 5)
            .select(trim_control(fields[4]).alias("appid"),
                    trim_control(fields[1]).alias("appname"), F.col(order_col)))
    return kept.groupBy("appid").agg(F.max_by("appname", order_col).alias("appname"))


def numbered_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_no, line)`` with positions in file order.

    The position is (file path, byte offset of the split, row within the
    split), taken before any shuffle, so "later lines win" holds across files.
    """
    text = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    return text.select(F.struct("_path", "_block", "_row").alias("line_no"), "line")


def read_app_dict(spark: SparkSession, path: str, trimmed: bool = False) -> DataFrame:
    """Read a TSV app dictionary file into ``(appid, appname)``."""
    lines = numbered_text_lines(spark, path)
    return app_dict_trimmed(lines) if trimmed else app_dict(lines)


def stop_word_set(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct stop words, exact: untrimmed and case-sensitive."""
    return words.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop-word file, one untrimmed word per line."""
    return stop_word_set(spark.read.text(path), "value")
