"""Group spelling variants: words that differ by one character from a much more frequent one.

Each word is marked with a terminator and rotated to every place.  A character
that is put last by the rotation can be skipped: ``color`` and ``colur`` share
the rotations ``r$col`` once the ``o`` and the ``u`` behind them are left out,
and ``colr`` has the same rotation in full.  So all words one edit apart meet in
ranges of equal prefixes when the rotations are sorted, and a range holds one
word per character of the alphabet at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.lines import ascii_lower
from ledgerkit.session import stage

#: What words are not made of: all but Latin letters, those of Western European languages included.
NOT_LETTERS = "[^A-Za-zÀ-ÿ]+"

#: Rotations longer than this are sorted by a digest, so that a long word takes little room.
_LONG = 63


def count_words(docs: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """word and n, its occurrences in all whole texts, of the words that are long and frequent enough.

    Words are stretches of letters with A-Z lower-cased.  Null and empty texts have none.
    """
    words = docs.select(F.explode(F.split(ascii_lower(F.col("text")), NOT_LETTERS)).alias("word"))
    counts = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """A row per word and rotation: in full, and without the character the rotation puts last.

    ``skipped`` tells the two apart.  ``leads`` marks the first of a row of equal
    characters: dropping either of them gives the same word.
    """
    rotation = "concat(substr(word, {}), '$', substr(word, 1, i))"
    key = f"if(length(word) <= {_LONG}, {rotation}, sha2({rotation}, 256))"
    full = f"transform(sequence(0, length(word)), i -> struct({key.format('i + 1', 'i + 1')} as key, false as skipped, false as leads))"
    # An empty substring before the first character makes it lead as well.
    leads = "substr(word, i + 1, 1) <> if(i = 0, '', substr(word, i, 1))"
    short = f"transform(sequence(0, length(word) - 1), i -> struct({key.format('i + 2', 'i + 2')} as key, true as skipped, {leads} as leads))"
    return words.select("word", "n", F.expr(f"inline(concat({full}, {short}))"))


def _neighbours(words: DataFrame) -> DataFrame:
    """word, n_near, the number of words one edit apart, and nearest, the most frequent of them, for words that have any."""
    group = Window.partitionBy("key")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("order"), "word")
    met = _rotations(words).select(
        "word",
        "skipped",
        "leads",
        F.count_if("skipped").over(group).alias("replaced"),
        F.count_if("leads").over(group).alias("longer"),
        F.count_if(~F.col("skipped")).over(group).alias("shorter"),
        F.first(entry).over(ranked).alias("top"),
        F.nth_value(entry, 2).over(ranked).alias("second"),
    )
    near = F.when(F.col("skipped"), F.col("replaced") - 1 + F.when(F.col("leads"), F.col("shorter")).otherwise(0))
    other = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    return (
        met.where("second is not null")
        .select("word", near.otherwise(F.col("longer")).alias("near"), other.alias("other"))
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min("other").alias("nearest"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the end of the chain of forms that starts at the word; each pass doubles the steps taken."""
    reached = stage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = stage(reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for each row of ``words`` (word, n), in which no word occurs twice.

    Words are near each other if they differ by exactly one character inserted,
    deleted or replaced; ``n_near`` counts them.  The form of a word is the most
    frequent word near it, the smaller one of equals, if that is at least
    ``ratio`` (above 1) times as frequent as the word itself.  ``root`` follows
    forms to the last one; a word without a form is its own root.

    A word of any length is compared; the time for one grows with the square of its length.
    """
    words = stage(words.select("word", "n").where("word is not null"))
    nearest_n = -F.col("nearest.order")
    frequent = nearest_n >= ratio * F.col("n")
    judged = stage(
        words.join(_neighbours(words), "word", "left").select(
            "word",
            F.when(frequent, F.col("nearest.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(frequent, nearest_n).alias("form_n"),
        )
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
