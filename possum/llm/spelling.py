"""Group words that differ by one letter under the most frequent spelling.

A word with an end mark is written in all its rotations. Words that differ in one letter
have rotations that are equal but for their last letter, so rotations without it, sorted,
bring near words together. Such a group has at most one word for each letter and one
that lacks the letter, whatever the number of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.session import pass_small_batches, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
NO_LETTER = re.compile("[^A-Za-zÀ-ÿ]")
#: Code points of a text that are split into words at a time, and words counted before counts are passed on.
PART_CHARS, KNOWN_WORDS = 1 << 18, 1 << 17
#: Beyond so many letters, a side of a rotation is written as its digest.
SIDE_LETTERS = 32
#: How a rotation comes from its word: whole, without the first of a run of equal letters, without another letter.
WHOLE, FIRST, LATER = range(3)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences, over all texts of a one-column table.

    Words are the longest runs of letters, A-Z in lower case. Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Counter()
        table = lambda: pa.RecordBatch.from_arrays([pa.array(known, pa.string()), pa.array(known.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                text, start = (value.as_py() or b"").lower().decode(), 0
                while start < len(text):
                    gap = NO_LETTER.search(text, start + PART_CHARS)
                    end = gap.start() if gap else len(text)
                    known.update(LETTERS.findall(text, start, end))
                    start = end
                    if len(known) > KNOWN_WORDS:
                        yield table()
                        known.clear()
        yield table()

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def sides(letters: str) -> list[str]:
    """The first 0, 1, 2 ... letters, long ones as a digest of fixed size."""
    found, digest = [letters[:i] for i in range(min(len(letters), SIDE_LETTERS) + 1)], md5(letters[:SIDE_LETTERS].encode())
    for letter in letters[SIDE_LETTERS:]:
        digest.update(letter.encode())
        found.append(digest.hexdigest())
    return found


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """All rotations of the word with an end mark: whole, and without the letter that comes last."""
    before, after = sides(word), sides(word[::-1])[::-1]
    for i, letter in enumerate(word):
        yield f"{after[i]}${before[i]}", WHOLE
        yield f"{after[i + 1]}${before[i]}", LATER if i and word[i - 1] == letter else FIRST
    yield f"${before[-1]}", WHOLE


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``nearest``: how many words differ from it in one letter, and the most frequent of them.

    ``words`` has distinct ``word`` and ``n``. Only words with a near one have a row. ``nearest``
    holds ``rarity``, its count below zero, and ``word``; ties go to the first word in code-point order.
    """

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                rows = [(r, w, -n, e) for w, n in zip(*(c.to_pylist() for c in part.columns)) for r, e in rotations(w)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["rotation", "word", "rarity", "edit"])

    rows = words.select("word", "n").mapInArrow(rotate, "rotation string, word string, rarity long, edit long")
    groups = rows.groupBy("rotation").agg(F.collect_list(F.struct("rarity", "word", "edit")).alias("members")).where("size(members) > 1")
    each = groups.select(F.explode("members").alias("own"), "members")
    # A word without the letter is met by a longer one only once, at the first of its equal letters.
    both_lack_one = lambda a, b: (a["edit"] != WHOLE) & (b["edit"] != WHOLE)
    is_near = lambda a, b: (a["word"] != b["word"]) & (both_lack_one(a, b) | (F.greatest(a["edit"], b["edit"]) == FIRST))
    near = each.select(F.col("own.word").alias("word"), F.filter("members", lambda other: is_near(F.col("own"), other)).alias("near"))
    nearest = F.array_min(F.transform("near", lambda other: F.struct(other["rarity"].alias("rarity"), other["word"].alias("word"))))
    return near.where("size(near) > 0").groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(nearest).alias("nearest"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where the forms of a word end; ``forms`` has ``word`` and ``form`` and no circle.

    Every pass doubles the steps taken, so passes grow with the logarithm of the longest chain.
    """
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "roots")
    while not roots.where("open").isEmpty():
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(step, "root", "left")
        roots = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), "roots")
    return roots.select("word", "root")


def spelling_variants(texts: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of all words of a one-column table of texts.

    Words have ``least_letters`` and ``least_count`` or more. The form of a word is the most
    frequent one that differs by a letter inserted, deleted or replaced, if that stands ``times``
    as often or more; else it is null. The root is where forms end, the word itself without one.
    """
    pass_small_batches(texts.sparkSession)
    counts = word_counts(texts).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = stored(counts, "words")
    found = words.join(near_words(words), "word", "left")
    has_form = -F.col("nearest.rarity") >= times * F.col("n")
    formed = stored(
        found.select(
            "word", F.when(has_form, F.col("nearest.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, -F.col("nearest.rarity")).alias("form_n"),
        ),
        "forms",
    )
    rooted = formed.join(last_forms(formed.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
