"""Grouping of spelling variants: words that differ by one letter, found with an FM-index.

A word with one edit keeps at least one of its halves. Each search therefore matches one half exactly
and extends across the other, allowing one edit. An FM-index extends to the left only, so there are
two: one over the words, which matches second halves first, and one over the words read backwards,
which matches first halves first. A state of a search is an interval of suffix ranks; all searches of
a part of the vocabulary advance together.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerrank.llm.storage import saved

#: Shortest words compared, in letters, and the least occurrences that make a word.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A word is a variant of a near word that occurs at least so many times as often.
RATIO = 5
#: Words that one index holds, on average.
INDEX_WORDS = 20_000
#: Distinct words counted in a task before they are passed on.
COUNTED_WORDS = 400_000
#: Doublings that follow any chain of forms: counts grow by RATIO from link to link, up to 2^63.
DOUBLINGS = 5

#: One byte per code point: A-Z in lower case, a-z and U+00C0 to U+00FF as they are, all else blank.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def letter_runs(text: str | None) -> bytes:
    """The text with one byte per code point, where anything but letters is a blank."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS)


def count_words(docs: DataFrame, text_col: str = "text", *, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words long and frequent enough; null and empty texts have none."""

    def count(batches):
        found: Counter = Counter()

        def flush():
            words = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= least_letters]
            found.clear()
            return pd.DataFrame(words, columns=["word", "n"])

        for pdf in batches:
            for text in pdf["text"]:
                found.update(letter_runs(text).split())
                if len(found) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in their order, by doubling the length that is compared."""
    size = len(codes)
    rank, step = codes.astype(np.int64), 1
    while True:
        later = np.zeros(size, np.int64)
        later[:-step] = rank[step:] + 1
        key = rank * (max(size, 256) + 1) + later
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        step *= 2
        if rank[order[-1]] == size - 1 or step >= size:
            return order


class WordIndex:
    """An FM-index over distinct words in one byte per letter, with a zero byte around each."""

    def __init__(self, words: list[bytes]):
        codes = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        self.order = suffix_order(codes)
        self.span = len(codes) + 1
        before = codes[self.order - 1].astype(np.int64)
        # Place k of letter c among the letters before the suffixes is also the rank of the suffix it starts.
        self.places = np.sort(before * self.span + np.arange(len(codes)))
        self.letters = np.unique(codes)[1:].astype(np.int64)
        self.starts = np.flatnonzero(codes == 0)

    def extend(self, letter, low, high) -> tuple[np.ndarray, np.ndarray]:
        """The rank intervals after the letter is put in front."""
        at = letter * self.span
        return np.searchsorted(self.places, at + low), np.searchsorted(self.places, at + high)

    def one_edit(self, asked: list[bytes], exact_letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``asked``, place in the words) of all pairs one edit apart.

        The last ``exact_letters`` of a word asked stay as they are; the edit is in the letters before them.
        """
        text = np.frombuffer(b"".join(asked), np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, asked), np.int64, len(asked))
        starts = np.cumsum(sizes) - sizes
        # A state: the word asked, its letters still to match, and the ranks of the suffixes that match so far.
        who, left = np.arange(len(asked)), sizes.copy()
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.starts), np.int64)
        while (open_ := np.flatnonzero((left > sizes - exact_letters) & (low < high))).size:
            left[open_] -= 1
            low[open_], high[open_] = self.extend(text[starts[open_] + left[open_]], low[open_], high[open_])

        def match(state):
            who, left, low, high = state
            low, high = self.extend(text[starts[who] + left - 1], low, high)
            return [x[low < high] for x in (who, left - 1, low, high)]

        exact = [x[low < high] for x in (who, left, low, high)]
        edited = [np.zeros(0, np.int64)] * 4
        pairs = [np.zeros((0, 2), np.int64)]
        while len(exact[0]) or len(edited[0]):
            done = edited[1] == 0
            low, high = self.extend(0, edited[2][done], edited[3][done])
            whole = low < high
            pairs.append(np.stack([edited[0][done][whole], np.searchsorted(self.starts, self.order[low[whole]])], 1))
            edited = match([x[~done] for x in edited])

            who, left, low, high = exact
            more = left > 0
            skipped = [who[more], left[more] - 1, low[more], high[more]]
            # Any letter may stand before the match, as one too many or in place of the word's own.
            whom, letter = np.repeat(np.arange(len(who)), len(self.letters)), np.tile(self.letters, len(who))
            low, high = self.extend(letter, low[whom], high[whom])
            found = low < high
            whom, letter, low, high = whom[found], letter[found], low[found], high[found]
            added = [who[whom], left[whom], low, high]
            other = (left[whom] > 0) & (text[np.minimum(starts[who[whom]] + left[whom] - 1, len(text) - 1)] != letter)
            replaced = [who[whom][other], left[whom][other] - 1, low[other], high[other]]
            edited = [np.concatenate(x) for x in zip(edited, skipped, added, replaced)]
            exact = match([x[more] for x in exact])
        found = np.unique(np.concatenate(pairs), axis=0)
        return found[:, 0], found[:, 1]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``vocabulary(word, n)`` that differ by one letter, both ways round.

    The words are distinct, of at least two letters up to U+00FF. Those that share a half meet in one part
    of the vocabulary, which has an index of its own, so no task holds all words.
    """
    parts = max(1, -(-vocabulary.count() // INDEX_WORDS))

    def part(letters: Column) -> Column:
        """Where words of so many letters look for the half at the end of the text; the longer half is the second."""
        half = F.when(F.col("backwards"), F.floor(letters / 2)).otherwise(F.ceil(letters / 2))
        return F.pmod(F.xxhash64("backwards", F.right("text", half)), F.lit(parts)).cast("int")

    size = F.length("text")
    sides = vocabulary.select("n", F.explode(F.array(
        F.struct(F.lit(False).alias("backwards"), F.col("word").alias("text")),
        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("text")))).alias("side")).select("n", "side.*")
    # A word is found from words as long or one letter shorter or longer, whose halves differ in length.
    meeting = sides.withColumn("asked_in", part(size)).withColumn(
        "part", F.explode(F.array_distinct(F.array(part(size - 1), part(size), part(size + 1)))))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        words = [w.encode("latin-1") for w in pdf["text"]]
        backwards = bool(pdf["backwards"].iloc[0])
        asked = np.flatnonzero(pdf["asked_in"].to_numpy() == pdf["part"].to_numpy())
        sizes = pdf["text"].str.len().to_numpy()[asked]
        halves = sizes // 2 if backwards else sizes - sizes // 2
        a, b = WordIndex(words).one_edit([words[k] for k in asked], halves) if len(asked) else (asked, asked)
        one, other = pdf.iloc[asked[a]].reset_index(drop=True), pdf.iloc[b].reset_index(drop=True)
        turn = slice(None, None, -1 if backwards else 1)
        return pd.DataFrame({"word": one["text"].str[turn], "n": one["n"], "near": other["text"].str[turn], "near_n": other["n"]})

    return (meeting.groupBy("backwards", "part")
            .applyInPandas(search, "word string, n long, near string, near_n long").distinct())


def group_variants(docs: DataFrame, text_col: str = "text", *, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word of the texts.

    ``n_near`` counts the words one letter away. ``form`` is the most frequent of them (of equals, the first in
    code-point order) if it occurs at least ``ratio`` times as often, else null; ``root`` is reached by following
    forms to the last. Rows are texts of their own, repeated or not; a table without frequent words gives no rows.
    """
    words = saved(count_words(docs, text_col))
    near = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("most")))
    is_form = F.col("most.near_n") >= ratio * F.col("n")
    formed = saved(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("most.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("most.near_n")).alias("form_n")))
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        roots = saved(roots)
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        roots = roots.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
