"""Quality rules for documents: plain text counts and the fertility of a public tokeniser.

A tokeniser cuts ordinary prose of a language into pieces of a steady length. Markup, noise,
wrong encodings and lists of odd strings break into many short pieces, need single bytes for
characters outside the vocabulary, or repeat few pieces. Four figures per document measure
that: characters per token, tokens per word, share of byte tokens, and entropy of the tokens
relative to the largest that a text of its length can have. As long texts repeat more, that
entropy is compared with what texts of the same length have. The bands that are accepted come
from the corpus itself, per language: the median of all its documents, give or take a multiple
of the distance between their quartiles, and more for short texts, whose figures scatter.
A text is never too varied, so the entropy has no upper bound.

Any NULL text counts as empty and fails; documents without a language form a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwash.llm import textbytes as T
from listwash.llm.token_cache import TokenCache
from listwash.session import stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Tokens at which a band is twice as wide as for a very long text.
SHORT_TEXT = 100
FERTILITY = ("chars_per_token", "byte_share", "token_entropy")
#: Least half-width of each band, so that a small or uniform language group rejects nothing ordinary.
LEAST_WIDTH = {"chars_per_token": 0.1, "byte_share": 0.05, "tokens_per_word": 0.6, "entropy_for_length": 0.04}
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
REPEAT_WINDOW = 5


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does its document hold it elsewhere, and does it hold it earlier?"""
    key = T.mix(hashes + owner.astype(T.U64) * T.U64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later = np.zeros(len(key), bool)
    later[order[1:]] = same
    shared = later.copy()
    shared[order[:-1]] |= same
    return shared, later


def text_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], tuple]:
    """The plain counts of each document of a slice, and its words (starts, ends, first, hashes)."""
    start, end, first = T.words(data, offsets)
    hasher = T.Hasher(data)
    hashes = hasher.ranges(start, end)
    breaks = data == 10
    line_start, line_end, line_first = T.spans(~breaks, offsets)
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)  # holds a word
    lines = np.flatnonzero(worded)
    _, later = _repeats(hasher.ranges(line_start[lines], line_end[lines]), T.owners(lines, line_first))
    windows, at = T.word_windows(hashes, first, REPEAT_WINDOW)
    shared, _ = _repeats(windows, T.owners(at, first))
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, at[shared], 1)
    np.subtract.at(cover, at[shared] + REPEAT_WINDOW, 1)
    return {
        "n_words": np.diff(first),
        "word_chars": T.per_document(~T.SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": T.per_document(SYMBOLS[data], offsets),
        "n_dup_lines": T.per_document(later, np.searchsorted(lines, line_first)),
        "n_repeat_words": T.per_document(np.cumsum(cover[:-1]) > 0, first),
    }, (start, end, first, hashes)


class Fertility:
    """Token figures of documents' words, which are tokenised one by one.

    That gives the tokens of the whole text, as pieces of the vocabulary never cross white space.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.cache = TokenCache()

    def measure(self, data: np.ndarray, words: tuple, chars: np.ndarray) -> dict[str, np.ndarray]:
        start, end, first, hashes = words
        unique, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()

        def tokenise(new: list[int]) -> list[list[int]]:
            return self.model.encode([raw[start[i] : end[i]].decode("utf-8", "replace") for i in at[new]], num_threads=1)

        which = self.cache.places(unique.tolist(), tokenise)[which]
        size = np.diff(self.cache.head)
        n_bytes = T.per_document(self.is_byte[self.cache.ids], self.cache.head)
        tokens, byte_tokens = (T.per_document(x[which], first) for x in (size, n_bytes))
        entropy = np.ones(len(first) - 1)
        for d in np.flatnonzero(tokens > 1):
            count = np.bincount(self.cache.expand(which[first[d] : first[d + 1]]))
            count = count[count > 0]
            entropy[d] = (np.log2(tokens[d]) - (count * np.log2(count)).sum() / tokens[d]) / np.log2(tokens[d])
        some = np.maximum(tokens, 1)
        return {"n_tokens": tokens, "chars_per_token": chars / some, "byte_share": byte_tokens / some, "token_entropy": entropy}


def measure(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, lang, the plain counts and the fertility figures of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = Fertility(model_file)
        for batch in batches:
            for i, j, data, offsets in T.text_slices(batch.column(2)):
                counts, words = text_counts(data, offsets)
                figures = counts | fertility.measure(data, words, counts["word_chars"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i), *(pa.array(figures[c]) for c in (*COUNTS, "n_tokens", *FERTILITY))],
                    ["doc_id", "lang", *COUNTS, "n_tokens", *FERTILITY],
                )

    schema = ", ".join(["doc_id long", "lang string", *(f"{c} long" for c in (*COUNTS, "n_tokens")), *(f"{c} double" for c in FERTILITY)])
    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(run, schema)


def entropy_slope(measured: DataFrame) -> float:
    """How much ``token_entropy`` changes when a text has twice the tokens.

    The line through the medians of the shorter and the longer third of all documents, which
    junk hardly moves.
    """
    worded = measured.filter("n_words > 0").select(F.log2("n_tokens").alias("x"), F.col("token_entropy").alias("y"))
    thirds = worded.select(F.percentile_approx("x", [1 / 3, 2 / 3], 1000)).first()[0]
    if not thirds:
        return 0.0
    parts = (F.col("x") <= thirds[0], F.col("x") >= thirds[1])
    x0, y0, x1, y1 = worded.select(*(F.percentile_approx(F.when(part, F.col(c)), 0.5, 1000) for part in parts for c in "xy")).first()
    return (y1 - y0) / (x1 - x0) if x1 > x0 else 0.0


def bands(judged: DataFrame, spread: float) -> DataFrame:
    """Median and half-width of each figure's band per language, from all documents with a word."""
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in LEAST_WIDTH]
    found = judged.filter("n_words > 0").groupBy(F.col("lang").alias("_lang")).agg(*quartiles)
    return found.select(
        "_lang",
        *(F.col(c)[1].alias(f"_median_{c}") for c in LEAST_WIDTH),
        *(F.greatest(spread * (F.col(c)[2] - F.col(c)[0]), F.lit(least)).alias(f"_width_{c}") for c, least in LEAST_WIDTH.items()),
    )


def judge(docs: DataFrame, model_file: str, spread: float = 3.0) -> DataFrame:
    """One row per document: its counts, ``base_failed``, its figures, and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in repeated five-word
    windows. ``kept``: not failed, and every fertility figure within its language's band.
    The measured rows are stored under the shared folder, as bands and verdicts both use them.
    """
    measured = stored(measure(docs, model_file), "quality")
    judged = measured.withColumns({
        "tokens_per_word": F.col("n_tokens") / F.greatest("n_words", F.lit(1)),
        "entropy_for_length": F.col("token_entropy") - entropy_slope(measured) * F.log2(F.greatest("n_tokens", F.lit(1))),
    })
    within = F.lit(True)
    scatter = 1 + SHORT_TEXT / F.greatest("n_tokens", F.lit(1))
    for c in LEAST_WIDTH:
        off = F.col(f"_median_{c}") - F.col(c)
        within &= (off if c == "entropy_for_length" else F.abs(off)) <= F.col(f"_width_{c}") * scatter
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        judged.join(bands(judged, spread), F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
        .select("doc_id", *COUNTS, "base_failed", "kept", "lang", "n_tokens", *FERTILITY)
    )
