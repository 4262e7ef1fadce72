"""Toxicity by two Kneser-Ney models of spelling, one of toxic and one of ordinary text.

Each model predicts the characters of a word from those before it. Toxic and ordinary counts are
kept apart for longer sequences, while the shortest ones are counted for both together: a rare
expression is judged by the longest beginnings that the labelled texts know, and what neither class
knows counts alike for both. A text's measure is the mean over its words of the difference between
the two log-likelihoods, which does not grow with its length. Toxic texts are taken to be ordinary but
for one word in a hundred, so that single strong expressions count and the rest of a text does not
add up to noise.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerloom.llm.batches import map_batches, read_table, texts_of
from ledgerloom.llm.pieces import LETTER, PieceCoder, character_classes, span_hashes
from ledgerloom.sources.tables import stored

ORDER = 6          # characters in the longest counted sequence
SHARED = 1         # sequences of up to so many characters are counted for both classes together
DISCOUNT = 0.95
TOXIC_SHARE = 0.01
SLOT_BITS = 20     # log2 of the slots in each table of counts, whatever the labelled texts hold
FOLDS = 5
WORDS_AT_ONCE = 50_000

Tables = tuple[np.ndarray, np.ndarray, np.ndarray]


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class Spelling:
    """Several words, each with a blank on both sides, as one array of characters."""

    def __init__(self, words: list[str]):
        self.chars = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        ends = np.cumsum(lengths)
        self.word = np.repeat(np.arange(len(words)), lengths)
        self.place = np.arange(len(self.chars)) - (ends - lengths)[self.word]

    def sequences(self, size: int) -> np.ndarray:
        """Where each sequence of ``size`` characters ends; the blank before a word is never predicted."""
        return np.flatnonzero(self.place >= max(1, size - 1))

    def hashed(self, last: np.ndarray, size: int, drop: int = 0) -> np.ndarray:
        """Hashes of the sequences that end at ``last``, without their last ``drop`` characters."""
        return span_hashes(self.chars, last - size + 1, last + 1 - drop)


def count_sequences(words: list[str], counts: np.ndarray) -> pa.RecordBatch:
    """Distinct sequences of all sizes with their contexts and shortened forms."""
    spelling, out = Spelling(words), []
    for size in range(1, ORDER + 1):
        last = spelling.sequences(size)
        distinct, first, back = np.unique(spelling.hashed(last, size), return_index=True, return_inverse=True)
        total = np.bincount(back, counts[spelling.word[last]], minlength=len(distinct)).astype(np.int64)
        last = last[first]
        # A sequence that nothing can precede is counted itself; others by what precedes them.
        whole = (spelling.place[last] == size - 1) | (size == ORDER)
        out.append([distinct, spelling.hashed(last, size, 1), spelling.hashed(last, size - 1),
                    spelling.hashed(last, size - 1, min(1, size - 1)), np.full(len(last), size), whole, total])
    columns = [np.concatenate(c) for c in zip(*out)]
    names = ["gram", "context", "shorter", "shorter_context", "size", "whole", "n"]
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)


def words_of(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The distinct words of some texts in lower case, and how often each occurs."""
    counts: dict[str, int] = {}
    is_letter = character_classes() == LETTER
    for text in texts:
        text = text.lower()
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        edges = np.flatnonzero(np.diff(is_letter[chars], prepend=False, append=False))
        for start, end in edges.reshape(-1, 2).tolist():
            word = text[start:end]
            counts[word] = counts.get(word, 0) + 1
    return list(counts), np.fromiter(counts.values(), np.int64, len(counts))


def fit_tables(labelled: DataFrame) -> Tables:
    """Count ``text, toxic`` rows: for each slot the sequences, their contexts, and distinct followers.

    The words are counted first, so that sequences are taken from each distinct word once.
    """

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, toxic = batch["text"].to_pylist(), batch["toxic"].to_pylist()
        found = [words_of([t for t, c in zip(texts, toxic) if c == label]) for label in (0, 1)]
        return pa.RecordBatch.from_arrays(
            [pa.array([w.encode("utf-8", "surrogatepass") for words, _ in found for w in words], pa.binary()),
             pa.array(np.repeat([0, 1], [len(words) for words, _ in found])),
             pa.array(np.concatenate([n for _, n in found]))], ["word", "toxic", "n"])

    def count(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        words = [w.decode("utf-8", "surrogatepass") for w in batch["word"].to_pylist()]
        toxic, n, parts = batch["toxic"].to_numpy(), batch["n"].to_numpy(), []
        for label in (0, 1):
            own = np.flatnonzero(toxic == label)
            for i in range(0, len(own), WORDS_AT_ONCE):
                part = own[i: i + WORDS_AT_ONCE]
                rows = count_sequences([words[j] for j in part], n[part])
                parts.append(rows.append_column("toxic", pa.array(np.full(rows.num_rows, label))))
        return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if parts else None

    words = map_batches(labelled.select("text", "toxic"), count_words, "word binary, toxic long, n long") \
        .groupBy("word", "toxic").agg(F.sum("n").alias("n"))
    seen = map_batches(words, count,
                       "gram long, context long, shorter long, shorter_context long, size long, "
                       "whole boolean, n long, toxic long") \
        .groupBy("gram", "toxic").agg(F.sum("n").alias("n"), *(
            F.first(c).alias(c) for c in ("context", "shorter", "shorter_context", "size", "whole")))
    counted = seen.where("whole").select("gram", "context", "size", "toxic", "n").unionByName(
        seen.where("size > 1").select(F.col("shorter").alias("gram"), F.col("shorter_context").alias("context"),
                                      (F.col("size") - 1).alias("size"), "toxic", F.lit(1).cast("long").alias("n")))

    def of_class(label: int) -> Column:
        return F.sum(F.when((F.col("toxic") == label) | (F.col("size") <= SHARED), F.col("n")).otherwise(0))

    grams = stored(counted.groupBy("gram").agg(F.first("context").alias("context"), of_class(0).alias("k0"),
                                               of_class(1).alias("k1")))
    in_slot = {c: F.shiftrightunsigned(c, 64 - SLOT_BITS).alias("slot") for c in ("gram", "context")}
    tables = np.zeros((3, 2, 1 << SLOT_BITS), np.float32)
    rows = grams.groupBy(in_slot["gram"]).agg(F.sum("k0"), F.sum("k1")).toPandas().to_numpy(np.int64)
    tables[0][:, rows[:, 0]] = rows[:, 1:].T
    rows = grams.groupBy(in_slot["context"]).agg(
        F.sum("k0"), F.sum("k1"), F.sum((F.col("k0") > 0).cast("long")), F.sum((F.col("k1") > 0).cast("long"))) \
        .toPandas().to_numpy(np.int64)
    tables[1][:, rows[:, 0]] = rows[:, 1:3].T
    tables[2][:, rows[:, 0]] = rows[:, 3:].T
    return tuple(tables)


def word_differences(words: list[str], tables: Tables) -> np.ndarray:
    """For each word its log-likelihood in toxic texts less that in ordinary ones."""
    counts, totals, followers = tables
    spelling = Spelling(words)
    chance = np.full((2, len(spelling.chars)), 1 / 256)
    for size in range(1, ORDER + 1):
        last = spelling.sequences(size)
        gram, context = slots(spelling.hashed(last, size)), slots(spelling.hashed(last, size, 1))
        for label in (0, 1):
            total = totals[label][context]
            known = np.maximum(counts[label][gram] - DISCOUNT, 0) + \
                DISCOUNT * followers[label][context] * chance[label][last]
            chance[label][last] = np.where(total > 0, known / np.maximum(total, 1), chance[label][last])
    chance = np.log(np.maximum(chance, 1e-12))
    toxic = np.bincount(spelling.word, np.where(spelling.place > 0, chance[1] - chance[0], 0), minlength=len(words))
    return np.logaddexp(np.log(1 - TOXIC_SHARE), np.log(TOXIC_SHARE) + toxic)


@functools.lru_cache(maxsize=1)
def worker_coder(broadcast_id: int, tables) -> PieceCoder:
    """The worker's scores of words seen so far."""
    is_letter = character_classes() == LETTER

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_word = np.array([bool(is_letter[ord(p[-1])]) for p in pieces])
        words = [p.lstrip(" '") for p, w in zip(pieces, is_word) if w]
        scores = [word_differences(words[i: i + WORDS_AT_ONCE], tables.value)
                  for i in range(0, len(words), WORDS_AT_ONCE)]
        return is_word.astype(np.int64), np.concatenate([*scores, np.zeros(0)])

    return PieceCoder(encode, dtype=np.float32)


def measure(docs: DataFrame, tables: Tables) -> DataFrame:
    """``docs`` with ``difference``, the mean over the words of ``text``, in place of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    others = [(n, t) for n, t in docs.dtypes if n != "text"]

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t.lower() for t in batch["text"].to_pylist()]
        counts, values = worker_coder(id(shared), shared).encode_texts(texts)
        sums = np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[np.concatenate([[0], np.cumsum(counts)])])
        return pa.RecordBatch.from_arrays([*(batch[n] for n, _ in others), pa.array(sums / np.maximum(counts, 1))],
                                          [*(n for n, _ in others), "difference"])

    return map_batches(docs, compute, ", ".join(f"`{n}` {t}" for n, t in others) + ", difference double")


def fit_logistic(known: DataFrame) -> tuple[float, float]:
    """Slope and intercept of a lightly damped logistic regression of ``toxic`` on ``difference``.

    Newton's method; each step sums over all rows and brings five numbers to the driver.
    """
    x, weights = F.col("difference"), np.zeros(2)
    for _ in range(50):
        margin = F.greatest(F.least(x * float(weights[0]) + float(weights[1]), F.lit(30.0)), F.lit(-30.0))
        rows = known.select(x, "toxic", (1 / (1 + F.exp(-margin))).alias("p"))
        error, bend = F.col("toxic") - F.col("p"), F.col("p") * (1 - F.col("p")) + 1e-9
        ex, e, bxx, bx, b = rows.agg(*[F.sum(c) for c in (error * x, error, bend * x * x, bend * x, bend)]).first()
        step = np.linalg.solve(np.array([[bxx, bx], [bx, b]]) + 1e-3 * np.eye(2), np.array([ex, e]) - 1e-3 * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def fold(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``.

    Labels are learnt only where the fold of ``doc_id`` is not 0, there all of them: the last fold
    sets how a measure becomes a score between 0 and 1, the others give the counts. Null and empty
    texts, and texts without letters, have measure 0. Labels that are null or have no document are
    ignored. If one class has no labelled text, every score is 0.
    """
    texts = texts_of(docs)
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic")).distinct()
    # Texts meet their labels once; labels are too many to be sent to every task.
    labelled = stored(texts.where(fold() > 0).join(usable.where(fold() > 0), "doc_id"))
    tables = fit_tables(labelled.where(fold() < FOLDS - 1))
    known = stored(measure(labelled.where(fold() == FOLDS - 1), tables).select("difference", "toxic"))
    both = known.select("toxic").distinct().count() == 2 and all(t.any() for t in tables[1])
    slope, intercept = fit_logistic(known) if both else (0.0, 0.0)
    score = 1 / (1 + F.exp(-(F.col("difference") * slope + intercept))) if both else F.lit(0.0)
    return measure(texts, tables).select("doc_id", (fold() == 0).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
