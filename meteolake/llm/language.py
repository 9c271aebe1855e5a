"""Language identification that reads words first and backs off to character n-grams.

A word known from labelled texts counts by its log frequency in each
language. An unseen word is scored by its longest character n-grams that
are known: first those of four characters, else of three, two, one.
Frequencies are counted by Spark; the tables, whose sizes are parameters,
go to every worker, which remembers the scores of the tokens it has met.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.common import slices, table
from meteolake.llm.workers import kept

#: Labelled documents read per language, about.
SAMPLE = 400
MAX_WORDS = 100_000
MAX_GRAMS = 40_000
LONGEST = 4
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
#: Tokens remembered, and numbers held for them, which grow with the languages.
CACHED_TOKENS = 300_000
CACHED_NUMBERS = 6_000_000
#: Least mean certainty of a document that the filter keeps.
LEAST_SCORE = 0.35


def sample(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` documents of each language, drawn row by row, so that a language of many copies has its share too."""
    counts = labelled.groupBy("lang").count().collect()
    return labelled.sampleBy("lang", {row["lang"]: min(1.0, most / row["count"]) for row in counts}, seed=1)


def frequencies(top: DataFrame, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The terms of ``top`` (term, by: list of lang and n), and how often each language (sorted) has them.

    Executors choose the rows and send them as Arrow columns, so the driver
    holds neither what each task found nor an object per row.
    """
    table = top.toArrow().combine_chunks()
    by = table.column("by").combine_chunks()
    lengths = pc.list_value_length(by).to_numpy(zero_copy_only=False)
    lang, n = by.flatten().flatten()
    seen = np.zeros((len(table), len(languages)))
    seen[np.repeat(np.arange(len(table)), lengths), pc.index_in(lang, pa.array(languages, pa.string())).to_numpy()] = n
    return table.column("term").to_pylist(), seen


def fit(labelled: DataFrame, most: int = SAMPLE) -> dict[str, Any]:
    """Count words and n-grams per language in ``labelled`` (text, lang).

    Rows without a text or a language are left out; every other language is
    learned. Only about ``most`` documents per language are read, and only
    MAX_WORDS words and MAX_GRAMS n-grams of each length are kept: those most
    frequent within any one language, so that rare languages keep theirs.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    words = (sample(labelled, most) if labelled.take(1) else labelled).select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
    words = words.groupBy("lang", "term").agg(F.count("*").alias("n")).persist()
    marked = F.concat(F.lit(" "), "term", F.lit(" "))
    grams = [words.where(F.length("term") + 2 >= size).select("lang", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("term") + 3 - size), lambda i, size=size: F.substring(marked, i, F.lit(size))
    )).alias("term")).groupBy("lang", "term").agg(F.sum("n").alias("n")) for size in range(1, LONGEST + 1)]
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = sorted(row["lang"] for row in totals.collect())
    terms, logs = [], [np.zeros((1, len(languages)), np.float32)]
    for counts, most_terms in [(words.where("n > 1"), MAX_WORDS), *((g, MAX_GRAMS) for g in grams)]:
        top = (counts.join(F.broadcast(totals), "lang").groupBy("term")
               .agg(F.collect_list(F.struct("lang", "n")).alias("by"), F.max(F.col("n") / F.col("total")).alias("share"))
               .orderBy(F.desc("share"), "term").limit(most_terms).select("term", "by"))
        found, seen = frequencies(top, languages)
        logs.append(np.log((seen + 0.1) / (seen.sum(axis=0) + 0.1 * max(1, len(found)))).astype(np.float32))
        terms.append(found)
    words.unpersist()
    # One matrix for all terms; its first row stands for a word of which nothing is known.
    return {"languages": languages, "terms": terms, "logs": np.concatenate(logs)}


class Reader:
    """Scores texts with a model and remembers the tokens it has met.

    A token is what stands between white space; its words are its runs of letters.
    """

    def __init__(self, model: dict[str, Any]) -> None:
        self.languages = model["languages"]
        self.logs = model["logs"]
        starts = np.cumsum([1, *map(len, model["terms"])]).tolist()
        self.words, *self.grams = (dict(zip(terms, count(start))) for start, terms in zip(starts, model["terms"], strict=False))
        self.places: dict[str, int] = {}
        # Per token: log frequencies and certainties per language, summed over its words, and their number.
        self.rows = np.zeros((0, 2 * len(self.languages) + 1))

    def terms(self, word: str) -> list[int]:
        """The known terms that speak for a word: itself, or else its longest known n-grams."""
        known = self.words.get(word)
        if known is not None:
            return [known]
        marked = f" {word} "
        for size in range(LONGEST, 0, -1):
            grams = self.grams[size - 1]
            found = [grams[g] for i in range(len(marked) - size + 1) if (g := marked[i:i + size]) in grams]
            if found:
                return found
        return [0]

    def add(self, tokens: list[str]) -> None:
        """Remember what the words of new tokens say."""
        words = [LETTERS.findall(token.lower()) for token in tokens]
        terms = [self.terms(word) for own in words for word in own]
        rows = np.zeros((len(tokens), self.rows.shape[1]))
        if terms:
            sizes = np.array([len(t) for t in terms])
            logs = np.add.reduceat(self.logs[[t for own in terms for t in own]], np.cumsum(sizes) - sizes) / sizes[:, None]
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            told = np.hstack([logs, odds / odds.sum(axis=1, keepdims=True), np.ones((len(terms), 1))])
            sizes = np.array([len(own) for own in words])
            rows[sizes > 0] = np.add.reduceat(told, (np.cumsum(sizes) - sizes)[sizes > 0])
        self.places.update(zip(tokens, count(len(self.rows))))
        self.rows = np.concatenate([self.rows, rows])

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and the mean certainty of its words for it."""
        languages, n = [UNKNOWN] * len(texts), len(self.languages)
        scores = np.zeros(len(texts))
        split = pc.ascii_split_whitespace(texts)
        lengths = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False)
        filled = np.flatnonzero(lengths)
        if not n or not len(filled):
            return languages, scores
        tokens = split.flatten().dictionary_encode()
        if len(self.places) > CACHED_TOKENS or self.rows.size > CACHED_NUMBERS:
            self.places.clear()
            self.rows = self.rows[:0]
        met = tokens.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.add([token for token in met if token not in self.places])
        rows = self.rows[[self.places[token] for token in met]].T.copy()
        order = tokens.indices.to_numpy()
        starts = (np.cumsum(lengths) - lengths)[filled]
        # One column at a time, so that a very long text needs little memory.
        sums = np.array([np.add.reduceat(column[order], starts) for column in rows])
        best = sums[:n].argmax(axis=0)
        sure = sums[n + best, np.arange(len(filled))]
        for i, language, certainty, words in zip(filled.tolist(), best.tolist(), sure.tolist(), sums[-1].tolist(), strict=True):
            if words:
                languages[i], scores[i] = self.languages[language], min(1.0, certainty / words)
        return languages, scores


def reader(shared: Broadcast, name: str) -> Reader:
    """The worker's reader of a named model, kept from task to task with the tokens it has met."""
    return kept(name, lambda: Reader(shared.value))


def predicted(docs: DataFrame, model: dict[str, Any]) -> DataFrame:
    """Add lang_pred and score to ``docs`` (doc_id, text).

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if the model saw no labelled one. Returns doc_id, lang_pred and
    score, a row per input row.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = reader(shared, name)
        for batch in slices(batches, "text", 4 << 20):
            languages, scores = own.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` (with text and lang) without texts in no language that their labels teach.

    The model learns from the labels of ``docs`` itself. If there are none,
    every document stays.
    """
    model = fit(docs)
    if not model["languages"]:
        return docs
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = reader(shared, name)
        for batch in slices(batches, "text", 4 << 20):
            languages, scores = own.predict(batch.column("text"))
            yield batch.filter(pa.array((np.array(languages) != UNKNOWN) & (scores >= LEAST_SCORE)))

    return docs.mapInArrow(run, docs.schema)


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every landed document, learned from four fifths of them.

    Documents whose id has a checksum divisible by five are held out, so that
    accuracy can be measured on them.
    """
    docs = table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit(docs.where(~held_out))
    return predicted(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
