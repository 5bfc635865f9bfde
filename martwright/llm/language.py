"""Language of texts from word frequencies, with shorter and shorter letter groups for unseen words.

The model holds how often each word and each group of one to five letters occurs in every language. A
known word is scored by its frequency. For an unseen one the longest letter groups that the
model knows decide: groups of five, or if it knows none of them groups of four, and so on. A text's
language is the one under which its words are most likely.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.llm.batches import add_columns, held, keep

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")
LONGEST_GROUP = 5
# The model learns from about so many labelled documents of each language, chosen by a hash of the id.
DOCUMENTS_PER_LANGUAGE = 4_000
# Words and groups seen less often are taken as unseen.
LEAST_SEEN = 2
# Scored words that a worker remembers before it starts afresh.
REMEMBERED = 250_000
# Words that count in full when the confidence of a decision is worked out.
DECISIVE_WORDS = 10


@dataclass
class Model:
    """Languages and, for each word and letter group, the logarithm of its frequency in each of them.

    ``terms[0]`` holds words, ``terms[n]`` groups of ``n`` letters: each maps to a row of ``rows[n]``.
    """

    languages: list[str]
    terms: list[dict[str, int]]
    rows: list[np.ndarray]

    def word(self, word: str) -> np.ndarray:
        """Log-likelihood of a word in each language; all zero if nothing in it is known."""
        if (at := self.terms[0].get(word)) is not None:
            return self.rows[0][at]
        marked = f"<{word}>"
        for n in range(LONGEST_GROUP, 0, -1):
            known = self.terms[n]
            found = [known[g] for i in range(len(marked) - n + 1) if (g := marked[i : i + n]) in known]
            if found:
                return self.rows[n][found].mean(axis=0)
        return np.zeros(len(self.languages), dtype=np.float32)


def train(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> bytes:
    """A model for ``identify`` from texts with their languages; rows with a null in either are left out."""
    labelled = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    # Stored first: Spark then sees that it has a row for each language, and does not move the texts to join it.
    share = keep(
        labelled.groupBy(language).agg((F.lit(DOCUMENTS_PER_LANGUAGE) / F.count("*")).alias("share")), "language_shares"
    )
    chosen = labelled.join(share, language).where(
        F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < F.col("share") * 1_000_000
    )
    words = keep(
        chosen.select(
            F.col(language).alias("language"),
            F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("term"),
        )
        .where("term != ''")
        .groupBy("language", "term")
        .count(),
        "language_words",
    )
    marked = F.concat(F.lit("<"), "term", F.lit(">"))
    n = F.col("n")
    groups = F.transform(F.sequence(F.lit(1), F.length(marked) - n + 1), lambda i: F.substring(marked, i, n))
    # Words have n = 0. One query counts them and the groups of all sizes.
    sizes = F.sequence(F.lit(0), F.least(F.lit(LONGEST_GROUP), F.length(marked)))
    seen = (
        words.select("language", "term", "count", F.explode(sizes).alias("n"))
        .select("language", "count", "n", F.explode(F.when(n == 0, F.array("term")).otherwise(groups)).alias("term"))
        .groupBy("language", "n", "term")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= LEAST_SEEN)
    )
    languages = sorted(r.language for r in words.select("language").distinct().collect())
    # Bounded by the number of documents that the model learns from, and never turned into Python objects here.
    table = seen.toArrow()
    terms, rows = [], []
    for size in range(LONGEST_GROUP + 1):
        own = table.filter(pc.equal(table["n"], size))
        term = own["term"].combine_chunks().dictionary_encode()
        counts = np.zeros((len(term.dictionary), len(languages)))
        at = pc.index_in(own["language"], pa.array(languages, pa.string()))
        counts[term.indices.to_numpy(), at.to_numpy()] = own["count"].to_numpy()
        terms.append(term.dictionary)
        total = counts.sum(axis=0) + 0.5 * len(counts) + 1
        rows.append(np.log((counts + 0.5) / total).astype(np.float32))
    return pickle.dumps((languages, terms, rows))


class Scorer(dict):
    """Row of each word in a growing table of scores."""

    def __init__(self, model: bytes):
        languages, terms, rows = pickle.loads(model)
        self.model = Model(languages, [{t: i for i, t in enumerate(known.to_pylist())} for known in terms], rows)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.scores = np.empty((1024, len(self.model.languages)), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        if at == len(self.scores):
            self.scores = np.concatenate([self.scores, np.empty_like(self.scores)])
        self.scores[at] = self.model.word(word)
        return at

    def decide(self, text: str | None) -> tuple[str, float]:
        """Language and confidence of one text."""
        words = LETTERS.findall(text.lower()) if text else []
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        if len(self) > REMEMBERED:
            self.forget()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        mean = self.scores[rows].mean(axis=0, dtype=np.float64)
        best = int(mean.argmax())
        odds = np.exp((mean - mean[best]) * min(len(words), DECISIVE_WORDS))
        return self.model.languages[best], float(1 / odds.sum())


PREDICTION = T.StructType(
    [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
)


def identify(documents: DataFrame, model: bytes, column: str = "text") -> DataFrame:
    """``documents`` with lang_pred and score, from 0 to 1, of each whole text.

    Null texts and texts without a letter get ``und`` and 0. With nothing known in a text, the
    alphabetically first language is given with the confidence of a blind guess.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        scorer = held(Scorer, shared.value)
        decided = [scorer.decide(t) for t in texts.to_pylist()]
        return [pa.array([d[0] for d in decided], pa.string()), pa.array([d[1] for d in decided], pa.float64())]

    return add_columns(documents, column, PREDICTION, predict)
