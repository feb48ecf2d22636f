"""Toxicity by nearest labelled examples: exact TF-IDF cosine over an index with block maxima.

Learning looks at a bounded sample of labelled documents.  Every example of it,
clean or toxic, is in the index with all its words.  A word weighs by its
inverse document frequency and by how much it tells of the label, so that
neighbours resemble each other in what matters; words that tell nothing keep a
small weight, by which a long clean text with one foul word still resembles
other clean texts.  A text is scored by the votes of its nearest examples,
weighted by cosine.  A text without any known word gets the toxic share of the
examples without one.

Null and empty texts have no words.  Labels that are null, or whose document
is missing, teach nothing; of contradicting labels the toxic one counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import small_batches, words_of

#: Labelled documents to learn from, about; all of them if there are fewer.
MAX_EXAMPLES = 20_000
#: What a word weighs that tells nothing of the label; telling words weigh up to about 0.5 more.
PLAIN_WEIGHT = 0.025
#: Evidence (G statistic) that a word needs before it counts as telling; chance words stay below.
CHANCE = 10
NEIGHBOURS = 15
#: What the share of toxic examples counts against the neighbours' cosines.
PRIOR = 0.02
#: Examples in a block, texts scored at once, and words kept as full rows, the most frequent ones.
BLOCK, TEXTS, FREQUENT = 256, 128, 256
#: Weights are whole multiples of 1 / UNIT, so that sums of products are exact in any order.
UNIT = float(1 << 26)
TOXIC_FROM = 0.7


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label must not be learnt from: crc32 of its id as text is 1 modulo 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, word, times) for every distinct word of every text."""
    words = words_of(texts)
    owner, word = words.text_of_word(), words.hashes()
    order = np.lexsort((word, owner))
    owner, word = owner[order], word[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], word[at], np.diff(at, append=len(word))


def _examples_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, examples with it, toxic ones among them) of each slice."""
    for batch in small_batches(batches):
        owner, word, _ = _word_counts(batch["text"])
        terms, at = np.unique(word, return_inverse=True)
        n = np.bincount(at, minlength=len(terms))
        hits = np.bincount(at, batch["toxic"].to_numpy()[owner], len(terms)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n), pa.array(hits)], ["term", "n", "hits"])


def term_weights(n: np.ndarray, hits: np.ndarray, examples: int, toxic: int) -> np.ndarray:
    """Weight of terms that stand in ``n`` examples, ``hits`` of them toxic: IDF times what the term tells of the label."""

    def part(x: np.ndarray | int) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    clean = examples - toxic
    inside = part(hits) + part(n - hits) - part(n)
    outside = part(toxic - hits) + part(clean - n + hits) - part(examples - n)
    evidence = 2 * (inside + outside - part(toxic) - part(clean) + part(examples))
    telling = np.sqrt(np.maximum(evidence - CHANCE, 0) / max(examples, 1))
    return np.log((2 + examples) / (1 + n)) * (PLAIN_WEIGHT + telling)


@dataclass
class Examples:
    """Labelled examples as postings per term, with the highest weight of each block of examples."""

    terms: np.ndarray  # sorted
    weights: np.ndarray
    doc_ids: np.ndarray
    toxic: np.ndarray
    share_without_terms: float
    # Postings of term t: starts[t] up to starts[t + 1].
    starts: np.ndarray | None = None
    owner: np.ndarray | None = None
    own: np.ndarray | None = None

    def unit_vectors(self, owner: np.ndarray, term: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
        """Weight of each text's terms, in texts of length 1."""
        weight = (1 + np.log(count)) * self.weights[term]
        return weight / np.sqrt(np.bincount(owner, weight**2, n))[owner]

    def fill(self, owner: np.ndarray, term: np.ndarray, count: np.ndarray) -> None:
        """Adds the examples' term counts."""
        self.fill_from(np.bincount(term, minlength=len(self.terms)), [(owner, term, count)])

    def fill_from(self, lengths: np.ndarray, parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """Adds (example, term, count) part by part, so that only the postings are in memory as a whole.

        Each part holds whole examples, later parts later ones; ``lengths`` says how many examples have each term.
        """
        free = np.cumsum(lengths) - lengths
        self.owner = np.zeros(lengths.sum(), np.uint16 if len(self.doc_ids) <= 1 << 16 else np.int32)
        self.own = np.zeros(len(self.owner), np.int32)
        for owner, term, count in parts:
            weight = np.rint(self.unit_vectors(owner, term, count, len(self.doc_ids)) * UNIT)
            order = np.argsort(term, kind="stable")
            term = term[order]
            at = free[term] + np.arange(len(term)) - np.searchsorted(term, term)
            self.owner[at], self.own[at] = owner[order], weight[order]
            free[term] = at + 1
        self.starts = np.concatenate([[0], free])

    @cached_property
    def frequent(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of each frequent term (else -1), these rows block by block, and the highest weight in each block."""
        length = np.diff(self.starts)
        most = np.argsort(-length, kind="stable")[:FREQUENT]
        row = np.full(len(self.terms), -1)
        row[most] = np.arange(len(most))
        rows = np.zeros((-(-len(self.doc_ids) // BLOCK), len(most), BLOCK))
        for i, t in enumerate(most):
            owner = self.owner[self.starts[t] : self.starts[t + 1]]
            rows[owner // BLOCK, i, owner % BLOCK] = self.own[self.starts[t] : self.starts[t + 1]]
        return row, rows, rows.max(axis=2)

    def _rare_sums(self, owner: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
        """Products with every example, summed over terms of few examples: text by block by place."""
        blocks = -(-len(self.doc_ids) // BLOCK)
        sums = np.zeros((n, blocks * BLOCK))
        first = self.starts[term]
        length = self.starts[term + 1] - first
        cuts = np.searchsorted(owner, np.arange(n + 1))
        # Text by text, so that what is summed stays in the processor's cache.
        for text in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[text], cuts[text + 1])
            ends = np.cumsum(length[own])
            at = np.repeat(first[own] - ends + length[own], length[own]) + np.arange(ends[-1])
            products = np.repeat(weight[own], length[own]) * self.own[at]
            sums[text] = np.bincount(self.owner[at], products, blocks * BLOCK)
        return sums.reshape(n, blocks, BLOCK)

    def nearest_of(
        self, owner: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, example, cosine) of the examples nearest to ``n`` unit texts, best first; ties to the earlier example.

        Each text is compared with its most promising block first, then with
        those that can still hold one of its nearest.
        """
        weight = np.rint(weight * UNIT)
        row, rows, maxima = self.frequent
        often = row[term] >= 0
        rare = self._rare_sums(owner[~often], term[~often], weight[~often], n)
        texts = np.zeros((n, rows.shape[1]))
        texts[owner[often], row[term[often]]] = weight[often]
        bound = rare.max(axis=2) + texts @ maxima.T
        best, least = np.zeros((n, NEIGHBOURS)), np.zeros(n)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        blocks = np.arange(bound.shape[1])
        promising = bound.argmax(axis=1)[:, None] == blocks
        for block, early in [*((b, True) for b in blocks), *((b, False) for b in blocks)]:
            some = np.flatnonzero((promising[:, block] == early) & (bound[:, block] > 0) & (bound[:, block] >= least))
            if not len(some):
                continue
            sums = rare[some, block] + texts[some] @ rows[block]
            text, place = np.nonzero((sums > 0) & (sums >= least[some, None]))
            found.append((some[text], block * BLOCK + place, sums[text, place]))
            better = np.unique(text)
            both = np.hstack([best[some[better]], sums[better]])
            best[some[better]] = np.partition(both, BLOCK, axis=1)[:, BLOCK:]
            least[some[better]] = best[some[better]].min(axis=1)
        text, example, product = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((example, -product, text))
        text = text[order]
        first = np.arange(len(text)) - np.searchsorted(text, text) < NEIGHBOURS
        return text[first], example[order][first], product[order][first] / UNIT**2

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples of highest cosine with one unit text."""
        return self.nearest_of(np.zeros(len(term), np.int64), term, weight, 1)[1:]

    def count_terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text number, term number, times) of the known terms, by text."""
        owner, word, times = _word_counts(texts)
        at = np.minimum(np.searchsorted(self.terms, word), max(len(self.terms) - 1, 0))
        hit = self.terms[at] == word if len(self.terms) else np.zeros(len(word), bool)
        return owner[hit], at[hit], times[hit]

    def score(self, texts: pa.Array) -> list[tuple[float, list[int]]]:
        """Per text: its score, and the ids of its three nearest examples."""
        out = []
        for start in range(0, len(texts), TEXTS):
            some = texts[start : start + TEXTS]
            owner, term, times = self.count_terms(some)
            if not len(owner):
                out += [(self.share_without_terms, [])] * len(some)
                continue
            text, example, cosine = self.nearest_of(owner, term, self.unit_vectors(owner, term, times, len(some)), len(some))
            votes = np.bincount(text, cosine * self.toxic[example], len(some)) + PRIOR * self.share_without_terms
            scores = np.clip(votes / (np.bincount(text, cosine, len(some)) + PRIOR), 0, 1)
            cuts = np.searchsorted(text, np.arange(len(some) + 1))
            ids = self.doc_ids[example]
            out += [(float(s), ids[a : min(a + 3, b)].tolist()) for s, a, b in zip(scores, cuts, cuts[1:])]
        return out


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Examples:
    """Builds the index of examples from labelled documents that aren't held out."""
    marked = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    share = max_examples / max(marked.count(), 1)
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30)))
    # The sample's size is bounded by max_examples, so it fits each task.
    examples = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sizes = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    terms, weights, lengths = _vocabulary(examples, *sizes)
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Examples(sent.value, np.zeros(0), np.zeros(0), np.zeros(0), 0.0)
        for batch in small_batches(batches):
            owner, term, times = vocabulary.count_terms(batch["text"])
            by_times = np.lexsort((-times, owner))
            has, first = np.unique(owner[by_times], return_index=True)
            repeated = np.full(batch.num_rows, -1, np.int32)
            repeated[has] = term[by_times][first]
            at = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(at, pa.array(x.astype(np.int32))) for x in (term, times)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array(repeated), *lists], ["doc_id", "toxic", "repeated", "terms", "times"]
            )

    # Examples of one label and one most repeated word lie together, so that whole blocks can be passed over.
    table = (
        examples.mapInArrow(vectors, "doc_id long, toxic int, repeated int, terms array<int>, times array<int>")
        .orderBy("toxic", "repeated", "doc_id", "terms", "times")
        .drop("repeated")
        .toArrow()
    )
    sent.destroy()
    toxic = table["toxic"].to_numpy().astype(np.float64)
    none = pc.list_value_length(table["terms"]).to_numpy() == 0
    share = float((toxic[none].sum() + 2) / (none.sum() + 20))
    model = Examples(terms, weights, table["doc_id"].to_numpy(), toxic, share)
    model.fill_from(lengths, _term_counts(table))
    return model


def _vocabulary(examples: DataFrame, n_examples: int, n_toxic: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The examples' terms, sorted, with their weights and the number of examples that have them."""
    counts = examples.mapInArrow(_examples_with, "term long, n long, hits long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits")
    ).toArrow()
    terms = counts["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    n = counts["n"].to_numpy()[order]
    return terms[order], term_weights(n, counts["hits"].to_numpy()[order], n_examples, n_toxic), n


def _term_counts(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(example, term, times) of a few examples at a time."""
    start = 0
    for batch in table.to_batches(max_chunksize=4 * BLOCK):
        lengths = pc.list_value_length(batch["terms"]).to_numpy()
        owner = np.repeat(np.arange(start, start + batch.num_rows), lengths)
        yield owner, *(pc.list_flatten(batch[c]).to_numpy() for c in ("terms", "times"))
        start += batch.num_rows


def score_toxicity(docs: DataFrame, model: Examples) -> DataFrame:
    """Per row: doc_id, held_out, score (0 to 1), predicted and evidence, the nearest examples' ids."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = sent.value.score(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], batch["held_out"], pa.array([s for s, _ in found], pa.float64()),
                    pa.array([int(s >= TOXIC_FROM) for s, _ in found], pa.int32()),
                    pa.array([e for _, e in found], pa.list_(pa.int64())),
                ],
                ["doc_id", "held_out", "score", "predicted", "evidence"],
            )

    rows = docs.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out"))
    return rows.mapInArrow(scores, "doc_id long, held_out boolean, score double, predicted int, evidence array<long>")


def without_toxic(docs: DataFrame, model: Examples) -> DataFrame:
    """``docs`` without the rows whose text scores as toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array([s < TOXIC_FROM for s, _ in sent.value.score(batch["text"])]))

    return docs.mapInArrow(clean, docs.schema)
