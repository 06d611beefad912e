"""The toxicity classifier's learned stems with the documents they occur in, for a person to strike false ones."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.batches import small
from ..session import ship_package
from .toxicity import _words, counting_keys, learned_stems


def lexicon_review(docs: DataFrame, labels: DataFrame, struck: Iterable[str] = (), per_class: int = 2000) -> DataFrame:
    """``stem, doc_id, words, occurrences, toxic``: a row per learned stem and document with a word that counts for it.

    A stem that ends in a star stands for all words that begin with it, another for itself, and disguised words
    count for the plain one. ``words`` are the distinct lower-case words in code-point order, ``occurrences`` counts
    them with repeats, ``toxic`` is the document's label, or null. ``struck`` stems give no rows and change none of
    the others; give the same ones to ``fit_toxicity``, and the classifier ignores their words. The insults that
    every lexicon starts from are listed only if they were learned as well.

    Documents without text give no row, and repeated documents count once. An id with several texts has a row for
    each that differs. Of conflicting labels the larger one counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    stems = spark.sparkContext.broadcast(
        frozenset(learned_stems(docs, labels, per_class)) - {stem.lower() for stem in struck})

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words, times = defaultdict(list), Counter()
                for word, n in sorted(Counter(_words((text.as_py() or "").lower())).items()):
                    for stem in counting_keys(word) & stems.value:
                        words[stem].append(word)
                        times[stem] += n
                rows += [(stem, doc_id, found, times[stem]) for stem, found in words.items()]
            columns = zip(*rows) if rows else [()] * 4
            kinds = (pa.string(), pa.int64(), pa.list_(pa.string()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["stem", "doc_id", "words", "occurrences"])

    found = (docs.select(F.col("doc_id").cast("long"), "text")
             .mapInArrow(occurring, "stem string, doc_id long, words array<string>, occurrences long").distinct())
    known = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    return found.join(known, "doc_id", "left").select("stem", "doc_id", "words", "occurrences", "toxic")
