"""Language identification by rank-order n-gram profiles.

A language profile lists its most frequent character n-grams in order. A text is
compared with each profile by the out-of-place distance: how far each of its own
most frequent n-grams stands from its place in the profile (Cavnar and Trenkle,
"N-Gram-Based Text Categorization", 1994).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.session import read_table

#: N-grams of one to three characters; characters fold into 64 classes, so a code has at most 18 bits and its length.
CODES = 3 << 18
PROFILE_SIZE = 300
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of each code point: 0 no letter, 1 to 26 a to z, above that other letters, several to a class."""
    letters = np.array([chr(c).isalpha() for c in range(0x32000)])
    point = np.arange(len(letters))
    folded = np.where((point >= 97) & (point <= 122), point - 96, 27 + point % 37)
    return np.where(letters, folded, 0).astype(np.int32)


def _codes(text: str) -> np.ndarray:
    """Codes of all n-grams of a text; words are marked off by one blank on each side."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    table = _classes()
    c = np.concatenate((np.zeros(1, np.int32), table[np.minimum(points, len(table) - 1)], np.zeros(1, np.int32)))
    c = c[(c > 0) | np.concatenate((np.ones(1, bool), c[:-1] > 0))]
    if len(c) < 3:
        return np.zeros(0, np.int32)
    pairs = c[:-1] * 64 + c[1:]
    triples = pairs[:-1] * 64 + c[2:]
    return np.concatenate((c[c > 0], pairs + (1 << 18), triples[c[1:-1] > 0] + (2 << 18)))


def _ranked(codes: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes first; ties in the order of the codes."""
    found, counts = np.unique(codes, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(labelled: DataFrame, key: str = "doc_id", rows_per_language: int = 500,
                      size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Learn a profile per language from ``text`` and ``lang``.

    At most ``rows_per_language`` rows of each language are read, those with the
    least hash of ``key``: a bounded random sample that does not change between
    runs. Rows without text or language teach nothing. Counting runs on the
    executors; the result holds ``size`` codes for each language.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(7), key), key)
    chosen = (labelled.where(F.col("lang").isNotNull()).select(key, "lang").withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= rows_per_language).select(key, "lang"))
    texts = labelled.select(key, "lang", "text").join(chosen, [key, "lang"], "left_semi").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found, n = np.unique(_codes(text or ""), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()),
                                                  pa.array(n, pa.int64())], ["lang", "code", "n"])

    counts = texts.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    rows = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).collect()
    profiles: dict[str, dict[int, int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], {})[row["rank"]] = row["code"]
    return {lang: np.array([code for _, code in sorted(ranks.items())], np.int32) for lang, ranks in sorted(profiles.items())}


class _Judge:
    """Places of all profiles' n-grams, laid out for one lookup per n-gram."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int):
        self.languages, self.size = list(profiles), size
        known = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int32)]))
        self.column = np.full(CODES, len(known), np.int32)
        self.column[known] = np.arange(len(known))
        self.places = np.full((len(profiles), len(known) + 1), -1, np.int32)
        for i, codes in enumerate(profiles.values()):
            self.places[i, self.column[codes]] = np.arange(len(codes))

    def __call__(self, text: str | None) -> tuple[str, float]:
        own = _ranked(_codes(text or ""), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        places = self.places[:, self.column[own]]
        out_of_place = np.where(places < 0, self.size, np.abs(places - np.arange(len(own)))).sum(1)
        best = int(out_of_place.argmin())
        return self.languages[best], 1.0 - float(out_of_place[best]) / (self.size * len(own))


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
                      size: int = PROFILE_SIZE) -> DataFrame:
    """Append a struct column ``language`` with ``lang_pred`` and ``score`` to every row.

    The whole text counts. ``score`` is 1 minus the share of the largest possible
    out-of-place distance. NULL texts, texts without a letter, and every text when
    no profile was learned get ``und`` with score 0. Equal distances go to the
    first language by name.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judge = _Judge(profiles, size)
        for texts in batches:
            found = [judge(value.as_py()) for value in texts]
            yield pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()),
                                              pa.array([x for _, x in found], pa.float64())], ["lang_pred", "score"])

    judged = F.arrow_udf(run, "lang_pred string, score double", F.ArrowUDFType.SCALAR_ITER)
    return docs.select("*", judged(docs[text]).alias("language"))


def held_out(key: str = "doc_id", folds: int = 4, fold: int = 2):
    """Whether a row belongs to the fold that training never sees."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from the rows that are not held out."""
    docs = read_table(spark, root, "documents")
    profiles = language_profiles(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).select(
        "doc_id", "held_out", "language.lang_pred", "language.score")
