"""Find benchmark phrases in a corpus through a positional inverted index.

Postings say which document holds a term and where. For every window of test
words the search starts from its rarest term: each posting, less the term's place
in the test item, gives the one shift at which item and document could agree.
Only these shifts are compared word by word. Everything is a DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.textbytes import stored
from featurelake.session import read_table

WINDOW = 10
_UPPER = "".join(map(chr, range(65, 91)))
#: Characters that separate words: all of ASCII but digits and letters.
_OTHER = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def word_list(text: Column) -> Column:
    """Words of a text: runs of digits, a-z and non-ASCII characters, with A-Z in lower case; NULL has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER + _OTHER, _UPPER.lower() + " " * len(_OTHER))
    return F.array_remove(F.split(plain, " "), "")


def postings(docs: DataFrame) -> DataFrame:
    """The index: one row for each ``term``, document ``row`` and ``place``."""
    return docs.select("row", F.posexplode(word_list(F.col("text"))).alias("place", "term"))


def _anchors(items: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """The rarest term of every window of every item: ``term``, ``item`` and its place ``at`` in the item.

    Terms are counted over all documents. A window with a term that no document
    holds is left out, because it cannot occur.
    """
    terms = items.select("item", F.posexplode("words").alias("at", "term"))
    # Written first, so that the plan knows their size and a small list is sent to the postings, not the reverse.
    vocabulary = stored(terms.select("term").distinct(), "vocabulary")
    counts = index.join(vocabulary, "term").groupBy("term").count()
    ranked = (terms.join(counts, "term", "left").groupBy("item")
              .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("count", F.lit(0)).alias("n"), "term"))).alias("terms")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    rarest = F.transform(starts, lambda s: F.array_min(F.transform(
        F.slice("terms", s, window), lambda t: F.struct(t.n.alias("n"), t["at"].alias("at"), t.term.alias("term")))))
    return ranked.select("item", F.explode(F.array_distinct(rarest)).alias("t")).where("t.n > 0").select("t.term", "item", "t.at")


def find_phrases(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Per document: ``doc_id``, ``text``, ``n_words``, and ``matches``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    A match is a window of ``window`` consecutive words of an item (the whole
    item where it is shorter) that the document holds: ``item_id``, the ``place``
    of its first word in the document, its ``size`` and whether it is ``exact``.
    With a ``slack``, windows whose words all stand at most that far from their
    place, in any order, match as well, not exact. NULL texts and texts without
    words match nothing; repeated items and repeated documents match each.
    """
    known = items.select(F.xxhash64("item_id", "text").alias("item"), "item_id", word_list(F.col("text")).alias("words"))
    known = known.where(F.size("words") > 0).dropDuplicates(["item"])
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("row"))
    index = postings(rows)
    shifts = (index.join(stored(_anchors(known, index, window), "anchors"), "term")
              .select("row", "item", (F.col("place") - F.col("at")).alias("shift")).distinct())
    found = (shifts.join(known, "item").groupBy("row")
             .agg(F.collect_list(F.struct("item_id", "shift", F.col("words").alias("item_words"))).alias("candidates")))

    words = F.col("words")

    def windows(c: Column) -> Column:
        size = F.least(F.size(c.item_words), F.lit(window))
        last = F.least(F.size(c.item_words) - size, F.size(words) - size - c["shift"] + slack)
        first = F.greatest(F.lit(0), -c["shift"] - slack)
        starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

        def judged(s: Column) -> Column:
            own, place = F.slice(c.item_words, s + 1, size), c["shift"] + s
            exact = F.slice(words, place + 1, size) == own
            return F.struct(c.item_id.alias("item_id"), place.alias("place"), size.alias("size"), exact.alias("exact"), exact.alias("_found"))

        def judged_near(s: Column, moved: int) -> Column:
            own, place = F.slice(c.item_words, s + 1, size), c["shift"] + s + moved
            inside = (place >= 0) & (place + size <= F.size(words))

            def stands_near(j: Column) -> Column:
                begin = F.greatest(place + j - slack, F.lit(0))
                return F.array_contains(F.slice(words, begin + 1, F.greatest(place + j + slack + 1 - begin, F.lit(0))), F.get(own, j))

            exact = F.slice(words, F.greatest(place, F.lit(0)) + 1, size) == own
            return F.when(inside & F.forall(F.sequence(F.lit(0), size - 1), stands_near), F.struct(
                c.item_id.alias("item_id"), place.alias("place"), size.alias("size"), exact.alias("exact"), F.lit(True).alias("_found")))

        if slack:
            # The rarest term may itself stand off its place, so the nearest shift that fits counts.
            moves = sorted(range(-slack, slack + 1), key=abs)
            return F.filter(F.transform(starts, lambda s: F.coalesce(*[judged_near(s, d) for d in moves])), lambda m: m.isNotNull())
        return F.filter(F.transform(starts, judged), lambda m: m["_found"])

    matches = F.when(F.col("candidates").isNotNull(), F.flatten(F.transform("candidates", windows)))
    return (rows.join(found, "row", "left").withColumn("words", word_list(F.col("text")))
            .select("doc_id", "text", F.size("words").cast("long").alias("n_words"),
                    F.coalesce(matches, F.array().cast("array<struct<item_id:bigint,place:int,size:int,exact:boolean,_found:boolean>>")).alias("matches")))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside exact matches, the items found and ``contaminated``.

    The result is written first: a filter on it would otherwise move into the
    search and split the text anew for every window compared.
    """
    found = find_phrases(docs, items, window)
    hit = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m.place, m.place + m["size"] - 1))))
    names = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string"))))
    return stored(found.select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), names.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")), "contamination")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark windows of ten words found in every row of ``documents``."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
