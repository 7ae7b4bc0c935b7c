"""Matching written addresses to a register, with spelling mistakes in the street.

Number, postcode and country must agree, and mostly leave few streets, all of which are
compared. Where they leave many, parts of the streets narrow the choice: a street with
at most ``k`` mistakes keeps at least one of ``k + 1`` equal parts unchanged, and near
its place. So streets are filed under their parts, a written street is looked up by the
few stretches that could be such a part, and only streets that share one are compared in
full. Every step is an equi-join, and texts that repeat are matched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AREA = ["country", "postcode"]
#: Streets of one number and area up to which all are compared.
FEW_STREETS = 64


def plain_text(text) -> Column:
    """Lower case, without outer white space, and with one space for every inner run of it."""
    return F.lower(F.trim(F.regexp_replace(text, r"[\s\p{Z}]+", " ")))


def _part(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of part ``i`` of a text of ``length`` characters."""
    start, end = (F.floor(length * n / (edits + 1)).cast("int") for n in (i, i + 1))
    return start, end - start


def _entry(length: Column, i: int, part: Column) -> Column:
    return F.struct(length.cast("int").alias("size"), F.lit(i).alias("part"), part.alias("letters"))


def _own_parts(text: Column, edits: int) -> Column:
    """The parts under which a text is filed."""
    length, parts = F.length(text), []
    for i in range(edits + 1):
        start, size = _part(length, i, edits)
        parts.append(_entry(length, i, F.substring(text, start + 1, size)))
    return F.array(*parts)


def _possible_parts(text: Column, edits: int) -> Column:
    """Stretches of a text that can be a part of another one at most ``edits`` away.

    Some unchanged part ``i`` has at most ``i`` mistakes before it and ``edits - i``
    behind it, which bounds how far it can have moved from either end.
    """
    parts = []
    for longer in range(-edits, edits + 1):
        length = F.length(text) - longer
        for i in range(edits + 1):
            start, size = _part(length, i, edits)
            for moved in range(max(-i, longer - edits + i), min(i, longer + edits - i) + 1):
                fits = (length >= 0) & (start + moved >= 0) & (start + moved + size <= F.length(text))
                parts.append(F.when(fits, _entry(length, i, F.substring(text, start + moved + 1, size))))
    return F.array_compact(F.array(*parts))


def match_written_addresses(entries: DataFrame, register: DataFrame, max_edits: int = 2) -> DataFrame:
    """The register address that each written one means: ``entry_id``, ``address_id``, ``edits``, ``x``, ``y``.

    ``entries`` has ``entry_id``, ``line`` (number, space, street), ``postcode`` and
    ``country``; ``register`` has ``id``, ``number``, ``street``, ``postcode``,
    ``country``, ``x`` and ``y``. Number, postcode and country must agree, and the
    street may differ by ``max_edits`` inserted, deleted or replaced characters. The
    fewest edits win, then the least id. Case and extra white space never matter.
    Entries that fit nothing, or lack a value, have NULLs; a blank value fits nothing.
    """
    names = ["number", "street", *AREA]
    known = register.select("id", "x", "y", *[plain_text(c).alias(c) for c in names])
    for name in names:
        known = known.where(F.col(name) != "")
    known = known.groupBy(*names).agg(F.min(F.struct("id", "x", "y")).alias("address"))

    written = entries.select("entry_id", *[plain_text(c).alias(c) for c in ("line", *AREA)])
    words = F.split("line", " ")
    # The number may have spaces itself, so the line is cut at each of them.
    cuts = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda n: F.struct(
        F.array_join(F.slice(words, F.lit(1), n), " ").alias("number"), F.array_join(F.slice(words, n + 1, F.size(words)), " ").alias("rest")))
    lines = written.select("line", *AREA).distinct().where(F.size(words) > 1)
    numbers = known.groupBy("number", *AREA).agg((F.count("*") > FEW_STREETS).alias("many"))
    lines = lines.select("line", *AREA, F.inline(cuts)).join(numbers, ["number", *AREA])

    few = lines.where("NOT many").join(known, ["number", *AREA])
    asked = lines.where("many").select("*", F.inline(_possible_parts(F.col("rest"), max_edits)))
    filed = known.join(numbers.where("many"), ["number", *AREA], "left_semi").select("*", F.inline(_own_parts(F.col("street"), max_edits)))
    shared = asked.join(filed, ["number", *AREA, "size", "part", "letters"])
    compared = ["line", *AREA, "rest", "street", "address"]
    pairs = few.select(compared).unionByName(shared.select(compared))
    pairs = pairs.withColumn("edits", F.levenshtein("rest", "street", max_edits)).where("edits >= 0")
    best = pairs.groupBy("line", *AREA).agg(F.min(F.struct("edits", "address")).alias("best"))
    return written.join(best, ["line", *AREA], "left").select(
        "entry_id", F.col("best.address.id").alias("address_id"), "best.edits", "best.address.x", "best.address.y")
