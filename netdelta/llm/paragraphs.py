"""Document fingerprints that tell how much two versions of a text share.

A fingerprint is an invertible Bloom lookup sketch of a text's paragraphs: the
digest of each paragraph goes to one cell in each of three tables.  Subtracting
two sketches cancels common paragraphs.  Cells left with a single digest give it
away; taking it out of its other cells exposes more, until the differing
paragraphs are recovered.  Where that gets stuck, larger sketches are tried.

Everything runs in native expressions.  Texts are shuffled once, to meet the next document;
sketches are then built, subtracted and peeled inside each row, so that no group can grow hot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TABLES, _CELL_BITS = 3, 3
_DIGESTS_PER_PART = 8
_DIGESTS_PER_RETRIED_PART = 4
_PEELING_ROUNDS = 12
_MOST_SKETCHES = 64  # each try fails for fewer than one part in five
_MOST_BUCKETS = 1 << 16
_ROWS_PER_BUCKET = 1000


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs: its lines, cut at the space after each sentence."""
    for end in ".!?":
        text = F.replace(text, F.lit(end + " "), F.lit(end + "\n"))
    return F.array_distinct(F.transform(F.split(text, "\n"), lambda p: F.xxhash64(p)))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with ``next_text``, that of the next smaller doc_id (after the smallest: the largest).

    Rows are dealt to buckets of neighbouring ids.  The first row of each bucket also goes, as a
    guest, to the bucket before it, so that no window spans the table.  Equal ids follow each other by text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    low, high, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    buckets = max(1, min(_MOST_BUCKETS, n // _ROWS_PER_BUCKET))
    width = ((high or 0) - (low or 0)) // buckets + 1
    bucket = F.floor((F.coalesce("doc_id", F.lit(low or 0)) - F.lit(low or 0)) / width)
    tops = rows.groupBy(bucket.alias("bucket")).agg(F.max("doc_id").alias("top"))
    order = Window.orderBy("bucket")  # one row per bucket
    above = (tops.select("top", F.coalesce(F.lead("bucket").over(order), F.first("bucket").over(order)).alias("guest_in"))
             .filter("top is not null"))
    home = F.struct(bucket.alias("bucket"), F.lit(False).alias("guest"))
    away = F.struct(F.col("guest_in").alias("bucket"), F.lit(True).alias("guest"))
    placed = rows.join(F.broadcast(above), rows.doc_id == above.top, "left").select(
        "doc_id", "text", F.explode(F.when(F.col("top").isNull(), F.array(home)).otherwise(F.array(home, away))).alias("at"))
    spread = placed.select("doc_id", "text", "at.*").repartition("bucket")
    line = Window.partitionBy("bucket").orderBy("guest", F.desc("doc_id"), "text")
    return spread.withColumn("next_text", F.lead("text", 1, "").over(line)).filter("not guest").drop("guest")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _number(value: int) -> Column:
    return F.lit(value).cast("long")


def _parts(digests_: Column, parts: Column) -> Column:
    """Deal digests to about ``parts`` parts, by bits that do not choose cells.

    Dealing in two steps keeps the work per digest at the square root of the number of parts.
    """
    deal = lambda some, bit, ways: F.transform(F.sequence(_number(0), ways - 1), lambda i: F.filter(
        some, lambda d: F.pmod(F.shiftrightunsigned(d, bit), ways) == i))
    first = F.ceil(F.sqrt(parts))
    return _let(F.struct(first.alias("first"), F.ceil(parts / first).alias("second")), lambda ways: F.flatten(
        F.transform(deal(digests_, 9, ways["first"]), lambda some: deal(some, 36, ways["second"]))))


def _toggled(cells: Column, digests_: Column) -> Column:
    """Cells after each digest went into, or out of, its cell in each table: both are the same exclusive or."""
    return F.transform(cells, lambda at: F.aggregate(
        F.filter(digests_, lambda d: d.bitwiseAND(at["mask"]) == at["bits"]), at,
        lambda cell, d: F.struct(cell["mask"], cell["bits"], cell["sum"].bitwiseXOR(d).alias("sum"),
                                 cell["check"].bitwiseXOR(F.xxhash64(d)).alias("check"))))


def _sketch(part: Column) -> Column:
    """The cells of one part: three tables of eight, each with the sums of its digests and of their hashes.

    Three bits of a digest choose its cell in each table.
    """
    empty = F.array(*[F.struct(_number((1 << _CELL_BITS) - 1 << _CELL_BITS * table).alias("mask"),
                               _number(cell << _CELL_BITS * table).alias("bits"),
                               _number(0).alias("sum"), _number(0).alias("check"))
                      for table in range(_TABLES) for cell in range(1 << _CELL_BITS)])
    return _toggled(empty, part)


def _subtracted(mine: Column, theirs: Column) -> Column:
    """Cell by cell, one sketch less the other: what both hold cancels."""
    return F.zip_with(mine, theirs, lambda a, b: F.struct(
        a["mask"], a["bits"], a["sum"].bitwiseXOR(b["sum"]).alias("sum"), a["check"].bitwiseXOR(b["check"]).alias("check")))


def _peel(cells: Column) -> Column:
    """``(cells, found, more)`` after taking single digests out of all their cells, round after round."""
    def one_round(state: Column, _: Column) -> Column:
        single = lambda c: (c["sum"] != 0) & (c["check"] == F.xxhash64(c["sum"]))
        singles = F.array_distinct(F.transform(F.filter(state["cells"], single), lambda c: c["sum"]))
        peeled = _let(singles, lambda found: F.struct(
            F.when(F.size(found) == 0, state["cells"]).otherwise(_toggled(state["cells"], found)).alias("cells"),
            (state["found"] + F.size(found)).alias("found"), (F.size(found) > 0).alias("more")))
        return F.when(state["more"], peeled).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_PEELING_ROUNDS)),
                       F.struct(cells.alias("cells"), _number(0).alias("found"), F.lit(True).alias("more")), one_round)


def _pair(mine: Column, theirs: Column) -> Column:
    return F.struct(mine.alias("mine"), theirs.alias("theirs"))


def differing(mine: Column, theirs: Column) -> Column:
    """How many digests only one of two arrays of distinct digests has, recovered from subtracted sketches.

    Both versions are dealt to equally many parts, and part by part their sketches are subtracted.
    Parts that get stuck are hashed anew into larger sketches until none is left; should the last try
    fail too, the digests are compared themselves.
    """
    def dealt(pair: Column, per_part: int) -> Column:
        count = F.greatest(F.ceil((F.size(pair["mine"]) + F.size(pair["theirs"])) / per_part), _number(1))
        return _let(count, lambda n: F.zip_with(_parts(pair["mine"], n), _parts(pair["theirs"], n), _pair))

    def attempt(state: Column, number: Column) -> Column:
        anew = lambda some: F.transform(some, lambda d: F.xxhash64(d, number))
        parts = F.when(number == 0, dealt(state["left"][0], _DIGESTS_PER_PART)).otherwise(F.flatten(F.transform(
            state["left"], lambda pair: _let(_pair(anew(pair["mine"]), anew(pair["theirs"])),
                                             lambda p: dealt(p, _DIGESTS_PER_RETRIED_PART)))))
        difference = lambda part: _subtracted(_sketch(part["mine"]), _sketch(part["theirs"]))
        tried = F.transform(parts, lambda part: _let(_peel(difference(part)), lambda peeled: F.struct(
            part.alias("part"), peeled["found"].alias("found"),
            F.exists(peeled["cells"], lambda c: (c["sum"] != 0) | (c["check"] != 0)).alias("stuck"))))
        return F.when(F.size(state["left"]) == 0, state).otherwise(_let(tried, lambda all_: F.struct(
            F.transform(F.filter(all_, lambda t: t["stuck"]), lambda t: t["part"]).alias("left"),
            F.aggregate(F.filter(all_, lambda t: ~t["stuck"]), state["found"], lambda n, t: n + t["found"]).alias("found"))))

    return F.aggregate(F.sequence(F.lit(0), F.lit(_MOST_SKETCHES - 1)),
                       F.struct(F.array(_pair(mine, theirs)).alias("left"), _number(0).alias("found")), attempt,
                       lambda state: F.when(F.size(state["left"]) == 0, state["found"]).otherwise(
                           F.size(F.array_except(mine, theirs)) + F.size(F.array_except(theirs, mine))))


def fingerprint(digests_: Column) -> Column:
    """The sums and check sums of a text's sketch, in base 64; sketches grow with the text."""
    shown = lambda value: F.lpad(F.hex(value), 16, "0")
    parts = F.greatest(F.ceil(F.size(digests_) / _DIGESTS_PER_PART), _number(1))
    sums = F.transform(_parts(digests_, parts), lambda part: F.array_join(
        F.transform(_sketch(part), lambda cell: F.concat(shown(cell["sum"]), shown(cell["check"]))), ""))
    return F.base64(F.unhex(F.array_join(sums, "")))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version of it, and compare them.

    In the edited text, the last half of the code points (rounded down) gives way to the first
    as many of the next document's.  Per row of ``docs(doc_id, text)``: ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint`` and ``near_edited, near_next``, the share of paragraphs, 0 to 1, in common
    with the edited text and with the next document.  A null text counts as empty; an empty text is one empty paragraph.
    """
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    texts = with_next(docs).withColumn("edited", edited).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), digests(F.col("text")).alias("own"),
        digests(F.col("edited")).alias("edited"), digests(F.col("next_text")).alias("next"))
    near = lambda other: 1 - differing(F.col("own"), F.col(other)) / (F.size("own") + F.size(other))
    return texts.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
                        fingerprint(F.col("edited")).alias("edited_fingerprint"),
                        near("edited").alias("near_edited"), near("next").alias("near_next"))
