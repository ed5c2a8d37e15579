"""Personal data in texts, and the words in them that give it away.

Patterns find e-mail and IP addresses, card numbers and phone numbers. Masking
those is not enough when other words of a text identify the same person, as a
surname does that the address is made of. So the corpus itself is asked how
much each word tells about an address or number: their pointwise mutual
information, taken as a share of all the information that the address or number
carries. What counts is how often a word comes again, in other surroundings, in
the texts that hold the item, so one that merely is rare tells nothing, and nor
do near copies. Words that disclose more than
``GENERALISED`` are replaced by their kind, and beyond ``REMOVED`` left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm.tables import documents, let, saved, text_of

# Possessive repeats and run starts give the same matches as plain repeats would,
# without deep recursion or repeated scans on long runs.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Words of letters that stand alone, not as parts of an address.
WORD = r"(?<![\p{L}\p{N}@._%+-])\p{L}++(?![\p{N}@_%+-]|\.[\p{L}\p{N}])"
LETTERS = r"\p{L}++"
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
GENERALISED, REMOVED = 0.75, 0.9


def _running_sums(lengths: Column, width: int = 1000) -> Column:
    """Sums up to and with each element, in chunks so that long arrays stay cheap."""
    def sums(a: Column) -> Column:
        return F.aggregate(a, F.array(F.lit(0)), lambda acc, n: F.array_append(acc, F.element_at(acc, -1) + n))

    def joined(a: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(a) - 1) / width).cast("int")),
                             lambda i: sums(F.slice(a, i * width + 1, width)))
        return let(chunks, lambda c: let(sums(F.transform(c, lambda s: F.element_at(s, -1))), lambda starts: F.flatten(
            F.transform(c, lambda s, i: F.transform(F.slice(s, 2, width), lambda n: n + F.get(starts, i))))))

    return let(lengths, joined)


def matches(text: Column, pattern: str) -> Column:
    """(start, end, value) of every match, in code points, the end exclusive."""
    def placed(found: Column, between: Column) -> Column:
        ends = _running_sums(F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                                        lambda gap, m: F.length(gap) + F.length(m)))
        return let(ends, lambda e: F.transform(found, lambda m, i: F.struct(
            (F.get(e, i) - F.length(m)).alias("start"), F.get(e, i).alias("end"), m.alias("value"))))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none)
               .otherwise(let(F.split(text, pattern, -1), lambda between: placed(found, between))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda v: F.length(_digits(v)).between(16, 19) & F.call_function("luhn_check", _digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def base_spans(text: Column) -> Column:
    """All personal data, by kind and then by place."""
    def of_kind(kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: VALID[kind](m["value"]))
        return F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), *[
            m[part].alias(part) for part in ("start", "end", "value")]))

    return F.concat(*[of_kind(kind) for kind in PATTERNS])


def disclosing_terms(found: DataFrame) -> DataFrame:
    """``_key`` of each text with the ``terms`` (start, end, share) that disclose.

    Let a word come ``again`` times, after its first time and among other words,
    in the texts that hold an item, and ``all`` times in the corpus. Were it
    strewn at random, ``again / all`` would be at most those texts' part of the
    corpus. The logarithm of how far it exceeds that part, over the logarithm
    of one over the part, is the share of the item that the word discloses.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))
    holding = saved(found.where(F.size("spans") > 0).groupBy("_key")
                    .agg(F.first("text").alias("text"), F.first("spans").alias("spans")), "holding")
    entity = F.when(F.col("kind").isin("card", "phone"), _digits(F.col("value"))).otherwise(F.lower("value"))
    items = (holding.select("_key", F.size(words).alias("size"), F.inline("spans"))
             .select("_key", "size", F.xxhash64("kind", entity).alias("entity")).distinct())
    # Items held by the same texts get the same answers, so one stands for all of a long list.
    sets = items.groupBy("entity").agg(F.bit_xor(F.xxhash64("_key")).alias("texts"), F.count(F.lit(1)).alias("n"))
    items = saved(items.join(sets.groupBy("texts", "n").agg(F.min("entity").alias("entity")), "entity")
                  .select("_key", "size", "entity", "n"), "items")
    again = saved(_again_alone(items.where("n = 1"), holding, words)
                  .union(_again_among_several(items.where("n > 1"), holding, words)), "again")
    counts = saved(found.select(F.explode(words).alias("w")).groupBy(F.xxhash64("w").alias("word"))
                   .agg(F.count(F.lit(1)).alias("all")), "words")
    total = counts.agg(F.coalesce(F.sum("all"), F.lit(1))).scalar()
    part = items.groupBy("entity").agg((F.sum("size") / total).alias("part"))
    share = F.log2(F.col("again") / F.col("all") / F.col("part")) / -F.log2("part")
    telling = (again.join(counts, "word").join(part.where("part < 1"), "entity").withColumn("share", share)
               .where(F.col("share") >= GENERALISED))
    shares = (items.join(telling.select("entity", "word", "share"), "entity").groupBy("_key", "word")
              .agg(F.max("share").alias("share")).groupBy("_key")
              .agg(F.map_from_entries(F.collect_list(F.struct("word", "share"))).alias("shares")))
    placed = F.transform(matches(F.col("text"), WORD), lambda w: F.struct(
        w["start"].alias("start"), w["end"].alias("end"),
        F.try_element_at("shares", F.xxhash64(F.lower(w["value"]))).alias("share")))
    return holding.join(shares, "_key").select("_key", F.filter(placed, lambda t: t["share"].isNotNull()).alias("terms"))


def _places(words: Column) -> Column:
    """Each different (word, among), a word and the two words on either side of it, sorted."""
    def around(all_: Column) -> Column:
        return F.array_sort(F.transform(all_, lambda w, i: F.struct(
            F.xxhash64(w).alias("word"), F.xxhash64(F.slice(all_, F.greatest(i - 1, F.lit(1)), 5)).alias("among"))))

    # Equal places are neighbours now; array_distinct would compare each with all others.
    return let(let(words, around), lambda all_: F.filter(
        all_, lambda p, i: F.coalesce(p != F.get(all_, i - 1), F.lit(True))))


def _again_alone(items: DataFrame, holding: DataFrame, words: Column) -> DataFrame:
    """(entity, word, again) for items that one text holds, counted within the text."""
    def counted(places: Column) -> Column:
        first = F.filter(F.transform(places, lambda p, i: F.struct(p["word"].alias("word"), i.alias("at"))),
                         lambda p: (p["at"] == 0) | (F.get(places, p["at"] - 1)["word"] != p["word"]))
        return let(first, lambda f: F.transform(f, lambda p, i: F.struct(
            p["word"].alias("word"),
            (F.coalesce(F.get(f, i + 1)["at"], F.size(places)) - p["at"] - 1).cast("long").alias("again"))))

    found = holding.join(items.select("_key", "entity"), "_key").select("entity", let(_places(words), counted).alias("c"))
    return found.select("entity", F.inline(F.filter("c", lambda w: w["again"] > 0)))


def _again_among_several(items: DataFrame, holding: DataFrame, words: Column) -> DataFrame:
    """The same for items that several texts hold, in which near copies repeat the same places."""
    return (holding.join(items.select("_key", "entity"), "_key").select("entity", F.inline(_places(words)))
            .groupBy("entity", "word").agg((F.count_distinct("among") - 1).alias("again")).where("again > 0"))


def with_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: (kind, start, end, value, share) of what to hide.

    Kinds are those of ``PATTERNS``, in that order, then ``term``. A missing
    text has none and is empty in the result. Equal texts get equal spans. An
    empty table gives an empty result. Columns named as the new one are replaced.
    """
    text = text_of()
    found = saved(docs.drop("spans").withColumn("text", text).withColumn("_key", F.md5(text.cast("binary")))
                  .withColumn("spans", base_spans(text)), "spans")
    terms = disclosing_terms(found)
    span = "struct<kind:string,start:int,end:int,value:string,share:double>"
    base = F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"], F.lit(1.0)).cast(span))
    more = F.transform(F.coalesce("terms", F.array()), lambda t: F.struct(
        F.lit("term"), t["start"], t["end"], F.lit(None), t["share"]).cast(span))
    columns = [c for c in docs.columns if c != "spans"]
    # Only texts with personal data have terms, so the others need not be moved.
    without = found.where(F.size("spans") == 0).select(*columns, F.array().cast(f"array<{span}>").alias("spans"))
    return without.union(found.where(F.size("spans") > 0).join(terms, "_key", "left")
                         .select(*columns, F.concat(base, more).alias("spans")))


def sanitised(marked: DataFrame) -> DataFrame:
    """Rows of ``with_private_data`` with the spans in ``text`` masked.

    Where spans overlap, the first one names the whole stretch.
    """
    mask = lambda s: (F.when(s["kind"] != "term", F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
                      .when(s["share"] >= REMOVED, "").otherwise("[WORD]"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    step = lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] < acc["at"], acc["done"]).otherwise(F.concat(
            acc["done"], F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]), mask(s))).alias("done"))
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"], s["share"])))
    rest = lambda acc: F.concat(acc["done"], F.substring(F.col("text"), acc["at"] + 1, F.length("text")))
    return marked.withColumn("text", F.aggregate(by_place, start, step, rest))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_private_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    marked = with_private_data(documents(spark, base).select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return marked.select("doc_id", *[of_kind(kind) for kind in PATTERNS],
                         F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                         _listed(F.col("spans")).alias("spans"))
