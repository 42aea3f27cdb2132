"""Find personal data and the words that give it away, and generalise both.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form. Words that keep occurring in the same documents as an address or number may reveal
it even after it has been removed. How strongly they do is estimated over all texts of the
corpus: the fewer bits it takes to name the value once the word is known, the more the word
gives away. Words above a threshold are marked wherever
they occur, and the text is returned with values and such words replaced by their kind.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table
from .spans import found, labels, located

#: Pattern of each kind, in the order of reports, with a text that every match contains. Matches can
#: only begin where a run of their first characters begins, which keeps the search linear.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"(?<![0-9])[0-9](?:[ -]?[0-9])++", None),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: What words consist of, as part of a character class.
_LETTERS = r"\p{L}\p{M}"

#: How likely a value has to be in a text that holds a word for the word to give it away: at most 0.415 bits are then left to learn.
DISCLOSURE = 0.75


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def find_by_form(docs: DataFrame) -> DataFrame:
    """``docs`` with an array of spans for each of the four kinds (null if there are none)."""
    text, names = F.col("text"), docs.columns
    hits = docs.select("*", *(found(text, p, hint).alias(k) for k, (p, hint) in KINDS.items()))
    placed = hits.select(*names, *(located(text, F.col(k), p).alias(k) for k, (p, _) in KINDS.items()))
    return placed.select(*names, *(F.filter(k, partial(_valid, k)).alias(k) for k in KINDS))


def _joined(spans: dict[str, Column]) -> Column:
    """The spans of all kinds in one array: ``start``, ``end``, ``kind`` and ``value``."""
    none = F.array().cast("array<struct<start: int, end: int, kind: string, value: string>>")

    def named(kind: str, column: Column) -> Column:
        return F.transform(column, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))

    return F.flatten(F.array(*(F.coalesce(named(k, c), none) for k, c in spans.items())))


def without_addresses(text: Column) -> Column:
    """The text with e-mail addresses overwritten by blanks, so that all words outside them keep their places."""
    pattern, hint = KINDS["email"]
    hits = found(text, pattern, hint)
    blank = lambda gap, hit: F.concat(gap, F.repeat(F.lit(" "), F.coalesce(F.length(hit), F.lit(0))))
    return F.when(F.size(hits) > 0, F.array_join(F.zip_with(F.split(text, pattern, -1), hits, blank), "")).otherwise(text)


def distinct_words(plain: Column) -> Column:
    """Different words of a text, as they are written."""
    return F.array_remove(F.array_distinct(F.split(plain, f"[^{_LETTERS}]+")), "")


def _lower_words(text: Column) -> Column:
    return F.array_distinct(F.transform(distinct_words(without_addresses(text)), lambda w: F.lower(w)))


def _gives_away(n_both: str, disclosure: float) -> Column:
    """Whether a value found in ``n_both`` of a word's ``n_word`` texts is likely enough, by the estimator that adds half a text to either outcome."""
    return F.col(n_both) + 0.5 >= disclosure * (F.col("n_word") + 1)


def revealing_words(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Every ``word`` (in lower case) that gives some value away.

    Counted are the different texts that hold a word, and those of them that hold the value too; copies count once, and words inside
    an e-mail address do not count. The estimate depends on the word's own texts alone, so it is as strict in a large corpus as in
    a small one, and a word found in a single text gives away the values there. Values that
    always occur together are compared as one.
    """
    texts = docs.where("text != ''").select("text", F.xxhash64("text").alias("text_hash"))
    values = F.array_distinct(F.transform(_joined({k: F.col(k) for k in KINDS}), lambda s: F.xxhash64(s["value"])))
    holders = find_by_form(texts).select("text_hash", "text", values.alias("values")).where(F.size("values") > 0)
    holders = materialize(holders.select("text_hash", "values", _lower_words(F.col("text")).alias("words")).dropDuplicates(["text_hash"]))
    beside = holders.select("text_hash", F.explode("words").alias("word"))

    once = texts.dropDuplicates(["text_hash"]).select(F.explode(_lower_words(F.col("text"))).alias("word"))
    of_word = once.groupBy("word").agg(F.count("*").alias("n_word"))
    near_any = beside.groupBy("word").agg(F.count("*").alias("n_near")).join(of_word, "word").where(_gives_away("n_near", disclosure))
    near_any = materialize(near_any.select("word", "n_word"))

    held = holders.select("text_hash", F.explode("values").alias("value"))
    sets = held.groupBy("value").agg(F.count("*").alias("n_value"), F.bit_xor("text_hash").alias("texts")).where("n_value > 1")
    repeated = sets.groupBy("n_value", "texts").agg(F.min("value").alias("value")).select("value")
    pairs = held.join(repeated, "value").join(beside.join(near_any.where("n_word > 1"), "word"), "text_hash")
    both = pairs.groupBy("value", "word", "n_word").agg(F.count("*").alias("n_both")).where(_gives_away("n_both", disclosure))
    return near_any.where("n_word = 1").select("word").union(both.select("word")).distinct()


def _generalised(text: Column, spans: Column) -> Column:
    """The text with each of the ``spans``, which are in order, replaced by its kind in brackets; overlapping ones by the first one's."""

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        longer = F.concat(done["text"], gap, F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] < done["at"], done["text"]).otherwise(longer).alias("text"))

    def end(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add, end)).otherwise(text)


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Every document's spans of each kind, ``words``: spans of words that give a value away, and the generalised ``text``.

    Returns ``doc_id``, one array of spans (``start``, ``end``, ``value`` and the text around it) per kind, null if
    empty, ``words`` likewise, and ``text`` with all of them replaced by ``[email]``, ``[ip]``, ``[card]``, ``[phone]`` or
    ``[word]``. A word that gives away any value of the corpus is marked in every document, wherever it stands outside
    an e-mail address. Positions count code points. Null and empty texts have no spans; rows with the
    same id and text get the same spans and are all kept. The time for one text grows with its
    length times its matches.
    """
    docs = docs.select("doc_id", "text")
    telling = materialize(revealing_words(docs, disclosure))
    words = docs.select(F.col("doc_id").alias("of_id"), F.xxhash64("text").alias("of_text"), F.explode(_lower_words(F.col("text"))).alias("word"))
    told = materialize(words.join(telling, "word").groupBy("of_id", "of_text").agg(F.collect_set("word").alias("telling")))
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_text"))
    joined = docs.join(told.hint("merge"), same, "left").select("doc_id", "text", "telling")

    plain = F.when(F.col("telling").isNotNull(), without_addresses(F.col("text")))
    written = F.filter(distinct_words(F.col("plain")), lambda w: F.array_contains("telling", F.lower(w)))
    pattern = F.concat(F.lit(f"(?<![{_LETTERS}])(?:"), F.array_join(written, "|"), F.lit(f")(?![{_LETTERS}])"))
    sought = joined.withColumn("plain", plain).withColumn("pattern", pattern)
    hits = sought.withColumn("hits", found(F.col("plain"), F.col("pattern")))
    marked = find_by_form(hits.select("doc_id", "text", located(F.col("plain"), F.col("hits"), F.col("pattern")).alias("words")))
    every = F.array_sort(_joined({k: F.col(k) for k in KINDS} | {"word": F.col("words")}))
    return marked.withColumn("every", every).select("doc_id", *KINDS, "words", _generalised(F.col("text"), F.col("every")).alias("text"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every stored document: counts by kind, a digest of the spans found by form, all spans, and the generalised text."""
    spans = find_personal_data(read_table(spark, root, "documents"))
    by_form = reduce(F.concat, [labels(k, F.col(k)) for k in KINDS])
    counts = [F.coalesce(F.size(k), F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS]
    return spans.select(
        "doc_id", *counts, F.sha2(F.array_join(by_form, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(by_form, labels("word", F.col("words"))), ",").alias("spans"), "text",
    )
