"""Personal data in texts, and the terms that give it away.

Patterns find addresses and numbers of people. Each distinct one is an entity
whose information content is the surprise of meeting it in a document. Words
in the same texts can disclose it even when it is blanked out: if a word occurs
in few documents without it, the two share most of that information. Such words
count as personal data too, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import read, stored, unused_name, with_mark

#: Patterns by kind. They match from the left; possessive parts and the guards in
#: front keep the time for one text in proportion to its length.
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS: dict[str, str] = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be tried.
_NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS = "array<struct<start:int,kind_no:int,end:int,value:string>>"

#: What is between words, and which words can be terms.
_GAP = r"[^\p{L}\p{N}]+"
_TERM = r"^\p{L}{4,}$"
TERM_KIND = "term"
#: Different texts in which word and entity must meet, and the share of the entity's information that the word may tell.
MIN_TEXTS = 3
MAX_DISCLOSURE = 0.8
#: Groups of words by hash. At most so many go to all tasks to tell which words may be wanted.
WORD_GROUPS = 1 << 20


def _located(text: Column, pattern: Column, kind_no: int) -> Column:
    """Matches of a pattern with their place, in characters from 0, end exclusive."""
    lengths = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                         lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.length(part["value"])
        here = F.array(F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), part["value"].alias("value")))
        # The last part is the text after all matches.
        return F.when(part["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], here).alias("spans")))

    return F.aggregate(lengths, start, add)["spans"]


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substr(digits, F.length(digits) - i, F.lit(1))) - 48
        doubled = F.when(i % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans_of(text: Column, number: int, kind: str, pattern: str) -> Column:
    possible = F.contains(text, F.lit(_NEEDED[kind])) if _NEEDED[kind] else F.lit(True)
    # Most texts have no match, and looking for one costs less than taking all.
    present = text.rlike("[0-9](?:[ -]?[0-9]){11}" if kind == "card" else pattern)
    spans = F.when(possible & present, _located(text, F.lit(pattern), number))
    return F.filter(F.coalesce(spans, F.array().cast(_SPANS)), lambda s: _valid(kind, s["value"]))


def personal_spans(text: Column) -> Column:
    """Spans of the patterns' valid matches in a text, by start and kind; none for NULL."""
    return F.array_sort(F.concat(*(_spans_of(text, n, kind, p) for n, (kind, p) in enumerate(PATTERNS.items()))))


def _terms(texts: DataFrame) -> DataFrame:
    """(doc, term): each word of a text once, in lower case."""
    return (texts.select("doc", F.explode(F.array_distinct(F.split(F.lower("text"), _GAP))).alias("term"))
            .where(F.col("term").rlike(_TERM)))


def _wanted_terms(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, term) of the words that are among those of ``wanted``, and of a few others. Nothing is moved."""
    group = F.pmod(F.xxhash64("term"), F.lit(WORD_GROUPS)).alias("word_group")
    return _terms(texts).select("*", group).join(F.broadcast(wanted.select(group).distinct()), "word_group").drop("word_group")


def _each_once(texts: DataFrame) -> DataFrame:
    """Each text of (doc, text) rows once. Only texts that may have copies are moved."""
    repeated = texts.groupBy("doc").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("doc")
    marked = with_mark(texts, "may_repeat", F.col("doc"), repeated)
    return (marked.where("not may_repeat").unionAll(marked.where("may_repeat").dropDuplicates(["doc"]))).drop("may_repeat")


def _disclosing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Each term that tells more than MAX_DISCLOSURE of the information of some entity.

    ``texts`` has doc and text, and ``found`` each text with entities once,
    with the matches in ``base``.
    """
    mentions = found.select("doc", F.explode(F.array_distinct(F.transform("base", lambda s: F.xxhash64(s["value"])))).alias("entity"))
    entities = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity")).where(F.col("with_entity") >= MIN_TEXTS)
    # A digit in place of each match: what is left of a word that overlaps it is no term.
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    rest = F.aggregate("base", start, lambda state, s: F.struct(
        F.concat(state["done"], F.substr("text", state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0))), F.lit("0")).alias("done"),
        F.greatest(state["at"], s["end"]).alias("at")), lambda state: F.concat(state["done"], F.substr("text", state["at"] + 1, F.length("text"))))
    repeated = mentions.join(entities.select("entity"), "entity", "left_semi")
    beside = _terms(found.join(repeated, "doc", "left_semi").select("doc", rest.alias("text")))
    met = (repeated.join(beside, "doc").groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"))
           .where(F.col("together") >= MIN_TEXTS))
    met = stored(met, "words-with-personal-data")
    # Added up where the texts are, so that words are moved once for each task, not for each text.
    terms = _wanted_terms(_each_once(texts), met).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    total = texts.select("doc").distinct().agg(F.count(F.lit(1)).alias("n_texts"))
    shared = F.log(F.col("n_texts") * F.col("together") / (F.col("with_entity") * F.col("with_term")))
    information = F.log(F.col("n_texts") / F.col("with_entity"))
    # One row, the number of texts, joins all pairs.
    return (met.join(entities, "entity").join(terms, "term").join(F.broadcast(total))
            .where(shared > MAX_DISCLOSURE * information).select("term").distinct())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``terms`` to ``docs``: spans of the patterns' matches, and of words that disclose them.

    Both are arrays of start, kind_no, end and value; columns of those names are
    replaced. Copies of a text count once as evidence. A NULL or empty text has
    no spans. A word that overlaps a match is part of it, not a term.
    """
    docs = docs.drop("base", "terms")
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("doc"), "text")
    found = stored(texts.withColumn("base", personal_spans(F.col("text"))).where(F.size("base") > 0).dropDuplicates(["doc"]),
                   "personal-data")
    disclosing = stored(_disclosing_terms(found, texts), "disclosing-words")
    holders = _wanted_terms(texts, disclosing).join(disclosing, "term").groupBy("doc").agg(F.collect_set("term").alias("words"))
    of_doc, words, marked = (unused_name(docs, n) for n in ("of_text_hash", "disclosing_words", "may_hold_words"))
    holders = stored(holders.toDF(of_doc, words), "texts-with-disclosing-words")
    # A text's disclosing words are looked for in one pass; they consist of letters only.
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    outside = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
    none = F.array().cast(_SPANS)
    # Texts without any spans, mostly nearly all, stay where they are.
    rows = with_mark(docs, marked, F.xxhash64("text"), holders.select(of_doc).unionAll(found.select("doc")))
    plain = rows.where(~F.col(marked)).drop(marked).withColumn("base", none).withColumn("terms", none)
    others = (rows.where(marked).drop(marked).join(holders, F.xxhash64("text") == F.col(of_doc), "left")
              .withColumn("base", personal_spans(F.col("text")))
              .withColumn("terms", F.coalesce(F.filter(_located(F.col("text"), pattern, len(PATTERNS)), outside), none)))
    return plain.unionAll(others.drop(of_doc, words))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, [*PATTERNS, TERM_KIND]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ",")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data generalised to its kind, as in ``[email]``."""
    kinds = F.array(*map(F.lit, [*PATTERNS, TERM_KIND]))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(state: Column, s: Column) -> Column:
        between = F.substr("text", state["at"] + 1, s["start"] - state["at"])
        new = F.struct(F.concat(state["done"], between, F.lit("["), F.get(kinds, s["kind_no"]), F.lit("]")).alias("done"), s["end"].alias("at"))
        # Of spans that overlap, the first names what is left out.
        longer = F.struct(state["done"].alias("done"), F.greatest(state["at"], s["end"]).alias("at"))
        return F.when(s["start"] >= state["at"], new).otherwise(longer)

    cleaned = F.aggregate(F.array_sort(F.concat("base", "terms")), start, replace,
                          lambda state: F.concat(state["done"], F.substr("text", state["at"] + 1, F.length("text"))))
    # The spans take the names base and terms; columns of docs with these names step aside meanwhile.
    held = [f"__given_{n}" if c.lower() in ("base", "terms") else c for n, c in enumerate(docs.columns)]
    found = find_personal_data(docs.toDF(*held))
    return found.withColumn("text", F.when(F.size("base") + F.size("terms") > 0, cleaned).otherwise(F.col("text"))).select(
        *(F.col(f"`{c}`") for c in held)).toDF(*docs.columns)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(read(spark, source_dir, "documents").select("doc_id", "text"))
    count = lambda n: F.size(F.filter("base", lambda s: s["kind_no"] == n)).cast("long")
    return found.select("doc_id", *(count(n).alias(f"n_{kind}") for n, kind in enumerate(PATTERNS)),
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("base", "terms"))).alias("spans"))
