"""Personal data: patterns for protected entities, and terms that give an entity away.

Mail addresses, IP addresses, card numbers and phone numbers are found by pattern. Terms that
stand in the lines of one entity are then weighed by information content: the pointwise mutual
information of term and entity, estimated from line counts over the whole corpus, as a share of
the information that the entity itself carries. A term that reveals more than a set share, in
enough different places, is marked wherever the entity's documents use it. ``redact`` replaces
marked text by a general label. Everything is built-in expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.joins import join_side
from reelspark.llm.text import let, words
from reelspark.session import ensure_checkpoint_dir
from reelspark.sources.tables import read_table

#: A match may start where a run of its first characters starts or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"[^\x20\x09-\x0D]+"

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = ["email", "ip", "card", "phone", "term"]
SPANS = "array<struct<start:int,end:int,value:string>>"

#: A term is marked if it reveals this share of an entity's information in this many different places.
DISCLOSED, PLACES = 0.9, 3


def match_spans(text: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Start, end (code points, end excluded) and value of the pattern's matches that are valid."""
    def collect(pieces: Column, hits: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS {SPANS})").alias("spans"))

        def step(done: Column, pair: Column) -> Column:
            begin = done["at"] + F.char_length(pair["piece"])
            end = begin + F.char_length(pair["hit"])
            span = F.struct(begin.alias("start"), end.alias("end"), pair["hit"].alias("value"))
            return F.struct(end.alias("at"), F.when(valid(pair["hit"]), F.array_append(done["spans"], span))
                            .otherwise(done["spans"]).alias("spans"))

        pairs = F.zip_with(F.slice(pieces, 1, F.size(hits)), hits,
                           lambda p, h: F.struct(p.alias("piece"), h.alias("hit")))
        return F.aggregate(pairs, start, step, lambda done: done["spans"])

    return let(F.struct(F.split(text, pattern, -1).alias("p"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("h")),
               lambda m: collect(m["p"], m["h"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _tagged(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"),
                                                 s["end"].alias("end"), s["value"].alias("value")))


def entity_spans(text: Column) -> Column:
    """All protected entities of a text, ordered by start, then kind (its place in ``KINDS``).

    A cheap test per kind spares most texts the search. Failing matches are dropped, not retried.
    """
    text = F.coalesce(text, F.lit(""))
    searches = [
        (F.contains(text, F.lit("@")), EMAIL, lambda v: F.lit(True)),
        (text.rlike(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]"), IP, lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}\z")),
        (text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), CARD,
         lambda v: F.length(_digits(v)).between(12, 19) & F.call_function("luhn_check", _digits(v))),
        (F.contains(text, F.lit("+")), PHONE, lambda v: F.length(_digits(v)).between(9, 15)),
    ]
    none = F.expr(f"CAST(array() AS {SPANS})")
    found = [_tagged(F.when(likely, match_spans(text, pattern, valid)).otherwise(none), kind)
             for kind, (likely, pattern, valid) in enumerate(searches)]
    return F.array_sort(F.concat(*found))


def _term(word: Column) -> Column:
    """A word in lower case without the marks around it."""
    return F.regexp_replace(F.lower(word), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+\z", "")


def _terms(text: Column) -> Column:
    """The distinct terms of a text that hold a letter; mail addresses are entities, not terms."""
    terms = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), _term)
    address = r"^[a-z0-9._%+-]++@[a-z0-9-]++(?:\.[a-z0-9-]++)++\z"
    return F.array_distinct(F.filter(terms, lambda t: t.rlike(r"\p{L}") & ~(F.contains(t, F.lit("@")) & t.rlike(address))))


def _gist(text: Column, spans: Column) -> Column:
    """A hash that near copies of a text mostly share and other texts do not.

    It is the least hash of three words in a row, without the lines that hold an entity: those
    are alike wherever the entity signs. A text with nothing else is hashed as a whole.
    """
    def least(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0)))
        return F.array_min(F.transform(starts, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))

    other = F.filter(F.split(text, "\n"), lambda line: ~F.exists(spans, lambda s: F.contains(line, s["value"])))
    return F.coalesce(let(words(F.array_join(other, "\n")), least), F.xxhash64(text))


def entity_mentions(found: DataFrame) -> DataFrame:
    """Id, entity, the terms that share a line with it, and its place, for every protected entity.

    The place is a hash of the words next to the entity and of what the rest of the text says, so
    a signature counts in every letter, but not in every copy of one. ``found`` holds id, text and spans.
    """
    before = F.substring_index(F.expr("left(text, s.start)"), "\n", -1)
    after = F.substring_index(F.expr("substring(text, s.end + 1)"), "\n", 1)
    around = F.xxhash64(F.regexp_extract(before, rf"({WORD})[\x20\t]*\z", 1), F.regexp_extract(after, WORD, 0), "gist")
    return (found.where(F.size("spans") > 0)
            .select("id", "text", _gist(F.col("text"), F.col("spans")).alias("gist"), F.explode("spans").alias("s"))
            .select("id", F.lower("s.value").alias("entity"), around.alias("place"),
                    _terms(F.concat(before, F.lit(" "), after)).alias("terms")))


def revealing_terms(mentions: DataFrame, texts: DataFrame, disclosed: float = DISCLOSED, places: int = PLACES) -> DataFrame:
    """Entity and term where the term reveals at least ``disclosed`` of the entity's information.

    With f the number of lines that hold something and N all lines, the entity carries
    log(N / f(entity)) and the term reveals log(f(both) N / (f(entity) f(term))). The two
    must meet in ``places`` different places at least, so copies of a document are no evidence.
    ``mentions`` is read a few times, so pass a checkpointed table.
    """
    seen = mentions.groupBy("entity", "place", "terms").agg(F.count(F.lit(1)).alias("n"))
    both = (seen.select("entity", "place", "n", F.explode("terms").alias("term")).groupBy("entity", "term")
            .agg(F.sum("n").alias("both"), F.count_distinct("place").alias("places")).where(F.col("places") >= places))
    both = both.join(seen.groupBy("entity").agg(F.sum("n").alias("of_entity")), "entity").checkpoint()
    if both.isEmpty():
        return both.select("entity", "term")
    lines = texts.select(F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line"))
    # counted before the join: a join of all words with the terms would grow faster than the texts
    used = lines.select(F.explode(_terms(F.col("line"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("of_term"))
    total = lines.count()
    weighed = both.join(used, "term")
    carried = F.log(F.lit(float(total)) / F.col("of_entity"))
    revealed = F.log(F.col("both") * float(total) / (F.col("of_entity") * F.col("of_term")))
    return weighed.where((carried > 0) & (revealed >= disclosed * carried)).select("entity", "term")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``spans`` to every document: its entities and the terms that reveal them, in order.

    Each span has start and end (code points, end excluded), kind and value. Null and empty
    texts have no spans; repeated rows are treated alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    mentions = entity_mentions(texts.withColumn("spans", entity_spans(F.col("text")))).checkpoint()
    revealing = revealing_terms(mentions, texts)
    marked = (mentions.select("id", "entity").distinct().join(revealing, "entity")
              .groupBy(F.col("id").alias(id_col)).agg(F.collect_set("term").alias("_terms")).checkpoint())
    text = F.coalesce(F.col(text_col), F.lit(""))
    terms = F.when(F.col("_terms").isNotNull(), match_spans(
        text, WORD, lambda w: F.coalesce(F.array_contains(F.col("_terms"), _term(w)), F.lit(False))))
    terms = _tagged(F.coalesce(terms, F.expr(f"CAST(array() AS {SPANS})")), KINDS.index("term"))
    spans = F.array_sort(F.concat(entity_spans(F.col(text_col)), terms))
    # a generator of one row: later filters and columns do not search the text again
    return join_side(docs.drop("spans"), marked, id_col).select(
        *[c for c in docs.columns if c != "spans"], F.inline(F.array(F.struct(spans.alias("spans")))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans give the first label."""
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    begin = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        part = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(labels, s["kind"]))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.array_append(done["parts"], part)).otherwise(done["parts"])
                        .alias("parts"))

    whole = F.aggregate(spans, begin, step, lambda d: F.concat(
        F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with personal data in their texts replaced by labels; a null text stays null.

    All other columns stay as they are, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*docs.columns).alias("row"))
    hidden = redacted(F.col("text"), F.col("spans"))
    return personal_data(rows, "id", "text").select(*[hidden.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
