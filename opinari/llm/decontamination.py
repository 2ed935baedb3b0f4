"""Find benchmark questions in documents, also with other numbers and names.

Texts are turned into templates: numbers and units after a number become typed
placeholders. Each text has a template that keeps its names, so that a copy is
found whatever its letter case, and one in which names (runs of capitalised
words inside a sentence) are placeholders too. All windows of eight template
words are hashed and joined with those of all benchmark items. Candidate
documents are then aligned with the item word by word; words may be missing,
added or changed between matching windows. A hit needs half of the item's words
(rounded down) or a long unbroken passage, and consistent slots: where the item repeats a
value, the document repeats its own value in the same places.

All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import stored
from .columns import id_and_text

WINDOW_WORDS = 8
LONG_PASSAGE = 13

# Placeholders. No digit is left once numbers are replaced, so these cannot be words of a text.
NUMBER, NAME, UNIT = "0", "1", "2"
UNITS = ("mm|cm|m|km|meters?|metres?|kilometers?|kilometres?|miles?|feet|foot|inch|inches|mg|g|kg|grams?|kilograms?|"
         "pounds?|ounces?|tons?|ml|l|liters?|litres?|gallons?|s|seconds?|minutes?|h|hours?|days?|weeks?|months?|years?|"
         "dollars?|euros?|cents?|percent|degrees?|mph|kmh|watts?|volts?")
_NUMBER = r"\p{N}+(?:[.,:]\p{N}+)*"
_JOINT = "[ '’-]"
# The short look-behind only spares most capitals the long one.
_NAMES = (r"(?=\p{Lu})(?<=[\p{L},;] )(?<=(?<!\p{L})\p{Ll}\p{L}{0,40}[,;]? )"
          rf"\p{{Lu}}\p{{L}}*(?:{_JOINT}\p{{Lu}}\p{{L}}*)*")


def template_words(text: Column, named: bool) -> Column:
    """Lower-case words of a text with numbers, units and, if ``named``, names replaced by placeholders.

    A capitalised word is a name only after a word in lower case, and a run of them is one name.
    """
    text = F.regexp_replace(text, _NUMBER, f" {NUMBER} ")
    if named:
        text = F.regexp_replace(text, _NAMES, f" {NAME} ")
    text = F.regexp_replace(text, rf" {NUMBER} +(?i:{UNITS})(?!\p{{L}})", f" {NUMBER} {UNIT} ")
    text = F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))  # as it is written in capitals
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def plain_words(text: Column, named: bool) -> Column:
    """The words in lower case, one for each template word."""
    names = f"{_NAMES}|" if named else ""
    return F.transform(F.regexp_extract_all(text, F.lit(rf"{_NUMBER}|{names}\p{{L}}+"), F.lit(0)), F.lower)


def _templates(table: DataFrame, key: str, words: bool = False) -> DataFrame:
    """``key``, named, template (and words): one row per text, and a second one if it has names."""
    forms = [F.struct(F.lit(named).alias("named"), template_words(F.col("text"), named).alias("template"),
                      *[plain_words(F.col("text"), named).alias("words")] * words) for named in (False, True)]
    has_names = F.col("text").rlike(_NAMES)
    return table.where("text is not null").select(
        key, F.inline(F.when(has_names, F.array(*forms)).otherwise(F.array(forms[0]))))


def _windows(words: str) -> Column:
    last = F.size(words) - WINDOW_WORDS
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, WINDOW_WORDS)).alias("window")))


def _passages(matches: DataFrame) -> DataFrame:
    """Alignments of an item with one place of a document: their word pairs and the longest unbroken run.

    ``shift`` is the distance between a word's places in document and item. An
    added or missing word changes it a little, so neighbouring shifts belong
    together. Each word of the item is paired once, by the shift that most
    words share.
    """
    pair = ["doc_id", "item_id", "named"]
    words = matches.select(*pair, (F.col("at") - F.col("item_at")).alias("shift"),
                           F.explode(F.sequence("item_at", F.col("item_at") + WINDOW_WORDS - 1)).alias("word")).distinct()
    by_shift = Window.partitionBy(*pair).orderBy("shift")
    far = (F.col("shift") - F.lag("shift").over(by_shift) >= WINDOW_WORDS).cast("int")
    words = (words.withColumn("support", F.count(F.lit(1)).over(Window.partitionBy(*pair, "shift")))
             .withColumn("far", F.coalesce(far, F.lit(0))).withColumn("place", F.sum("far").over(by_shift)))
    place = [*pair, "place"]
    paired = words.groupBy(*place, "word").agg(F.max_by("shift", F.struct("support", "shift")).alias("shift"))
    run = F.col("word") - F.row_number().over(Window.partitionBy(*place, "shift").orderBy("word"))
    runs = paired.withColumn("run", run).groupBy(*place, "shift", "run").agg(
        F.count(F.lit(1)).alias("size"), F.collect_list(F.struct("word", "shift")).alias("pairs"))
    return runs.groupBy(*place).agg(F.max("size").alias("longest"), F.flatten(F.collect_list("pairs")).alias("pairs"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, share, same_values, first_word, end_word: one row per hit.

    ``share`` is the part of the item's words found in the best alignment,
    ``same_values`` tells a literal copy from a re-parameterised one, and the
    last two say which words of the document are meant. Null, empty and short
    texts have no windows. Items with fewer than eight template words cannot be
    told from chance and are never reported; nor are copies without eight
    unchanged template words in a row. Repeated rows count once. Either table
    may be empty.
    """
    docs = id_and_text(docs)
    long_enough = F.size(template_words(F.col("text"), False)) >= WINDOW_WORDS
    benchmark = benchmark.where("item_id is not null").where(long_enough).dropDuplicates(["item_id"])
    items = stored(_templates(benchmark, "item_id", words=True)
                   .where(F.size("template") >= WINDOW_WORDS)
                   .withColumnsRenamed({"template": "item_template", "words": "item_words"}), "items")
    known = stored(items.select("item_id", "named", F.inline(_windows("item_template")))
                   .withColumnRenamed("at", "item_at"), "item-windows")
    windows = _templates(docs, "doc_id").select("doc_id", F.explode(_windows("template")["window"]).alias("window"))
    suspects = stored(windows.join(known.select("window").distinct(), "window", "left_semi").select("doc_id").distinct(),
                      "suspects")
    near = stored(_templates(docs.join(suspects, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "doc_id", words=True),
                  "suspect-words")
    matches = near.select("doc_id", "named", F.inline(_windows("template"))).join(known, ["named", "window"])
    n_words = F.size("item_template")
    aligned = (_passages(matches).join(items, ["item_id", "named"]).withColumn("share", F.size("pairs") / n_words)
               .where((F.size("pairs") >= F.floor(n_words / 2)) | (F.col("longest") >= LONG_PASSAGE))
               .join(near.select("doc_id", "named", "words"), ["doc_id", "named"]))
    slots = F.filter("pairs", lambda p: F.get("item_template", p["word"]).isin(NUMBER, NAME, UNIT))
    values = F.array_distinct(F.transform(slots, lambda p: F.struct(
        F.get("words", p["word"] + p["shift"]).alias("own"), F.get("item_words", p["word"]).alias("theirs"))))
    places = F.transform("pairs", lambda p: p["word"] + p["shift"])
    before = lambda end: F.aggregate(F.slice("words", 1, end), F.lit(0), lambda n, w: n + F.size(F.split(w, _JOINT)))
    found = aligned.withColumn("values", values).select(
        "doc_id", "item_id", F.struct(
            "share", F.forall("values", lambda x: x["own"] == x["theirs"]).alias("same_values"),
            before(F.array_min(places)).alias("first_word"), before(F.array_max(places) + 1).alias("end_word"),
            (F.size("values") == F.size(F.array_distinct(F.col("values")["theirs"]))).alias("consistent")).alias("found"))
    # The two templates can align the same place; the one that explains more of it decides.
    refuted = lambda x: F.exists("all", lambda y: ~y["consistent"] & (y["share"] > x["share"])
                                 & (y["first_word"] < x["end_word"]) & (x["first_word"] < y["end_word"]))
    hit = F.array_max(F.filter("all", lambda x: x["consistent"] & ~refuted(x)))
    return (found.groupBy("doc_id", "item_id").agg(F.collect_list("found").alias("all")).withColumn("hit", hit)
            .where("hit is not null").select("doc_id", "item_id", "hit.*").drop("consistent"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of ``docs`` that hold no benchmark item, with all their columns."""
    hits = stored(contaminated(docs, benchmark).select(F.col("doc_id").alias("_hit")).distinct(), "contaminated")
    return docs.join(hits, docs["doc_id"] == hits["_hit"], "left_anti")
