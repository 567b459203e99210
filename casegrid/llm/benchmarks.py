"""Removal of benchmark questions from training text, also where their numbers, names or units were changed.

Texts are reduced to templates: numbers, units that follow a number and capitalised names inside a
sentence become typed placeholders. A capitalised word that opens a sentence may be a name or not, so
there are two templates, one for each reading. Windows of template tokens are hashed and joined. For the pairs
found, the values behind the placeholders are compared: a re-parameterised question replaces equal
values by equal values, a chance match of templates does not. Questions too short for a window, or made
of little but numbers, are found by their own words and numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.text import broadcast_if_small, read_documents
from casegrid.sources.workspace import stored

#: Placeholders: private-use characters, which are no letters, for a number, a name and a unit.
NUMBER, NAME, UNIT = "\ue000", "\ue001", "\ue002"
#: Marks a capitalised word that may be a name or just begin a sentence.
_OPENING = "\ue003"
UNITS = (
    "mm|cm|m|km|mg|g|kg|ml|l|s|min|h|inch|inches|feet|miles|meters|metres|kilometers|pounds|grams|"
    "litres|liters|seconds|minutes|hours|days|weeks|months|years|percent|cents|dollars|euros"
)
_NUMBER = r"\p{Nd}++(?:[.,]\p{Nd}++)*+"
#: Scripts written without spaces between words (Thai to Lao, Burmese, Khmer, kana, Han): each letter is a token.
_UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
_LETTERS = rf"[a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]]++"
_TOKEN = rf"{_NUMBER}|{_OPENING}?+{_LETTERS}|[\p{{L}}\p{{M}}]\p{{M}}*+|[{NUMBER}{NAME}{UNIT}]"


def template_tokens(text: Column) -> Column:
    """Lower-case words, some marked as opening a sentence, and placeholders: one for each of :func:`raw_tokens`."""
    # Each search starts with a capital or a number, and looks back only from there.
    named = F.regexp_replace(text, rf"\p{{Lu}}(?<=[\p{{Ll}},;][ \n]\p{{Lu}}){_LETTERS}", NAME)
    opened = F.regexp_replace(named, rf"(?=\p{{Lu}}{_LETTERS})(?<![\p{{L}}\p{{M}}]|\p{{Lu}}[ \n])", _OPENING)
    numbered = F.regexp_replace(opened, _NUMBER, NUMBER)
    measured = F.regexp_replace(numbered, rf"({NUMBER} ?)(?:{UNITS})(?![\p{{L}}\p{{M}}])", f"$1{UNIT}")
    return F.regexp_extract_all(F.lower(measured), F.lit(_TOKEN), F.lit(0))


def _as_words(tokens: Column) -> Column:
    """The template in which a word that opens a sentence is a word."""
    return F.transform(tokens, lambda t: F.replace(t, F.lit(_OPENING), F.lit("")))


def _as_names(tokens: Column) -> Column:
    """The template in which a word that opens a sentence is a name."""
    return F.transform(tokens, lambda t: F.when(F.startswith(t, F.lit(_OPENING)), NAME).otherwise(t))


def raw_tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))


def _windows(tokens: str, width: int) -> Column:
    """Place and hash of every window of so many tokens."""
    parts = "".join(f", {tokens}[i + {k}]" for k in range(1, width))
    return F.expr(f"transform(slice({tokens}, 1, greatest(size({tokens}) - {width - 1}, 0)), (t, i) -> struct(i as at, xxhash64(t{parts}) as hash))")


def leaked_items(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_tokens: int = 13) -> DataFrame:
    """Which documents hold which benchmark items: ``doc_id, item_id, n_matched, n_slots, n_changed``.

    ``docs`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``. A pair is reported when
    windows covering at least ``least_tokens`` tokens of the item, or all of a shorter one, lie in
    the document and at most a fifth of the placeholder values there disagree about what replaces what.
    ``n_changed`` counts the placeholders whose value differs. Items with fewer tokens than a window,
    or with more placeholders than words, have no telling template: they are found by their own words
    and numbers in any case of letters, a short one only as a whole. An item of one or two words is thus
    reported for every text that holds them. Texts without any word or number and rows without an id
    are never reported. Repeated rows and repeated ids are reported once.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    items = items.select(
        "item_id", template_tokens(F.col("text")).alias("tokens"), raw_tokens(F.col("text")).alias("raw"), raw_tokens(F.lower("text")).alias("lowered")
    )
    items = items.withColumns({"tokens": _as_words(F.col("tokens")), "names": _as_names(F.col("tokens"))})
    # Windows of mostly placeholders would match every table of figures.
    vague = lambda tokens: 2 * F.size(F.filter(tokens, lambda t: t.isin(NUMBER, NAME, UNIT))) > F.size(tokens)
    n_tokens = F.size("tokens")
    literal = (n_tokens < window) | vague("tokens")
    items = stored(items.where(n_tokens > 0).withColumns({"width": F.least(n_tokens, F.lit(window)), "literal": literal}), "benchmark-items")
    # Short items are matched whole, so each length up to a window that occurs has its own windows.
    widths = sorted(row["width"] for row in items.where("literal").select("width").distinct().collect())
    templates = items.where("not literal")
    sources = [(templates, "tokens", window), (templates.where(~vague("names")), "names", window)]
    sources += [(items.where(F.col("literal") & (F.col("width") == width)), "lowered", width) for width in widths]
    wanted = [rows.select("item_id", n_tokens.alias("n_tokens"), F.inline(_windows(keys, width)).alias("item_at", "hash")) for rows, keys, width in sources]
    wanted = stored(reduce(DataFrame.union, wanted).distinct(), "benchmark-windows")

    texts = docs.select("doc_id", template_tokens(F.col("text")).alias("tokens"), *([raw_tokens(F.lower("text")).alias("lowered")] if widths else []))
    texts = texts.withColumns({"tokens": _as_words(F.col("tokens")), "names": _as_names(F.col("tokens"))})
    texts = texts.withColumns({"as_words": _windows("tokens", window), "as_names": _windows("names", window)})
    # Most windows hold no opening of a sentence and are the same in both templates.
    others = F.expr("filter(as_names, (w, i) -> w.hash != as_words[i].hash)")
    each = F.concat("as_words", others, *(_windows("lowered", width) for width in widths))
    found = texts.select("doc_id", F.inline(each).alias("doc_at", "hash")).join(broadcast_if_small(wanted), "hash")
    # A passage may be interrupted by an edit, so windows count over all alignments, each window of the item once
    # however often the document repeats it; the longest alignment is examined.
    aligned = found.groupBy("doc_id", "item_id", "n_tokens", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("places")
    )
    longest = F.max_by(F.struct("shift", F.array_min("places").alias("first"), F.array_max("places").alias("last")), F.struct(F.size("places"), "shift"))
    best = aligned.groupBy("doc_id", "item_id", "n_tokens").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("n"), longest.alias("longest")
    )
    enough = F.col("n") + window - 1 >= F.least(F.lit(least_tokens), F.col("n_tokens"))
    pairs = stored(best.where(enough).select("doc_id", "item_id", "n", "longest.*"), "benchmark-pairs")

    # Only documents with a match are read again, for the values behind the placeholders.
    compared = (
        docs.join(broadcast_if_small(pairs), "doc_id")
        .select("doc_id", "item_id", "n", "shift", "first", "last", _as_names(template_tokens(F.col("text"))).alias("doc_names"), raw_tokens(F.col("text")).alias("doc_raw"))
        .join(broadcast_if_small(items), "item_id")
    )
    slots = F.expr(
        f"""filter(transform(names, (t, i) -> struct(
                if(i between first and last + width - 1 and t in ('{NUMBER}', '{NAME}', '{UNIT}') and t = get(doc_names, shift + i),
                   lower(raw[i]), null) as a,
                lower(get(doc_raw, shift + i)) as b)), p -> p.a is not null)"""
    )
    compared = compared.select("doc_id", "item_id", F.col("n").alias("n_matched"), slots.alias("slots"))
    distinct = lambda values: F.size(F.array_distinct(values))
    conflicts = distinct(F.col("slots")) - F.least(distinct(F.col("slots.a")), distinct(F.col("slots.b")))
    return (
        compared.where(5 * conflicts <= F.size("slots"))
        .select("doc_id", "item_id", "n_matched", F.size("slots").alias("n_slots"), F.size(F.filter("slots", lambda p: p.a != p.b)).alias("n_changed"))
        .groupBy("doc_id", "item_id")
        .agg(*(F.max(c).cast("long").alias(c) for c in ("n_matched", "n_slots", "n_changed")))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without an id or text stay."""
    leaks = stored(leaked_items(docs, benchmark).select("doc_id").distinct(), "leaked-documents")
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return leaked_items(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
