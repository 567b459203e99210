"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by pattern. A word near a value reveals it when the word hardly
occurs without it: the share of the value's information that the word discloses is the pointwise
mutual information of the two over the information content of the value, both taken from counts
over the whole corpus. Words above a threshold are generalised, those above a higher one removed,
wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.text import broadcast_if_small, read_documents
from casegrid.sources.workspace import stored

#: Patterns by kind, in the order in which spans with one start are listed. A match may begin where the last
#: one ended or at the start of a run, which finds the same matches as a free search without rescanning runs.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_TERM = r"[\p{L}\p{M}]{3,}+"
_SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>"


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _located(text: str, pattern: str) -> Column:
    """Every match of a pattern, given as SQL, with its start and end in code points."""
    # Gaps and matches alternate, so their lengths add up to the positions. A list is copied whenever it
    # grows, so matches are placed in portions of 64, which keeps the work in proportion to their number.
    # The array of one element stands for a name: without it, each portion would search the text anew.
    placed = "array<struct<start:int,end:int,value:string>>"
    return F.expr(
        f"""filter(flatten(element_at(transform(
            array(zip_with(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0), (gap, value) -> struct(length(gap) as gap, value))),
            found -> aggregate(
                sequence(0, size(found) div 64), struct(0 as at, cast(array() as array<{placed}>) as spans),
                (done, portion) -> element_at(transform(
                    array(aggregate(
                        slice(found, 64 * portion + 1, 64), struct(done.at as at, cast(array() as {placed}) as spans),
                        (part, m) -> struct(part.at + m.gap + length(m.value) as at,
                            concat(part.spans, array(struct(part.at + m.gap as start, part.at + m.gap + length(m.value) as end, m.value as value))) as spans))),
                    part -> struct(part.at as at, concat(done.spans, array(part.spans)) as spans)), 1),
                done -> done.spans)), 1)), s -> s.value is not null)"""
    )


def _luhn(value: Column) -> Column:
    """Whether the check digit of a card number is right."""
    digits = F.reverse(F.split(F.regexp_replace(value, "[^0-9]", ""), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n_digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return n_digits.between(14, 19) & _luhn(value)
    if kind == "phone":
        return n_digits.between(10, 15)
    return F.lit(True)


def _spans(text: str, kind: str) -> Column:
    valid = F.filter(_located(text, _quoted(KINDS[kind])), lambda s: _valid(kind, s.value))
    number = F.lit(list(KINDS).index(kind))
    return F.transform(valid, lambda s: F.struct(s.start, number, s.end, F.lit(kind), s.value)).cast(_SPANS)


def personal_spans(text: str) -> Column:
    """Valid spans of all kinds in order of start, then kind; positions count code points, the end is exclusive."""
    # Most texts hold no match of a kind: one search then does.
    found = [F.when(F.col(text).rlike(KINDS[kind]), _spans(text, kind)).otherwise(F.array().cast(_SPANS)) for kind in KINDS]
    return F.array_sort(F.concat(*found))


def span_list(spans: str | Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_personal_data(
    docs: DataFrame, reach: int = 60, least_contexts: int = 3, generalise_from: float = 0.8, remove_from: float = 0.95
) -> DataFrame:
    """Add ``personal``, the spans matched by pattern, and ``revealing``, the words that disclose such a value.

    Words of three letters or more within ``reach`` characters of a value count as its context. A word
    can disclose a value only if both meet in ``least_contexts`` different contexts, so copies of one
    passage are no evidence. How much it discloses depends on the documents that hold both, at any
    distance. It is marked in every text, also where the value is absent, but not inside other spans.
    ``revealing`` spans have the kind ``term`` (to be removed) or ``vague``
    (to be generalised). A null or empty text has no spans; repeated rows and ids are kept, each with
    its own spans; other columns stay, but for earlier ones of these two names.
    """
    own = [c for c in docs.columns if c not in ("personal", "revealing")]
    # The row number is fixed by storing it, so that repeated ids stay apart.
    marked = docs.select(F.struct(*own).alias("own"), F.coalesce("text", F.lit("")).alias("text"))
    marked = marked.select("own", "text", F.monotonically_increasing_id().alias("row"), personal_spans("text").alias("personal"))
    around = F.expr(
        f"transform(personal, s -> struct(s.start, s.end, s.value, greatest(s.start - {reach}, 0) as from,"
        f" substring(text, greatest(s.start - {reach}, 0) + 1, s.end + {reach} - greatest(s.start - {reach}, 0)) as context))"
    )
    marked = stored(marked.select("own", "row", "personal", around.alias("around")), "personal-data")

    contexts = marked.select("row", F.inline("around"))
    near = (
        contexts.withColumn("terms", _located("context", _quoted(_TERM)))
        .select("value", "start", "end", "from", F.xxhash64("context").alias("context"), F.explode("terms").alias("t"))
        .where((F.col("from") + F.col("t.end") <= F.col("start")) | (F.col("from") + F.col("t.start") >= F.col("end")))
    )
    together = near.groupBy("value", F.xxhash64(F.lower("t.value")).alias("term")).agg(F.countDistinct("context").alias("n_contexts"))
    together = stored(together.where(F.col("n_contexts") >= least_contexts), "personal-terms")

    # Document frequencies over the whole corpus; words are counted before they meet the candidates.
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0))))
    with_term = docs.select(words.alias("word")).groupBy(F.xxhash64("word").alias("term")).agg(F.count("*").alias("n_term"))
    with_term = with_term.join(broadcast_if_small(stored(together.select("term").distinct(), "personal-candidates")), "term")
    values = contexts.select("row", "value").distinct()
    with_value = values.groupBy("value").agg(F.count("*").alias("n_value"))
    n_docs = marked.count()
    information = -F.log2(F.col("n_value") / F.lit(max(n_docs, 1)))
    disclosed = lambda n_both: 1 + F.log2(F.least(n_both / F.col("n_term"), F.lit(1.0))) / information
    # A pair meets in no more documents than hold the rarer of the two, which rules out most common words.
    pairs = together.join(with_term, "term").join(with_value, "value").where(information > 0)
    pairs = stored(pairs.where(disclosed(F.least("n_value", "n_term")) >= generalise_from).select("value", "term", "n_value", "n_term"), "personal-pairs")

    # Only documents that hold a value of such a pair can hold both.
    held = stored(values.join(broadcast_if_small(pairs.select("value").distinct()), "value"), "personal-values")
    beside = marked.join(broadcast_if_small(held.select("row").distinct()), "row", "left_semi").select("row", F.lower("own.text").alias("text"))
    both = beside.select("row", words.alias("word")).select("row", F.xxhash64("word").alias("term")).join(held, "row").join(broadcast_if_small(pairs), ["value", "term"])
    both = both.groupBy("value", "term", "n_value", "n_term").agg(F.count("*").alias("n_both"))
    revealing = both.select("term", disclosed(F.col("n_both")).alias("disclosed")).groupBy("term").agg(F.max("disclosed").alias("disclosed"))
    revealing = stored(revealing.where(F.col("disclosed") >= generalise_from), "personal-disclosures")

    # Every document's own spellings of the revealing words.
    spelled = marked.select("row", F.explode(F.array_distinct(F.regexp_extract_all("own.text", F.lit(_TERM), F.lit(0)))).alias("word"))
    kind = F.when(F.col("disclosed") >= remove_from, "term").otherwise("vague")
    spelled = spelled.withColumn("term", F.xxhash64(F.lower("word"))).join(broadcast_if_small(revealing), "term")
    extra = stored(spelled.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("word", kind))).alias("kinds")), "personal-spellings")
    # A word is a whole run of letters, as in the counts.
    whole = r"concat('(?<![\\p{L}\\p{M}])(?:', array_join(map_keys(kinds), '|'), ')(?![\\p{L}\\p{M}])')"
    spans = F.transform(_located("own.text", whole), lambda t: F.struct(t.start, F.lit(len(KINDS)), t.end, F.col("kinds")[t.value], F.lit(""))).cast(_SPANS)
    apart = F.filter(spans, lambda t: ~F.exists("personal", lambda s: (s.start < t.end) & (t.start < s.end)))
    found = F.when(F.col("kinds").isNotNull(), apart).otherwise(F.array().cast(_SPANS))
    return marked.join(broadcast_if_small(extra, most_rows=20_000), "row", "left").select("own.*", "personal", found.alias("revealing"))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """Replace personal data by its kind in brackets, generalise vague words to ``[word]`` and leave out revealing ones.

    The text column changes; all other columns stay, and a null text stays null.
    """
    found = find_personal_data(docs, **thresholds)
    label = "case s.kind when 'term' then '' when 'vague' then '[word]' else concat('[', s.kind, ']') end"
    clean = F.expr(
        f"""aggregate(array_sort(concat(personal, revealing)), struct(0 as at, '' as done),
            (kept, s) -> if(s.start < kept.at, struct(greatest(kept.at, s.end) as at, kept.done as done),
                struct(s.end as at, concat(kept.done, substring(text, kept.at + 1, s.start - kept.at), {label}) as done)),
            kept -> concat(kept.done, substring(text, kept.at + 1)))"""
    )
    return found.withColumn("text", clean).select(docs.columns)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data and of revealing words for every document."""
    found = find_personal_data(read_documents(spark, folder).select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(personal, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in KINDS]
    everything = F.array_sort(F.concat("personal", "revealing"))
    return found.select("doc_id", *counts, F.sha2(span_list("personal"), 256).alias("base_sha256"), span_list(everything).alias("spans"))
