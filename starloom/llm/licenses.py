"""Find licences and licence notices in texts.

A text's lines, sentences, paragraphs and the whole text are compared with
licence templates by the Dice coefficient of their sets of word pairs. Sets that
differ too much in size cannot be alike enough, so a passage is compared only
with the templates whose size allows a match: the sizes are the key of a join.

A notice can also stand within a longer passage. Whatever is alike enough to a
template holds one of its anchors: so many of its word pairs that a match cannot
do without all of them, the longest ones because they are rare elsewhere. Each
anchor in a text tells where the notice would begin, and the words from there on
are compared with the template. Texts without any anchor are not looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.license_templates import LICENSE_TEMPLATES
from starloom.llm.tables import stored
from starloom.session import read_table

DICE = 0.8


def _words(text: Column) -> Column:
    """Lower-case words between white space and punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[\s\p{Punct}]+"), "")


def _word_pairs(words: Column) -> Column:
    """Every two consecutive words, in order."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), following, lambda a, b: F.concat_ws(" ", a, b))


def _templates(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """``(license, ordered, template)``: the word pairs of each template in order, and the distinct ones."""
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in templates))
    ordered = spark.range(1).select(F.inline(rows)).select("license", _word_pairs(_words(F.col("text"))).alias("ordered"))
    return ordered.withColumn("template", F.array_distinct("ordered")).where(F.size("template") > 0)


def _by_size(templates: DataFrame, dice: float) -> DataFrame:
    """``(license, template, n_pairs)`` for every number of pairs that a matching passage can have."""
    least = F.ceil(F.size("template") * (dice / (2 - dice)) - 1e-9)
    most = F.floor(F.size("template") * ((2 - dice) / dice) + 1e-9)
    return templates.select("license", "template", F.explode(F.sequence(least.cast("int"), most.cast("int"))).alias("n_pairs"))


def _anchors(templates: DataFrame, dice: float) -> DataFrame:
    """``(license, template, n_words, pair, offset)``: the anchors of each template and the words before them."""
    needed = F.ceil(F.size("template") * (dice / (2 - dice)) - 1e-9).cast("int")
    by_length = F.array_sort(F.transform("template", lambda p: F.named_struct(F.lit("length"), -F.length(p), F.lit("pair"), p)))
    chosen = F.slice(by_length, F.lit(1), F.size("template") - needed + 1)
    return (templates.select("license", "template", (F.size("ordered") + 1).alias("n_words"), chosen["pair"].alias("chosen"), F.posexplode("ordered").alias("offset", "pair"))
            .where(F.array_contains("chosen", F.col("pair"))).drop("chosen"))


def _whole_passages(docs: DataFrame, templates: DataFrame, dice: float) -> DataFrame:
    """``(doc_id, license, dice, notice)`` for the lines, sentences, paragraphs and whole texts that are like a template."""
    known = _by_size(templates, dice)
    bounds = known.agg(F.min("n_pairs"), F.max("n_pairs")).first()
    least, most = (bounds[0] or 1), (bounds[1] or 0)

    whole = F.col("text")
    passages = F.array_distinct(F.concat(F.split(whole, "\n"), F.split(whole, r"(?<=[.!?])\s+"), F.split(whole, "\n\\s*\n"), F.array(whole)))
    # Generators keep the planner from computing words and pairs again for every filter on them.
    words = (docs.select("doc_id", F.inline(F.transform(passages, lambda p: F.struct(p.alias("notice"), _words(p).alias("words")))))
             .where((F.size("words") > least) & (F.size(F.array_distinct("words")) <= most + 1)))
    paired = words.select("doc_id", "notice", F.explode(F.array(F.array_distinct(_word_pairs(F.col("words"))))).alias("pairs")).withColumn("n_pairs", F.size("pairs"))
    common = F.explode(F.array(F.size(F.array_intersect("pairs", "template")))).alias("common")
    return (paired.join(F.broadcast(known), "n_pairs")  # a few rows for each template
            .select("doc_id", "notice", "license", (F.col("n_pairs") + F.size("template")).alias("sizes"), common)
            .where(2 * F.col("common") >= (dice - 1e-9) * F.col("sizes"))
            .groupBy("doc_id", "notice").agg(F.max(F.struct((2 * F.col("common") / F.col("sizes")).alias("dice"), "license")).alias("best"))
            .select("doc_id", "best.license", "best.dice", "notice"))


def _notices_within(docs: DataFrame, anchors: DataFrame, dice: float) -> DataFrame:
    """``(doc_id, license, dice, notice)`` for runs of words that are like a template, wherever they stand.

    Of runs that overlap, the one with most word pairs of its template counts.
    """
    longest = anchors.agg(F.max("n_words")).first()[0] or 0
    words = docs.select("doc_id", F.xxhash64("text").alias("content"), F.explode(F.array(_words(F.col("text")))).alias("words"))
    paired = words.select("*", F.explode(F.array(_word_pairs(F.col("words")))).alias("all pairs"))
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    runs = (paired.select("doc_id", "content", "words", F.posexplode("all pairs").alias("at", "pair"))
            .join(F.broadcast(anchors), "pair")  # a few rows for each template
            .select("doc_id", "content", "license", "template", start.alias("start"), F.slice("words", start + 1, F.col("n_words")).alias("run")))
    compared = runs.select("doc_id", "content", "license", "template", "start", "run", F.explode(F.array(F.array_distinct(_word_pairs(F.col("run"))))).alias("pairs"))
    alike = (compared.select("doc_id", "content", "license", "start", "run", (F.size("pairs") + F.size("template")).alias("sizes"),
                             F.explode(F.array(F.size(F.array_intersect("pairs", "template")))).alias("common"))
             .where(2 * F.col("common") >= (dice - 1e-9) * F.col("sizes"))
             .select("doc_id", "content", "license", "start", (F.col("start") + F.size("run")).alias("end"), "common",
                     (2 * F.col("common") / F.col("sizes")).alias("dice"), F.array_join("run", " ").alias("notice")).distinct())
    near = Window.partitionBy("doc_id", "content").orderBy("start").rangeBetween(-longest, longest)
    rank = F.struct("common", "dice", "license")
    return (alike.withColumn("near", F.collect_set(F.struct("start", "end", rank.alias("rank"))).over(near)).withColumn("rank", rank)
            .where(~F.exists("near", lambda o: (o["start"] < F.col("end")) & (o["end"] > F.col("start")) & (o["rank"] > F.col("rank"))))
            .select("doc_id", "license", "dice", "notice"))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                  templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES, dice: float = DICE) -> DataFrame:
    """``(doc_id, license, dice, notice)``: each licence that a document names, with its most similar passage.

    A passage names the one licence that it is most alike. A template of one
    word has no pairs and is never found. Case, punctuation and white space do
    not count. A notice within a longer passage is given as its words in lower case.

    Odd input: null and empty texts and texts of one word name no licence.
    Repeated rows of an id count as one document; rows without an id are
    reported together under a null id. Other columns play no part.
    """
    known = _templates(docs.sparkSession, templates)
    anchors = _anchors(known, dice)
    pairs = sorted({r.pair for r in anchors.select("pair").collect()})  # a few for each template
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text).cast("string").alias("text"))
    hopeful = stored(texts.where(F.arrays_overlap(_word_pairs(_words(F.col("text"))), F.array(*map(F.lit, pairs)).cast("array<string>"))), "texts-with-anchors")
    return (_whole_passages(hopeful, known, dice).unionByName(_notices_within(hopeful, anchors, dice))
            .groupBy("doc_id", "license").agg(F.max(F.struct("dice", "notice")).alias("best"))
            .select("doc_id", "license", "best.dice", "best.notice"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document names."""
    return find_licenses(read_table(spark, source_dir, "documents"))
