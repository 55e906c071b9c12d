"""Text analytics over documents: token frequencies and part-of-speech tagging."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from starloom.functions.text import WHITESPACE_RUN, is_capitalized, marked_tokens, tag_words, whitespace_tokens, word_of, words_in_order

ANNOTATION = ArrayType(StructType([
    StructField("result", StringType()),
    StructField("metadata", MapType(StringType(), StringType())),
]))


def build_word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each whitespace token, kept exactly as written.

    Tokens are exploded inside the scan's stage and counted with a partial
    aggregate, so a very common token costs one row per task before the shuffle.
    The empty piece a leading blank leaves is dropped after the explode, by a
    plain predicate that stays in generated code.
    """
    pieces = docs.select(F.explode(F.split(text, WHITESPACE_RUN)).alias("word"))
    tokens = pieces.where(F.col("word") != "")
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_forms(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every ``word`` form of a corpus, how often it occurs (``n``), and how often away from sentence starts (``inner``)."""
    word, opens = word_of(F.col("token"))
    words = docs.select(F.explode(marked_tokens(text)).alias("token")).select(word.alias("word"), opens.alias("opens"))
    return words.where("word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("opens")).alias("inner"))


def _places() -> list[Column]:
    """Over the forms of a word, its places away from sentence starts, and those with a capital."""
    capital = F.when(is_capitalized(F.col("word")), F.col("inner")).otherwise(0)
    return [F.sum("inner").alias("places"), F.sum(capital).alias("capitals")]


IS_NAME = "2 * capitals > places"


def name_lexicon(forms: DataFrame) -> DataFrame:
    """The words that a corpus writes with a capital away from sentence starts, in lower case (column ``name``).

    ``forms`` comes from :func:`word_forms`. A sentence's first word is capitalized
    whatever it is, so it tells nothing. Of its other places, a name has a capital in
    more than half. In languages that capitalize all nouns, the lexicon holds these too.
    """
    return forms.groupBy(F.lower("word").alias("name")).agg(*_places()).where(IS_NAME).select("name")


def tag_by_lexicon(docs: DataFrame, names: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``pos``, the tagged words of the text, where ``names`` lists the proper nouns.

    Only capitalized words are looked up, once for each document. ``key`` tells documents apart.
    """
    words = docs.withColumn("_words", words_in_order(text))
    low = F.transform(F.filter("_words", is_capitalized), F.lower)
    singular = F.transform(F.filter(low, lambda w: w.endswith("s")), lambda w: F.regexp_replace(w, "s$", ""))
    asked = words.select(key, F.explode(F.array_distinct(F.concat(low, singular))).alias("name"))
    found = asked.join(names, "name", "left_semi").groupBy(key).agg(F.collect_set("name").alias("_names"))
    return (words.join(found, key, "left").withColumn("pos", tag_words(F.col("_words"), F.coalesce("_names", F.array().cast("array<string>"))))
            .drop("_words", "_names"))


def tag_documents(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                  tagger: Callable[[list[str]], list[str]] | None = None) -> DataFrame:
    """Add ``pos``: one annotation per word of the whole text. The first column of ``keep`` tells documents apart.

    Without a ``tagger``, proper nouns are the words that the corpus itself
    capitalizes within sentences. A pretrained tagger (a function from a list of
    whitespace tokens to a list of tags) runs in Arrow batches through
    ``mapInPandas``; the documents stay partitioned as they were read.
    """
    if tagger is None:
        return tag_by_lexicon(docs.select(*keep, text), name_lexicon(word_forms(docs, text)), text, keep[0]).select(*keep, "pos")
    schema = StructType([*[docs.schema[k] for k in keep], StructField("pos", ANNOTATION)])
    tokenized = docs.select(*keep, whitespace_tokens(text).alias("_tokens"))

    def run(batches):
        for pdf in batches:
            pos = []
            for tokens in pdf["_tokens"]:
                toks = [] if tokens is None else list(tokens)
                tags = tagger(toks) if toks else []
                pos.append([{"result": t, "metadata": {"word": w, "index": str(i)}}
                            for i, (w, t) in enumerate(zip(toks, tags, strict=True))])
            out = pdf[list(keep)].copy()
            out["pos"] = pd.Series(pos, index=pdf.index, dtype=object)
            yield out

    return tokenized.mapInPandas(run, schema)


def build_proper_noun_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Frequency of the words tagged as proper nouns, from one count of all word forms."""
    capital = is_capitalized(F.col("word"))
    by_name = word_forms(docs, text).groupBy(F.lower("word").alias("name")).agg(
        *_places(), F.collect_list(F.when(capital, F.struct("word", F.col("n").alias("count")))).alias("forms"))  # the few ways to write a word
    return by_name.where(IS_NAME).select(F.inline("forms"))


def _docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def word_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token frequencies over all document text."""
    return build_word_count(_docs(spark, source_dir))


def tag_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document with its tagged tokens."""
    return tag_documents(_docs(spark, source_dir))


def proper_noun_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each word is tagged as a proper noun."""
    return build_proper_noun_counts(_docs(spark, source_dir))


WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '\\s+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""
