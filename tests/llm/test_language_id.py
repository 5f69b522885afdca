"""Profiles and distances equal plain Python ones; held-out texts get their language."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cohortlens.llm.language_id import identify_language

TEXTS = {
    "en": ["the cat and the dog went to the house", "this is what they said about the weather", "there is nothing in the other box"],
    "de": ["der Hund und die Katze gehen in das Haus", "das ist nicht was sie über das Wetter sagten", "in der Schachtel ist nichts, schön"],
    "fr": ["le chat et le chien vont à la maison", "ce n'est pas ce qu'ils disaient du temps", "il n'y a rien dans l'autre boîte"],
}


def ranked(texts, size):
    """The most frequent n-grams of texts, in order."""
    counts = Counter()
    for text in texts:
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        for word in words:
            padded = f" {word} "
            counts.update(padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1) if padded[i : i + n] != " ")
    # Shorter n-grams sort first, then by code point.
    return sorted(counts, key=lambda g: (-counts[g], len(g), g))[:size]


def expected(text, profiles, size):
    own = ranked([text], size)
    if not own or not profiles:
        return "und", 0.0
    off = {lang: sum(abs(i - p.index(g)) if g in p else size for i, g in enumerate(own)) for lang, p in profiles.items()}
    lang = min(sorted(off), key=off.get)
    return lang, 1 - off[lang] / (len(own) * size)


def test_equals_plain_profiles(spark):
    size = 40
    labelled = [(t, lang) for lang, texts in TEXTS.items() for t in texts] + [("unlabelled words", None), (None, "de"), ("12 !", "xx")]
    odd = ["The weather is nice", "das Wetter ist schön", "le temps est beau", None, "", "12 3!", "ÉTÉ 漢字", "a", "the " * 50_000, "The weather is nice", "w" * 100_000]
    docs = spark.createDataFrame([(i, t, "no", 1.0) for i, t in enumerate(odd)], "doc_id long, text string, lang string, score double")
    profiles = {lang: ranked(texts, size) for lang, texts in TEXTS.items()}
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, spark.createDataFrame(labelled, "text string, lang string"), size).collect()}
    for i, text in enumerate(odd):
        lang, score = expected(text, profiles, size)
        assert found[i][0] == lang and abs(found[i][1] - score) < 1e-12, text
    assert [found[i][0] for i in range(3)] == ["en", "de", "fr"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "text string, lang string")
    assert [tuple(r) for r in identify_language(docs, none).orderBy("doc_id").collect()] == [(1, "und", 0.0), (2, "und", 0.0)]
    assert identify_language(docs.limit(0), none).collect() == []


def test_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    found = identify_language(docs.filter(held_out), docs.filter(~held_out)).join(docs, "doc_id").filter("text rlike '[a-z]'")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
