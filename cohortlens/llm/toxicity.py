"""Toxicity scores by boosted trees over a few dense features, with isotonic calibration.

The lexicon is learned too: words, and stems of words, that labelled toxic texts have far more
often than others. Features are densities of these words, their closeness to words that address
someone, capitals, punctuation and disguised spellings. Lexicon, trees and calibration each learn
from other rows, so that none trusts what the one before has learned by heart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import split_words, text_slices
from cohortlens.session import broadcast_if_small, cut_lineage

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner euch euer eure tu toi te ton tes vous votre vos tú ti usted ustedes".split()
)
# Characters that stand in for letters in disguised spellings.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
EDGES = " \t.,;:!?\"'()[]{}<>|*#&%-_«»„“”‘’¡¿…"
STEM = 4
NEAR_WORDS = 5
FEATURES = ["hits", "stems", "disguised", "hit_rate", "stem_rate", "addressed", "capitals", "punctuation", "odd_spelling", "log_words"]


def word_forms(vocabulary: list[str]) -> list[str]:
    """Words without punctuation at their ends, in lower case."""
    return [w.strip(EDGES).lower() for w in vocabulary]


def learn_lexicon(texts: DataFrame, least: float) -> dict[str, bool]:
    """Words and stems (ending in ``*``) that are much more frequent in toxic texts than in others.

    ``texts`` has ``text`` and ``toxic``. A term counts once for each text. It enters if it is at least
    ten times as frequent in toxic texts and its log-likelihood ratio reaches ``least``. All such terms
    are collected: each is in several labelled toxic texts, so these bound their number.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            codes, counts, vocabulary = split_words(part.column("text"))
            forms = pa.array(word_forms(vocabulary)).dictionary_encode()
            form = forms.indices.to_numpy()[codes] if len(codes) else np.zeros(0, np.int64)
            n = max(1, len(forms.dictionary))
            pairs = np.unique(np.repeat(np.arange(len(counts)), counts) * n + form)
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[pairs // n] == 1
            columns = [np.bincount(pairs[which] % n, minlength=n) for which in (toxic, ~toxic)]
            if len(forms.dictionary):
                yield pa.RecordBatch.from_arrays([forms.dictionary, *map(pa.array, columns)], ["term", "a", "b"])

    words = texts.select("text", "toxic").mapInArrow(run, "term string, a bigint, b bigint").groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    words = cut_lineage(words.filter(F.char_length("term") > 1), "terms")
    stems = words.filter(F.char_length("term") > STEM).groupBy(F.concat(F.substring("term", 1, STEM), F.lit("*")).alias("term"))
    terms = words.union(stems.agg(F.sum("a"), F.sum("b")))
    n_toxic, n_other = texts.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count(F.when(F.col("toxic") == 0, 1))).first()
    if not n_toxic or not n_other:
        return {}
    share = n_toxic / (n_toxic + n_other)
    seen = F.col("a") + F.col("b")
    term = lambda n, p: F.when(n > 0, n * F.log(n / (seen * p))).otherwise(0.0)
    ratio = 2 * (term(F.col("a"), share) + term(F.col("b"), 1 - share))
    strong = terms.filter((ratio >= least) & (F.col("a") * n_other >= 10 * F.col("b") * n_toxic))
    return {r.term: True for r in strong.select("term").collect()}


def dense_features(docs: DataFrame, lexicon: dict[str, bool]) -> DataFrame:
    """The FEATURES of every text; all are 0 for an empty one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            codes, counts, vocabulary = split_words(part.column("text"), lower=False)
            forms = word_forms(vocabulary)
            flags = np.zeros((len(forms), 7))
            for i, (word, form) in enumerate(zip(vocabulary, forms, strict=True)):
                hit = form in lexicon
                stem = len(form) > STEM and form[:STEM] + "*" in lexicon
                odd = not form.isalpha() and any(c.isalpha() for c in form) and not form.isalnum() or form.isalnum() and not form.isalpha() and not form.isdigit()
                plain = form.translate(DISGUISE) if odd else ""
                flags[i] = hit, stem, plain in lexicon, form in SECOND_PERSON, word.isupper() and len(word) > 1, word.count("!") + word.count("?"), odd
            doc = np.repeat(np.arange(len(counts)), counts)
            values = flags[codes]
            total = np.stack([np.bincount(doc, values[:, k], len(counts)) for k in range(7)], 1)
            you = np.concatenate(([0], np.cumsum(values[:, 3])))
            at, start = np.arange(len(codes)), (np.cumsum(counts) - counts)[doc]
            end = start + counts[doc]
            near = you[np.minimum(at + NEAR_WORDS + 1, end)] - you[np.maximum(at - NEAR_WORDS, start)] > 0
            addressed = np.bincount(doc, near & (values[:, :3].any(1)), len(counts))
            n = np.maximum(counts, 1)
            columns = [*total[:, :3].T, total[:, 0] / n, total[:, 1] / n, addressed, *(total[:, 4:].T / n), np.log1p(counts)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.float64()) for c in columns)], ["doc_id", *FEATURES])

    return docs.mapInArrow(run, "doc_id bigint, " + ", ".join(f"{f} double" for f in FEATURES))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    trees: int = 20,
    depth: int = 3,
    lexicon_ratio: float = 20.0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """A calibrated probability from 0 to 1, ``score``, that each text is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for the rows to learn from; null labels and those
    without a text in ``docs`` do not count. Only the text decides a score; null texts count as
    empty. If the labels do not have both classes in every part to learn from, all scores are the
    share of toxic labels, or 0 without any. Ids must not be null; repeated rows repeat.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10))
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").filter("toxic in (0, 1)").dropDuplicates(["doc_id"]).withColumn("part", part)
    lexicon = learn_lexicon(rows.join(broadcast_if_small(labels.filter("part < 5")), "doc_id"), lexicon_ratio)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    table = cut_lineage(dense_features(rows, lexicon), "features")
    known = assemble.transform(table.join(labels.filter("part >= 5"), "doc_id")).select("features", F.col("toxic").cast("double").alias("label"), "part")
    classes = {(r.fit, r.label) for r in known.select((F.col("part") < 8).alias("fit"), "label").distinct().collect()}
    if len(classes) < 4:
        share = labels.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        return table.select(F.col("doc_id").alias(doc_id), F.lit(float(share)).alias("score"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(known.filter("part < 8"))
    raw = lambda frame: model.transform(frame).withColumn("raw", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(raw(known.filter("part >= 8")))
    scored = calibration.transform(raw(assemble.transform(table)))
    return scored.select(F.col("doc_id").alias(doc_id), F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
