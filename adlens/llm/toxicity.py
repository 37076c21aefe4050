"""Toxicity scores from boosted trees over dense text features.

The features are rates: how densely a text uses insulting words, how often one
stands near a second-person pronoun, and how much of the text is in capitals,
exclamation marks or obfuscated spelling. The lexicon holds a few common
insults and the words and word beginnings that set labelled toxic documents
apart. One part of a bounded sample of labelled documents gives the lexicon,
the rest the gradient-boosted trees. The isotonic calibration learns from scores
that each half of this rest gets from trees fitted to the other half.

A null text counts as empty; empty texts get the score of a text without any
feature. With labels of one kind only, or none, every text gets their share of
toxic documents. Repeated rows are kept.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.texts import map_texts, split_words

# The fit sees about this many labelled documents of each class.
SAMPLE_DOCUMENTS = 3000
LEXICON_SIZE = 3000
# A learned term occurs in this many toxic documents, and is this many times
# (as a logarithm) more frequent among them.
MIN_DOCUMENTS = 3
MIN_WEIGHT = 1.5
# A word and a second-person pronoun at most this many words apart are near.
NEAR = 5
TOXIC_FROM = 0.3

INSULTS = """idiot idiots moron stupid dumb loser losers scum trash garbage pathetic worthless
disgusting clown fool imbecile dummkopf idioten blödmann abschaum versager widerlich wertlos
imbécile crétin débile pathétique dégoûtant ordure estúpido imbécil basura asqueroso inútil
patético""".split()
SECOND_PERSON = set("""you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta
tes vous votre vos tú ti tus usted ustedes vosotros""".split())
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
STEM = 4

FEATURES = ["lexicon_density", "lexicon_weight", "lexicon_words", "near_second_person", "capitals",
            "exclamation", "obfuscation"]


def plain_word(word: str) -> tuple[str, bool]:
    """The lower-cased letters of a word, and whether look-alikes or marks stood among them."""
    core = word.lower().strip(".,;:!?\"'()[]#*%&|-_")
    if core.isalpha() or not any(map(str.isalpha, core)):
        return core, False
    letters = "".join(filter(str.isalpha, core.translate(LOOKALIKES)))
    return letters, core.replace("-", "").replace("'", "").isalpha() is False


def terms_of(word: str) -> list[str]:
    """What a word is looked up by: itself and its beginning."""
    plain = plain_word(word)[0]
    return [plain, f"{plain[:STEM]}*"] if len(plain) > STEM else [plain] if plain else []


def features(texts: pa.Array, lexicon: dict[str, float]) -> list[pa.Array]:
    """The features of each text, in the order of ``FEATURES``."""
    words = split_words(texts)
    table = np.zeros((6, len(words.values)))
    for i, word in enumerate(words.values.to_pylist()):
        plain, obfuscated = plain_word(word)
        table[:, i] = (max((lexicon.get(t, 0.0) for t in terms_of(word)), default=0.0),
                       plain in SECOND_PERSON, len(plain) > 1 and word.isupper(), word.count("!"),
                       obfuscated, 0)
    table[5] = table[0] > 0
    weight, second, capitals, exclamation, obfuscated, hit = table[:, words.codes]

    # The nearest pronouns before and after each hit, within the same text.
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.starts))
    hits, pronouns = np.flatnonzero(hit), np.flatnonzero(second)
    near = np.zeros(len(hit))
    if len(pronouns):
        after = np.searchsorted(pronouns, hits)
        for side in (np.maximum(after - 1, 0), np.minimum(after, len(pronouns) - 1)):
            close = np.abs(pronouns[side] - hits) <= NEAR
            near[hits[close & (text_of[pronouns[side]] == text_of[hits])]] = 1

    def total(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[words.starts])

    size = np.maximum(np.diff(words.starts), 1)
    found = [total(hit) / size, total(weight) / size, np.log1p(total(hit)), total(near) / size,
             total(capitals) / size, total(exclamation) / size, total(obfuscated) / size]
    return [pa.array(column) for column in found]


class ToxicityModel(NamedTuple):
    """A lexicon with trees and their calibration, or the constant score ``base`` without trees."""

    lexicon: dict[str, float]
    base: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace the features of ``rows`` by ``score``."""
        if self.trees is None:
            return rows.drop(*FEATURES).withColumn("score", F.lit(self.base))
        raw = _raw_scores(self.trees, rows)
        return (self.calibration.transform(raw)
                .withColumn("score", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)))
                .drop("raw", "calibrated", *FEATURES))


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return (trees.transform(vectors).withColumn("raw", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def _sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, int, int]:
    """Some labelled documents with ``toxic`` and ``part``, and how many there are of each class."""
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, SAMPLE_DOCUMENTS / max(sizes.get(1, 0), 1)).otherwise(
        SAMPLE_DOCUMENTS / max(sizes.get(0, 0), 1))
    chosen = labels.where(draw < share).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(6)))
    # The sample is bounded, so its ids can go to every task and the texts stay in place.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), sizes.get(0, 0), sizes.get(1, 0)


def _learn_lexicon(sample: DataFrame) -> dict[str, float]:
    def terms(texts: pa.Array) -> list[pa.Array]:
        found = [sorted({t for word in set((text or "").split()) for t in terms_of(word)})
                 for text in texts.to_pylist()]
        return [pa.array(found, pa.list_(pa.string()))]

    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counts = (map_texts(sample, "terms array<string>", terms, ["toxic"])
              .select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    weight = (F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1))
              - F.log((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1)))
    learned = (counts.withColumn("weight", weight)
               .where((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("weight") >= MIN_WEIGHT))
               .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term").limit(LEXICON_SIZE).collect())
    return dict.fromkeys(INSULTS, math.log(100)) | {r.term: r.weight for r in learned}


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to the documents (``doc_id``, ``text``) that ``labels`` marks as ``toxic`` 0 or 1."""
    spark = docs.sparkSession
    sample, clean, toxic = _sample(docs, labels)
    base = toxic / max(clean + toxic, 1)
    lexicon = _learn_lexicon(sample.where("part < 2"))
    rows = map_texts(sample.where("part >= 2"), ", ".join(f"{f} double" for f in FEATURES),
                     lambda texts: features(texts, lexicon), ["toxic", "part"]).toPandas()
    if rows.toxic.nunique() < 2:
        return ToxicityModel(lexicon, base)
    # Weights restore the classes' shares, which the sample evened out.
    share = rows.toxic.mean()
    rows["weight"] = np.where(rows.toxic == 1, base / share, (1 - base) / (1 - share))
    rows["label"] = rows.toxic.astype(float)
    training = spark.createDataFrame(rows.drop(columns="toxic")).coalesce(2)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learner = GBTClassifier(maxIter=20, maxDepth=3, weightCol="weight", seed=1, minInstancesPerNode=3)
    # The calibration sees only scores from trees that were fitted to the other half.
    half = F.col("part") % 2
    unseen = [_raw_scores(learner.fit(vectors.transform(training.where(half == 1 - k))), training.where(half == k))
              for k in (0, 1)]
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="calibrated")
    return ToxicityModel(lexicon, base, learner.fit(vectors.transform(training)),
                         calibration.fit(unseen[0].unionByName(unseen[1])))


def _scored(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """``kept``, a struct of the ``keep`` columns other than the text, with ``text`` and ``score``."""
    lexicon = model.lexicon
    # In a struct, no column can clash with a feature. The text travels once.
    kept = F.struct(F.lit(None).cast("int").alias("_"), *(c for c in keep if c != "text"))
    rows = map_texts(docs.select("text", kept.alias("kept")), ", ".join(f"{f} double" for f in FEATURES),
                     lambda texts: features(texts, lexicon), ["kept", *(["text"] if "text" in keep else [])])
    return model.score(rows)


def _restored(keep: list[str]) -> list[Column]:
    return [F.col("text") if c == "text" else F.col("kept")[c].alias(c) for c in keep]


def score(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, 0 or 1, to the ``keep`` columns of ``docs``.

    Columns of ``docs`` that have one of the new names give way to them.
    """
    keep = [c for c in keep if c not in ("score", "predicted")]
    return (_scored(docs, model, keep).select(*_restored(keep), "score")
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that the model does not reject, as they are."""
    return _scored(docs, model, docs.columns).where(F.col("score") < TOXIC_FROM).select(*_restored(docs.columns))
